"""Geospatial reports on cities and PM2.5: grids, nearest neighbours and polluted regions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, expr, lit, to_date

from skytally.functions.air_index import UNHEALTHY_PM2_5
from skytally.functions.geo import is_valid_coordinate
from skytally.functions.limits import is_within_limits
from skytally.functions.numbers import exact_mean
from skytally.operators.joins import lookup
from skytally.operators.series import group_by_place_day, filter_valid_readings
from skytally.schemas import PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_table
from skytally.spatial.medians import with_neighbour_median
from skytally.spatial.nearest import nearest
from skytally.spatial.points import located, with_grid_points
from skytally.spatial.regions import with_region

NEIGHBOURHOOD_KM = 50


def aggregate_grid_cells(
    air: DataFrame, cell_sizes: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Aggregate PM2.5 by day and grid cell, for each cell size in degrees.

    Readings are pre-aggregated by coordinate and day once, then rolled up to every cell size.
    The coordinate (0, 0) is treated as missing.
    """
    coordinate_stats = (
        air.where(is_within_limits("pm2_5") & is_valid_coordinate("lat", "lon"))
        .where("created_at IS NOT NULL AND (lat != 0 OR lon != 0)")
        .groupBy("lat", "lon", to_date("created_at").alias("day"))
        .agg(
            count("*").alias("n"),
            F.sum("pm2_5").alias("total"),
            F.max("pm2_5").alias("peak"),
        )
    )
    cell_origins = (
        expr(f"int(floor({axis}) - pmod(floor({axis}), cell_size))").alias(
            f"cell_{axis}"
        )
        for axis in ("lat", "lon")
    )
    return (
        coordinate_stats.withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy("cell_size", *cell_origins, "day")
        .agg(
            F.sum("n").alias("readings"),
            count("*").alias("positions"),
            expr("sum(total) / sum(n) AS mean_pm2_5"),
            F.max("peak").alias("max_pm2_5"),
        )
    )


def find_nearest(cities: DataFrame, k: int = 3, radius_m: int = 100_000) -> DataFrame:
    """Find each city's `k` nearest neighbours within `radius_m`, breaking ties by lowest ID."""
    points = located(cities).select("city_id", "name", "at")
    return nearest(points, "city_id", k, radius_m).selectExpr(
        "city_id",
        "position",
        "other.city_id AS neighbour_id",
        "other.name AS neighbour_name",
        "distance_m",
    )


def compare_neighbours(
    cities: DataFrame, air: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Compare each city's mean PM2.5 with the median of its neighbours.

    A city is an outlier if its mean is more than twice or less than half that median.
    Cities with fewer than two neighbours are excluded.
    """
    place_means = _group_valid_by_place(air).agg(
        exact_mean("pm2_5", 2).alias("mean_pm2_5")
    )
    city_means = materialize(
        _join_city_levels(cities, place_means).select("city_id", "at", "mean_pm2_5")
    )
    neighbour_stats = with_neighbour_median(
        city_means, "city_id", "mean_pm2_5", radius_km
    )
    return neighbour_stats.where("neighbours >= 2").selectExpr(
        "* EXCEPT (at)",
        "try_divide(mean_pm2_5, neighbour_median) AS ratio",
        "mean_pm2_5 > 2 * neighbour_median OR 2 * mean_pm2_5 < neighbour_median AS is_outlier",
    )


def interpolate_grid(
    cities: DataFrame,
    air: DataFrame,
    points_per_degree: int = 4,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Interpolate city PM2.5 means onto a grid using inverse distance weighting (power 2).

    Distances are clamped to at least 1 km. Cities with identical coordinates are pre-aggregated.
    """
    coordinate_totals = (
        _join_city_levels(
            cities, _group_valid_by_place(air).agg(avg("pm2_5").alias("level"))
        )
        .groupBy("latitude", "longitude")
        .agg(count("*").alias("n"), F.sum("level").alias("total"))
    )
    return (
        with_grid_points(coordinate_totals, points_per_degree, radius_km)
        .withColumn("weight", expr("pow(greatest(distance_km, 1), -2)"))
        .groupBy("grid_y", "grid_x")
        .agg(
            F.sum("n").alias("sites"),
            expr("sum(weight * total) / sum(weight * n) AS pm2_5"),
        )
    )


def find_regions(
    cities: DataFrame,
    air: DataFrame,
    threshold: float = UNHEALTHY_PM2_5,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Group each day's polluted cities into connected components, linked within `radius_km`."""
    daily_means = group_by_place_day(filter_valid_readings(air, "pm2_5")).agg(
        exact_mean("pm2_5").alias("mean_pm2_5")
    )
    columns = ("day", "city_id", "mean_pm2_5")
    polluted = _join_city_levels(
        cities, daily_means.where(daily_means.mean_pm2_5 > threshold)
    ).select(*columns, "at")
    regions = with_region(materialize(polluted), ["day"], "city_id", radius_km)
    return regions.select(*columns, "region_id", "region_size")


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily PM2.5 per grid cell at three zoom levels, for heat maps."""
    return aggregate_grid_cells(read_table(spark, data_dir, "air_history"))


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's three nearest neighbours, whose readings can serve as a fallback."""
    return find_nearest(read_table(spark, data_dir, "cities"))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's PM2.5 with its neighbours' to detect hot spots and faulty feeds."""
    return compare_neighbours(*_read_cities_and_air(spark, data_dir))


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 interpolated between cities on a quarter-degree grid."""
    return interpolate_grid(*_read_cities_and_air(spark, data_dir))


def pollution_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected regions of polluted cities for each day."""
    return find_regions(*_read_cities_and_air(spark, data_dir))


def _read_cities_and_air(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cities"), read_table(
        spark, data_dir, "air_history"
    )


def _group_valid_by_place(air: DataFrame) -> GroupedData:
    return air.where(is_within_limits("pm2_5")).groupBy(*PLACE_KEYS)


def _join_city_levels(cities: DataFrame, levels: DataFrame) -> DataFrame:
    """Join cities with valid coordinates to `levels` on country and city name."""
    valid_cities = located(cities).withColumnsRenamed(
        {"country_name": "country", "name": "city"}
    )
    return lookup(valid_cities, levels, PLACE_KEYS)
