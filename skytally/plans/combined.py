"""Reports that combine the weather and air quality history tables."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, struct

from skytally.functions.air_index import INDEXED_POLLUTANTS, air_index
from skytally.functions.clock import HOUR
from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import exact_mean
from skytally.operators.joins import asof_join, union_all
from skytally.operators.series import group_by_place_hour, filter_valid_readings
from skytally.schemas import PLACE_KEYS
from skytally.sources.tables import read_table

_WEATHER_COLUMNS = ("temperature", "wind_speed", "humidity")
_CORRELATION_WEATHER_COLUMNS = ("wind_speed", "temperature")
_CORRELATION_POLLUTANTS = ("pm2_5", "o3")


def get_latest_conditions(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Join the latest weather and air records for each place, breaking ties by latest insert."""

    def get_latest_records(history: DataFrame, alias: str, *columns: str) -> DataFrame:
        latest = F.max(struct("created_at", "row_id", "lat", "lon", *columns))
        return (
            filter_valid_readings(history).groupBy(*PLACE_KEYS).agg(latest.alias(alias))
        )

    joined = get_latest_records(weather, "weather", *_WEATHER_COLUMNS).join(
        get_latest_records(air, "air", *INDEXED_POLLUTANTS), list(PLACE_KEYS), "full"
    )
    with_pollutants = joined.select(
        "*", *(f"air.{name}" for name in INDEXED_POLLUTANTS)
    )
    return with_pollutants.withColumn("aqi", air_index()).selectExpr(
        *PLACE_KEYS,
        "nvl2(weather, weather.lat, air.lat) AS lat",
        "nvl2(weather, weather.lon, air.lon) AS lon",
        "weather.created_at AS weather_at",
        *(f"weather.{name}" for name in _WEATHER_COLUMNS),
        "air.created_at AS air_at",
        "pm2_5",
        "pm10",
        "aqi",
    )


def join_weather_asof(
    air: DataFrame, weather: DataFrame, tolerance_micros: int = 2 * HOUR
) -> DataFrame:
    """As-of join each air reading to its place's latest weather, at most `tolerance_micros` earlier."""
    candidates = weather.select(*PLACE_KEYS, "created_at", "row_id", *_WEATHER_COLUMNS)
    return asof_join(
        air, candidates, PLACE_KEYS, "created_at", tolerance_micros, "row_id"
    ).selectExpr(
        *air.columns,
        "match.row_id AS weather_row_id",
        *(f"match.{name}" for name in _WEATHER_COLUMNS),
        "(created_at - match.created_at) div INTERVAL 1 SECOND AS age_s",
    )


def correlate_weather_with_pollution(
    weather: DataFrame, air: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Correlate hourly wind speed and temperature with hourly PM2.5 and ozone for each place."""
    measures = (*_CORRELATION_WEATHER_COLUMNS, *_CORRELATION_POLLUTANTS)
    readings = filter_valid_readings(union_all([weather, air])).withColumns(
        nullify_out_of_range(*measures)
    )
    hourly_means = group_by_place_hour(readings).agg(
        *(exact_mean(name).alias(name) for name in measures)
    )

    def build_correlation_expr(measure: str, pollutant: str) -> str:
        # On a constant series, `corr` fails or picks up floating-point error from merging partial sums.
        non_null_filter = (
            f"FILTER (WHERE {measure} IS NOT NULL AND {pollutant} IS NOT NULL)"
        )
        has_variance = " AND ".join(
            f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
            for name in (measure, pollutant)
        )
        denominator = f"sqrt(regr_sxx({pollutant}, {measure})) * sqrt(regr_syy({pollutant}, {measure}))"
        pearson_r = f"try_divide(regr_sxy({pollutant}, {measure}), {denominator})"
        return (
            f"struct('{measure}' AS weather_measure, '{pollutant}' AS pollutant, "
            f"count({measure}, {pollutant}) AS hours, "
            f"if({has_variance}, sign({pearson_r}) * least(abs({pearson_r}), 1), NULL) AS correlation)"
        )

    correlation_exprs = ", ".join(
        build_correlation_expr(*pair)
        for pair in product(_CORRELATION_WEATHER_COLUMNS, _CORRELATION_POLLUTANTS)
    )
    correlations = hourly_means.groupBy(*PLACE_KEYS).agg(
        expr(f"array({correlation_exprs}) AS pairings")
    )
    return correlations.select(*PLACE_KEYS, inline("pairings")).where(
        f"hours >= {min_hours}"
    )


def latest_city_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each place's latest weather, air readings and AQI for the world map."""
    return get_latest_conditions(*_read_history_tables(spark, data_dir))


def air_with_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every air reading with its place's latest weather from the preceding two hours."""
    weather, air = _read_history_tables(spark, data_dir)
    return join_weather_asof(
        air.select("row_id", *PLACE_KEYS, "created_at", "pm2_5"), weather
    )


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of wind speed and temperature with PM2.5 and ozone for each place."""
    return correlate_weather_with_pollution(*_read_history_tables(spark, data_dir))


def _read_history_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    weather = read_table(spark, data_dir, "weather_history")
    return weather, read_table(spark, data_dir, "air_history")
