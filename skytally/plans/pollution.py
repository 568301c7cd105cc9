"""Dashboard tables built from the stored air readings, mostly covering PM2.5."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    expr,
    hour,
    lit,
    pmod,
    row_number,
    sequence,
)

from skytally.functions.air_index import UNHEALTHY_PM2_5
from skytally.functions.numbers import exact_mean
from skytally.functions.python_udfs import slope_summary
from skytally.operators.joins import lookup
from skytally.operators.ordered import top_n_per_key, with_rolling_24h_stats
from skytally.operators.quantiles import percentiles
from skytally.operators.series import (
    group_by_place_day,
    group_by_place_hour,
    hour_start,
    filter_valid_readings,
    with_ewma,
)
from skytally.schemas import PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_table


def roll_up_countries(air: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by country and day, with subtotals for each and a grand total.

    `place_mean_pm2_5` averages the per-place means, so every place has equal weight
    regardless of its reading count.
    """
    daily_stats = group_by_place_day(filter_valid_readings(air, "pm2_5")).agg(
        F.count("*").alias("n"),
        F.sum("pm2_5").alias("total"),
        F.max("pm2_5").alias("peak"),
    )
    place_stats = daily_stats.groupingSets(
        [[*PLACE_KEYS, "day"], list(PLACE_KEYS)], *PLACE_KEYS, "day"
    ).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    rollup = place_stats.groupingSets(
        [["country", "day"], ["day"]], "country", "day"
    ).agg(
        F.sum("n").alias("readings"),
        F.count("*").alias("places"),
        expr("sum(total) / sum(n) AS mean_pm2_5"),
        expr("avg(total / n) AS place_mean_pm2_5"),
        F.max("peak").alias("max_pm2_5"),
    )
    scope_expr = (
        "nvl2(country, nvl2(day, 'country_day', 'country'), nvl2(day, 'day', 'all'))"
    )
    return rollup.selectExpr(f"{scope_expr} AS scope", "*")


def rank_places(air: DataFrame, count: int = 10, min_readings: int = 6) -> DataFrame:
    """Return each day's top `count` places by mean PM2.5, with their previous-day rank.

    To avoid ranking every place, the previous rank is computed by counting the places that
    sort at or before each top place.
    """
    daily_means = materialize(
        group_by_place_day(filter_valid_readings(air, "pm2_5"))
        .agg(exact_mean("pm2_5", 2).alias("mean_pm2_5"), F.count("*").alias("readings"))
        .where(f"readings >= {min_readings}")
    )
    top_places = top_n_per_key(
        daily_means, ["day"], [desc("mean_pm2_5"), *PLACE_KEYS], count
    )
    sort_key_expr = "struct(-mean_pm2_5 AS rank, country, city) AS standing"
    previous_day = daily_means.selectExpr(
        "date_add(day, 1) AS day", *PLACE_KEYS, sort_key_expr
    )
    join_keys = ["day", *PLACE_KEYS]
    rank_targets = previous_day.join(top_places, join_keys, "semi").withColumnRenamed(
        "standing", "own_standing"
    )
    # All places share the day key, so salt the join and replicate the few top places per bucket.
    num_buckets = air.sparkSession.sparkContext.defaultParallelism
    salted_places = previous_day.withColumn(
        "lane", pmod(F.hash(*PLACE_KEYS), lit(num_buckets))
    ).drop(*PLACE_KEYS)
    rank_targets = rank_targets.withColumn(
        "lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    previous_ranks = (
        lookup(salted_places, rank_targets, ["day", "lane"])
        .where("standing <= own_standing")
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_places.join(previous_ranks, join_keys, "left").select(
        "day", "position", *PLACE_KEYS, "mean_pm2_5", "readings", "previous_position"
    )


def compute_rolling_stats(air: DataFrame) -> DataFrame:
    """Return each PM2.5 reading with its place's rolling 24-hour count, mean and maximum."""
    columns = ("row_id", *PLACE_KEYS, "created_at", "pm2_5")
    rolling_stats = with_rolling_24h_stats(
        filter_valid_readings(air, "pm2_5").select(*columns),
        PLACE_KEYS,
        "created_at",
        "pm2_5",
    )
    return rolling_stats.select(*columns, "readings_24h", "mean_24h", "max_24h")


def find_episodes(
    air: DataFrame, threshold: float = UNHEALTHY_PM2_5, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which a place's mean PM2.5 exceeds `threshold`."""
    hourly_means = group_by_place_hour(filter_valid_readings(air, "pm2_5")).agg(
        exact_mean("pm2_5").alias("mean")
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = col("hour") - row_number().over(
        Window.partitionBy(*PLACE_KEYS).orderBy("hour")
    )
    return (
        hourly_means.where(col("mean") > threshold)
        .withColumn("run", run_id)
        .groupBy(*PLACE_KEYS, "run")
        .agg(
            hour_start("min(hour)").alias("episode_start"),
            hour_start("max(hour) + 1").alias("episode_end"),
            F.count("*").cast("int").alias("hours"),
            F.max("mean").alias("peak_pm2_5"),
            hour_start("min(struct(-mean, hour)).hour").alias("peak_hour"),
            avg("mean").alias("mean_pm2_5"),
        )
        .where(f"hours >= {min_hours}")
        .drop("run")
    )


def profile_daily_cycle(air: DataFrame) -> DataFrame:
    """Compute exact percentiles of NO2, O3 and PM2.5 per country and local hour of day."""
    group_keys = ["country", "pollutant", "hour_of_day"]
    unpivoted = (
        air.where("country IS NOT NULL AND created_at IS NOT NULL")
        .withColumn("hour_of_day", hour("created_at"))
        .selectExpr(
            "*", "stack(3, 'no2', no2, 'o3', o3, 'pm2_5', pm2_5) AS (pollutant, value)"
        )
        .where("value >= 0")
    )
    return percentiles(unpivoted, group_keys, "value", (10, 50, 90)).withColumnRenamed(
        "size", "readings"
    )


def estimate_trends(air: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the outlier-robust Theil-Sen slope of each place's daily mean PM2.5.

    Each place's daily means are collected into one row, so pairs of days are never expanded
    into separate rows.
    """
    daily_means = group_by_place_day(filter_valid_readings(air, "pm2_5")).agg(
        exact_mean("pm2_5", 2).alias("y")
    )
    series = daily_means.groupBy(*PLACE_KEYS).agg(
        F.count("*").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        expr("sort_array(collect_list(struct(unix_date(day) AS x, y))) AS points"),
    )
    return (
        series.where(f"days >= {max(min_days, 2)}")
        .withColumn("slopes", slope_summary("points"))
        .selectExpr(
            "* EXCEPT (points, slopes)",
            "slopes.median AS slope_per_day",
            "slopes.rising AS rising_pairs",
            "slopes.falling AS falling_pairs",
        )
    )


def smooth_hourly_means(air: DataFrame, half_life_hours: float = 3) -> DataFrame:
    """Smooth each place's hourly mean PM2.5 with an exponentially weighted moving average."""
    hourly_means = group_by_place_hour(filter_valid_readings(air, "pm2_5")).agg(
        avg("pm2_5").alias("hourly_mean")
    )
    return with_ewma(hourly_means, "hourly_mean", half_life_hours).select(
        *PLACE_KEYS, hour_start().alias("hour_start"), "hourly_mean", "smoothed"
    )


def country_air_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 by country and day, with country, day and global totals."""
    return roll_up_countries(read_table(spark, data_dir, "air_history"))


def most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places with the highest mean PM2.5 on each day."""
    return rank_places(read_table(spark, data_dir, "air_history"))


def rolling_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid PM2.5 reading with its place's rolling 24-hour mean and maximum."""
    return compute_rolling_stats(read_table(spark, data_dir, "air_history"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of three or more consecutive hours of unhealthy PM2.5."""
    return find_episodes(read_table(spark, data_dir, "air_history"))


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's typical NO2, O3 and PM2.5 levels by local hour of day."""
    return profile_daily_cycle(read_table(spark, data_dir, "air_history"))


def pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether PM2.5 is rising or falling in each place."""
    return estimate_trends(read_table(spark, data_dir, "air_history"))


def smoothed_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly PM2.5 per place, smoothed with a half-life of three hours."""
    return smooth_hourly_means(read_table(spark, data_dir, "air_history"))
