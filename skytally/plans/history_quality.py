"""Data quality reports on gaps, stuck values and outliers in the history tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hour, lag, lead, struct

from skytally.functions.clock import HOUR, period_number, to_micros
from skytally.functions.numbers import exact_difference, exact_midpoint
from skytally.operators.joins import lookup
from skytally.operators.ordered import find_constant_runs
from skytally.operators.quantiles import MEDIAN_RANKS, values_at_ranks
from skytally.operators.series import (
    group_by_place_hour,
    hour_start,
    filter_valid_readings,
)
from skytally.schemas import PLACE_KEYS
from skytally.sources.tables import read_feed_tables, read_table


def find_gaps(history: DataFrame, threshold_micros: int = 3 * HOUR) -> DataFrame:
    """Find gaps longer than `threshold_micros` between consecutive rows per `source` and place.

    Such a gap cannot fit within a time bucket of that width, so only the first and last
    timestamp of each bucket need to be sorted.
    """
    series_keys = ("source", *PLACE_KEYS)
    bucket = period_number(col("created_at"), threshold_micros).alias("period")
    bucket_bounds = (
        filter_valid_readings(history)
        .groupBy(*series_keys, bucket)
        .agg(F.min("created_at").alias("gap_end"), F.max("created_at").alias("last"))
    )
    previous_timestamp = lag("last").over(
        Window.partitionBy(*series_keys).orderBy("period")
    )
    gap_micros = to_micros(col("gap_end")) - to_micros(col("gap_start"))
    return (
        bucket_bounds.withColumn("gap_start", previous_timestamp)
        .where(gap_micros > threshold_micros)
        .select(
            *series_keys, "gap_start", "gap_end", (gap_micros / HOUR).alias("gap_hours")
        )
    )


def find_stuck_readings(
    weather: DataFrame, min_readings: int = 4, min_hours: int = 6
) -> DataFrame:
    """Find runs of consecutive readings with an identical temperature for each place."""
    is_long_run = f"readings >= {min_readings} AND run_end - run_start >= INTERVAL {min_hours} HOURS"
    readings = filter_valid_readings(weather).where("temperature IS NOT NULL")
    return find_constant_runs(
        readings, PLACE_KEYS, "temperature", "created_at", "row_id", expr(is_long_run)
    )


def interpolate_hourly_gaps(weather: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly mean temperatures per place, filling short gaps by linear interpolation."""
    hourly_means = group_by_place_hour(
        filter_valid_readings(weather, "temperature")
    ).agg(avg("temperature").alias("mean"), count("*").alias("readings"))
    next_row = lead(struct("hour", "mean")).over(
        Window.partitionBy(*PLACE_KEYS).orderBy("hour")
    )
    gap_hours = "next.hour - hour - 1"
    hour_offsets = expr(
        f"explode(sequence(0L, if({gap_hours} <= {max_gap_hours}, {gap_hours}, 0)))"
    )
    interpolated = "mean + (next.mean - mean) * step / (next.hour - hour)"
    return (
        hourly_means.withColumn("next", next_row)
        .withColumn("step", hour_offsets)
        .select(
            *PLACE_KEYS,
            hour_start("hour + step").alias("hour_start"),
            expr(f"if(step = 0, mean, {interpolated}) AS temperature"),
            expr("if(step = 0, readings, 0) AS readings"),
            expr("step > 0 AS filled"),
        )
    )


def find_anomalies(
    weather: DataFrame, max_deviation: float = 10, min_group_size: int = 5
) -> DataFrame:
    """Find temperatures over `max_deviation` degrees from the median for their place and hour of day."""
    group_keys = [*PLACE_KEYS, "hour_of_day"]
    readings = filter_valid_readings(weather).where("temperature IS NOT NULL")
    readings_with_hour = readings.withColumn("hour_of_day", hour("created_at"))
    medians = (
        values_at_ranks(readings_with_hour, group_keys, "temperature", MEDIAN_RANKS)
        .where(f"size >= {min_group_size}")
        .select(
            *group_keys,
            exact_midpoint(*MEDIAN_RANKS).alias("usual"),
            col("size").alias("group_size"),
        )
    )
    return (
        lookup(readings_with_hour, medians, group_keys)
        .withColumn("deviation", exact_difference("temperature", "usual"))
        .where(F.abs("deviation") > max_deviation)
        .select(
            "row_id",
            *PLACE_KEYS,
            "created_at",
            "temperature",
            "usual",
            "deviation",
            "group_size",
        )
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than three hours in each place's stored readings."""
    return find_gaps(read_feed_tables(spark, data_dir, "history", label="source"))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperatures unchanged for six hours or more, which suggests a stale source."""
    return find_stuck_readings(read_table(spark, data_dir, "weather_history"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an hourly temperature series per place, interpolating gaps of up to six hours."""
    return interpolate_hourly_gaps(read_table(spark, data_dir, "weather_history"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperatures over ten degrees from the median for their place and hour of day."""
    return find_anomalies(read_table(spark, data_dir, "weather_history"))
