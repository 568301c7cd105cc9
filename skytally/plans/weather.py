"""Dashboard tables built from the stored weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, to_date

from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import exact_difference, exact_mean
from skytally.operators.series import (
    group_by_place_day,
    group_by_place_hour,
    hour_start,
    previous_day_value,
    filter_valid_readings,
)
from skytally.sources.tables import read_table

# Maps each extreme to (measure, sign). Minimizing sign * measure selects that extreme.
_EXTREMES = {
    "hottest": ("temperature", -1),
    "coldest": ("temperature", 1),
    "windiest": ("wind_speed", -1),
}


def roll_up_hours(weather: DataFrame) -> DataFrame:
    """Aggregate by place and local hour, nulling out-of-range values but keeping their rows."""
    cleaned_measures = nullify_out_of_range(
        "temperature", "humidity", "pressure", "wind_speed"
    )
    hourly_stats = group_by_place_hour(
        filter_valid_readings(weather).withColumns(cleaned_measures)
    ).agg(
        count("*").alias("readings"),
        avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("humidity").alias("mean_humidity"),
        avg("pressure").alias("mean_pressure"),
        F.max("wind_speed").alias("max_wind_speed"),
    )
    return hourly_stats.withColumn("hour", hour_start()).withColumnRenamed(
        "hour", "hour_start"
    )


def compute_daily_changes(weather: DataFrame) -> DataFrame:
    """Compute daily low, high and mean temperature per place, and the mean's day-over-day change.

    If a low or high occurs more than once, its earliest timestamp is used.
    """
    daily_stats = group_by_place_day(filter_valid_readings(weather, "temperature")).agg(
        count("*").alias("readings"),
        F.min("temperature").alias("low"),
        expr("min(struct(temperature, created_at)).created_at AS low_at"),
        F.max("temperature").alias("high"),
        expr("min(struct(-temperature, created_at)).created_at AS high_at"),
        exact_mean("temperature", 2).alias("mean_temperature"),
    )
    return (
        daily_stats.withColumn("day_before", previous_day_value("mean_temperature"))
        .withColumn("change", exact_difference("mean_temperature", "day_before"))
        .drop("day_before")
    )


def find_extremes(weather: DataFrame) -> DataFrame:
    """Find the hottest, coldest and windiest reading per country and day (earliest on ties)."""
    agg_exprs = (
        f"min(struct({sign} * {measure}, created_at, row_id, {measure} AS extreme_value, city)) "
        f"FILTER (WHERE {measure} IS NOT NULL) AS {kind}"
        for kind, (measure, sign) in _EXTREMES.items()
    )
    return (
        filter_valid_readings(weather)
        .withColumns(nullify_out_of_range("temperature", "wind_speed"))
        .groupBy("country", to_date("created_at").alias("day"))
        .agg(*map(expr, agg_exprs))
        .unpivot(["country", "day"], list(_EXTREMES), "kind", "winner")
        .where("winner IS NOT NULL")
        .select("country", "day", "kind", "winner.*")
        .select(
            "country", "day", "kind", "extreme_value", "city", "created_at", "row_id"
        )
    )


def hourly_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather aggregates per place and local hour, for time-series panels."""
    return roll_up_hours(read_table(spark, data_dir, "weather_history"))


def daily_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily low, high and mean temperature per place, with the day-over-day change."""
    return compute_daily_changes(read_table(spark, data_dir, "weather_history"))


def weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and when each country was hottest, coldest and windiest on each day."""
    return find_extremes(read_table(spark, data_dir, "weather_history"))
