"""Backfill two-minute means from the retained raw topics, with stricter rules than the live job.

Same-named cities in different countries are aggregated separately, invalid messages are quarantined
instead of counted as zeros, and a missing pollutant does not lower its mean. Tables are partitioned
by day, and a run overwrites only the partitions that its input covers.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from skytally.functions.air_index import air_index
from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import exact_mean
from skytally.operators.feeds import FEED_STEPS
from skytally.operators.parse import extract_dead_letters, with_dead_letter
from skytally.operators.windows import TWO_MINUTE_WINDOWS, summarize_weather
from skytally.schemas import PLACE_KEYS, POLLUTANTS, WEATHER_MEASURES
from skytally.session import cached
from skytally.sources.tables import open_stored_topic
from skytally.workspace import Workspace


def backfill_weather(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Rebuild the `weather_backfill` partitions covered by `messages` and return the table."""
    return _backfill("weather", messages, _weather_means, workspace)


def backfill_air(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Rebuild the `air_backfill` partitions covered by `messages` and return the table."""
    return _backfill("air", messages, _air_means, workspace)


def weather_replay_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill two-minute weather means per place from the raw topic, partitioned by day."""
    messages = open_stored_topic(spark, data_dir, "weather_messages").read()
    return backfill_weather(messages, Workspace.at(spark, out_dir))


def air_replay_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill two-minute air means and AQI per place from the raw topic, partitioned by day."""
    messages = open_stored_topic(spark, data_dir, "air_messages").read()
    return backfill_air(messages, Workspace.at(spark, out_dir))


def _backfill(
    feed: str,
    messages: DataFrame,
    compute_means: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    table = workspace.partition_table(f"{feed}_backfill", "day")
    quarantine = workspace.partition_table(f"{feed}_backfill_quarantine", "day")
    with cached(with_dead_letter(FEED_STEPS[feed].parse(messages))) as readings:
        day = to_date("msg_time")
        days = [
            row[0] for row in readings.select(day.cast("string")).distinct().collect()
        ]
        quarantine.replace(days, extract_dead_letters(readings).withColumn("day", day))
        windows = compute_means(readings.where("dead_letter IS NULL"))
        key_cols = [*PLACE_KEYS, "window_start"]
        value_cols = [name for name in windows.columns if name not in key_cols]
        table.replace(
            days,
            windows.select(
                *key_cols, to_date("window_start").alias("day"), *value_cols
            ),
        )
    return table.read()


def _weather_means(readings: DataFrame) -> DataFrame:
    return summarize_weather(readings, TWO_MINUTE_WINDOWS, PLACE_KEYS).select(
        *PLACE_KEYS,
        "window_start",
        "readings",
        *WEATHER_MEASURES,
        "lat",
        "lon",
        "created_at",
    )


def _air_means(readings: DataFrame) -> DataFrame:
    means = TWO_MINUTE_WINDOWS.aggregate(
        readings.withColumns(nullify_out_of_range(*POLLUTANTS)),
        PLACE_KEYS,
        count("*").alias("readings"),
        *(exact_mean(name, 2).alias(name) for name in POLLUTANTS),
    )
    return means.withColumn("aqi", air_index())
