"""Health checks for the two retained raw topics.

Functions that take `messages` expect both topics in one DataFrame, identified by `topic`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    map_from_arrays,
    parse_json,
    regexp_replace,
    to_json,
)

from skytally.functions.clock import MINUTE, SECOND, floor_time, to_micros
from skytally.functions.python_udfs import json_paths
from skytally.operators.joins import lookup
from skytally.operators.ordered import with_preceding_max
from skytally.operators.parse import placed_messages
from skytally.operators.payload import with_payload
from skytally.schemas import FEEDS, PLACE_KEYS
from skytally.session import materialize
from skytally.sources.tables import read_feed_tables, read_table, open_stored_topics
from skytally.sources.topics import read_topics

# Matches up to and including the next JSON string or number value. Group 1 captures the
# preceding text, including keys. Group 2 captures the opening quote if the value is a string.
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_SCALAR_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}\s*+:)*+)(?:("){_STRING_BODY_PATTERN}|[\d-][\d.eE+-]*+)'


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Profile the JSON paths and types in each topic's objects: frequency, first and last seen.

    Payloads vary far more in value than in structure, so strings and numbers are replaced with
    placeholders and only the distinct shapes are traversed.
    """
    time_range_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    shape = regexp_replace("msg_value", _NEXT_SCALAR_PATTERN, r"$1$2\0$2")
    shapes = materialize(
        with_payload(messages, "msg_value")
        .where("is_object")
        .withColumns({"first_seen": col("msg_time"), "last_seen": col("msg_time")})
        .groupBy("topic", shape.alias("shape"))
        .agg(count("*").alias("messages"), *time_range_aggs)
    )
    paths = (
        shapes.withColumn("shape", to_json(parse_json("shape")))
        .select("*", inline(json_paths("shape")))
        .groupBy("topic", "path", "json_type")
        .agg(F.sum("messages").alias("messages"), *time_range_aggs)
    )
    totals = shapes.groupBy("topic").agg(F.sum("messages").alias("total"))
    return lookup(paths, totals, ["topic"]).selectExpr(
        "topic",
        "path",
        "json_type",
        "messages",
        "messages / total AS share",
        "first_seen",
        "last_seen",
    )


def find_late_messages(
    messages: DataFrame, grace_period: int = 30 * SECOND, window_size: int = 2 * MINUTE
) -> DataFrame:
    """Find messages more than `grace_period` behind the maximum event time seen in their topic.

    `window_closed` indicates whether a job that keeps each window open for `grace_period` after
    it ends would have dropped the message. Durations are in microseconds.
    """
    metadata = messages.select("topic", "message_id", "msg_key", "msg_time")
    return (
        _with_delays(metadata, window_size)
        .where(col("delay") > grace_period)
        .select(
            *metadata.columns,
            (col("delay") / SECOND).alias("delay_s"),
            "window_start",
            (col("overdue") >= grace_period).alias("window_closed"),
        )
    )


def count_losses_by_lateness(
    messages: DataFrame,
    lateness_values_s: Sequence[int] = (0, 30, 60, 120, 300, 600, 900, 1800, 3600),
    window_size: int = 2 * MINUTE,
) -> DataFrame:
    """Count messages that arrive after their window closes, per topic and allowed lateness.

    This is an upper bound on dropped messages, since a job closes windows only between batches.
    """
    counts = (
        count_if(col("overdue") >= lateness_s * SECOND)
        for lateness_s in lateness_values_s
    )
    losses = map_from_arrays(lit(list(lateness_values_s)), array(*counts))
    return (
        _with_delays(messages.select("topic", "message_id", "msg_time"), window_size)
        .groupBy("topic")
        .agg(count("*").alias("messages"), losses.alias("losses"))
        .selectExpr("topic", "explode(losses) AS (lateness_s, lost)", "messages")
        .selectExpr("*", "lost / messages AS lost_share")
    )


def reconcile_topics(messages: DataFrame) -> DataFrame:
    """Find observations whose message counts differ between the two topics."""
    counts = (
        placed_messages(messages, texts=["created_at"])
        .groupBy(*PLACE_KEYS, "created_at")
        .agg(
            *(expr(f"count_if(topic = '{feed}') AS {feed}_count") for feed in FEEDS),
            F.min("msg_time").alias("first_sent"),
        )
    )
    finding_expr = (
        "CASE 0 WHEN air_count THEN 'no_air' WHEN weather_count THEN 'no_weather' END"
    )
    return counts.where("weather_count != air_count").selectExpr(
        "* EXCEPT (first_sent)",
        f"nvl({finding_expr}, 'uneven') AS finding",
        "first_sent",
    )


def find_silent_cities(
    cities: DataFrame, messages: DataFrame, lookback: str = "10 minutes"
) -> DataFrame:
    """Find listed cities with no recent messages in one or both topics.

    Cities are matched by name on the message key. The `lookback` interval ends at the latest
    message time across both topics.
    """
    last_seen = messages.groupBy(col("msg_key").alias("name")).agg(
        *(
            expr(f"max(if(topic = '{feed}', msg_time, NULL)) AS last_{feed}")
            for feed in FEEDS
        )
    )
    cutoff = messages.selectExpr(f"max(msg_time) - INTERVAL '{lookback}'").scalar()
    silent_in_expr = """
        CASE
            WHEN last_weather > since AND last_air > since THEN NULL
            WHEN last_weather > since THEN 'air'
            WHEN last_air > since THEN 'weather'
            ELSE 'both'
        END AS silent_in"""
    return (
        lookup(cities, last_seen, ["name"], "left")
        .withColumn("since", cutoff)
        .selectExpr(
            "city_id",
            "name",
            "country_name",
            "last_weather",
            "last_air",
            silent_in_expr,
        )
        .where("silent_in IS NOT NULL")
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the raw topics to detect schema drift."""
    return profile_payloads(
        read_topics(open_stored_topics(spark, data_dir, "messages"))
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages over 30 seconds out of order and whether their window would have closed."""
    return find_late_messages(read_feed_tables(spark, data_dir, "messages"))


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many messages the window job could drop at each allowed lateness, for tuning."""
    return count_losses_by_lateness(read_feed_tables(spark, data_dir, "messages"))


def topic_pair_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with mismatched weather and air message counts."""
    return reconcile_topics(
        read_topics(open_stored_topics(spark, data_dir, "messages"))
    )


def silent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed cities missing from at least one raw topic in the last ten minutes of data."""
    cities = read_table(spark, data_dir, "cities")
    return find_silent_cities(cities, read_feed_tables(spark, data_dir, "messages"))


def _with_delays(messages: DataFrame, window_size: int) -> DataFrame:
    """Add how far each message (`delay`) and its window end (`overdue`) lag the high watermark.

    The high watermark is the maximum event time of the preceding messages in the topic.
    """
    event_time_us = to_micros(col("msg_time"))
    window_start = floor_time(col("msg_time"), window_size)
    high_watermark = col("high_mark")
    return with_preceding_max(
        messages, ["topic"], "message_id", event_time_us, "high_mark"
    ).withColumns(
        {
            "window_start": window_start,
            "delay": high_watermark - event_time_us,
            "overdue": high_watermark - to_micros(window_start) - window_size,
        }
    )
