"""Streaming monitors for the raw topics: throughput, hot keys and dead letters."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from skytally.operators.feeds import FEED_STEPS
from skytally.operators.joins import union_all, union_with_label
from skytally.operators.ordered import top_n_per_key
from skytally.operators.parse import extract_dead_letters, with_dead_letter
from skytally.operators.payload import with_payload
from skytally.operators.windows import Windows
from skytally.session import cached
from skytally.sources.tables import open_stored_topics
from skytally.sources.topics import Topic, stream_topics
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.streaming.window_tables import upsert_windows
from skytally.workspace import Workspace


def route_dead_letters(
    messages: Mapping[str, Topic], workspace: Workspace, pace: RunPolicy = DRAIN
) -> DataFrame:
    """Append invalid messages from the raw topics to the `dead_letters` table and return it."""
    invalid_by_feed = {
        feed: extract_dead_letters(
            with_dead_letter(FEED_STEPS[feed].parse(topic.stream()))
        )
        for feed, topic in messages.items()
    }
    table = workspace.append_table("dead_letters")
    checkpoint = workspace.checkpoint("dead_letters")
    run_streams(
        Stream(union_with_label("topic", invalid_by_feed), table.write, checkpoint),
        pace=pace,
    )
    return table.read()


def track_throughput(
    messages: Mapping[str, Topic],
    workspace: Workspace,
    lateness: str | None = None,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Maintain the `throughput` table: message, key and byte counts per topic and minute.

    The stream aggregates per key, giving exact distinct counts without collecting keys into a set.
    """
    value_bytes = expr("bigint(nvl(octet_length(msg_value), 0))")
    keys = ["topic", "msg_key"]
    key_metrics = Windows("1 minute", lateness=lateness).aggregate(
        with_payload(stream_topics(messages), "msg_value"),
        keys,
        count("*").alias("messages"),
        expr("count_if(NOT is_object) AS unreadable"),
        F.sum(value_bytes).alias("value_bytes"),
        F.max(value_bytes).alias("max_value_bytes"),
    )

    def aggregate_by_topic(counts: DataFrame) -> DataFrame:
        return counts.groupBy("topic", "window_start").agg(
            F.sum("messages").alias("messages"),
            count("msg_key").alias("distinct_keys"),
            expr("sum(if(isnull(msg_key), messages, 0)) AS null_keys"),
            F.sum("unreadable").alias("unreadable"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("max_value_bytes").alias("max_value_bytes"),
        )

    topic_metrics = upsert_windows(
        "throughput", key_metrics, keys, workspace, pace, aggregate_by_topic
    )
    return topic_metrics.withColumnRenamed("window_start", "minute_start")


def track_heavy_hitters(
    messages: Mapping[str, Topic],
    workspace: Workspace,
    share: float = 0.01,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Return the keys that account for at least `share` of a topic's keyed messages.

    The result may include false positives, each accounting for more than `share / 2`.
    The `key_counters` table is a mergeable Misra-Gries summary (Agarwal et al., 2012) of about
    `4 / share` rows per topic. An `estimate` undercounts by at most `share / 4` of the `total`.
    """
    capacity = ceil(4 / share)
    table = workspace.snapshot_table("key_counters")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        increments = batch_df.selectExpr(
            "topic", "msg_key", "1L AS estimate", "1L AS added", "0L AS total"
        )
        merged = union_all(
            [increments, table.read()] if table.commits_made() else [increments]
        )
        counters = merged.groupBy("topic", "msg_key").agg(
            *(F.sum(name).alias(name) for name in ("estimate", "added", "total"))
        )
        with cached(counters):
            totals = counters.groupBy("topic").agg(
                expr("max(total) + sum(added) AS total")
            )
            top_counters = top_n_per_key(
                counters, ["topic"], [desc("estimate"), "msg_key"], capacity
            )
            decrement = F.max(expr(f"if(position = {capacity}, estimate, 0)"))
            new_estimate = col("estimate") - decrement.over(Window.partitionBy("topic"))
            updated_counters = top_counters.select(
                "topic", "msg_key", new_estimate.alias("estimate")
            )
            table.write(updated_counters.join(totals, "topic"), batch_id)

    message_keys = (
        stream_topics(messages).where("msg_key IS NOT NULL").select("topic", "msg_key")
    )
    run_streams(
        Stream(message_keys, process_batch, workspace.checkpoint("key_counters")),
        pace=pace,
    )
    return table.read().where(col("estimate") > col("total") * (share * 0.7))


def dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the invalid messages from both raw topics, each with a reason and payload preview."""
    topics = open_stored_topics(spark, data_dir, "messages")
    return route_dead_letters(topics, Workspace.at(spark, out_dir))


def topic_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages, bytes, distinct keys and unreadable payloads per raw topic and minute."""
    topics = open_stored_topics(spark, data_dir, "messages")
    return track_throughput(topics, Workspace.at(spark, out_dir))


def heavy_message_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find hot city keys that account for at least 1% of a raw topic and skew its partitions."""
    topics = open_stored_topics(spark, data_dir, "messages")
    return track_heavy_hitters(topics, Workspace.at(spark, out_dir))
