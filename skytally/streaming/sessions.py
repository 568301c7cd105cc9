"""Streaming sessionization of messages by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    session_window,
)

from skytally.functions.clock import HOUR, period_number, to_instant
from skytally.operators.joins import union_all
from skytally.operators.windows import Windows
from skytally.session import cached, session_settings
from skytally.sinks.folders import PartitionOverwriteTable
from skytally.sources.tables import open_stored_topic
from skytally.sources.topics import Topic
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

_SESSION_SCHEMA = (
    "msg_key string, session_start timestamp_ntz, session_end timestamp_ntz, messages bigint, "
    "hour bigint"
)
# Pre-aggregate each key's messages into sessions before the shuffle to reduce skew from hot keys.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def track_sessions(
    messages: Topic,
    workspace: Workspace,
    gap: str = "5 minutes",
    lateness: str | None = None,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Maintain the `sessions` table, grouping each key's consecutive messages at most `gap` apart.

    The table is partitioned by session end hour. A batch overwrites only the partitions of the
    sessions it extends or merges, however late its messages are. If `lateness` is set, each
    session is instead appended once, when the watermark closes it.
    """
    keyed_messages = (
        messages.stream().select("msg_key", "msg_time").where("msg_key IS NOT NULL")
    )
    checkpoint = workspace.checkpoint("sessions")
    if lateness:
        table = workspace.append_table("sessions")
        events = keyed_messages.withColumn("sent_at", to_instant(col("msg_time")))
        window = session_window("sent_at", gap)
        sessions = (
            events.withWatermark("sent_at", lateness)
            .groupBy("msg_key", window)
            .agg(*_session_aggregates())
        )
        stream = Stream(sessions.drop("session_window"), table.write, checkpoint)
    else:
        table = workspace.partition_table("sessions", "hour", schema=_SESSION_SCHEMA)
        stream = Stream(
            keyed_messages, lambda *args: _merge_batch(table, gap, *args), checkpoint
        )
    with session_settings(workspace.spark, _MERGE_BEFORE_SHUFFLE):
        run_streams(stream, pace=pace)
    return table.read().drop("hour")


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each city's reporting sessions; gaps between sessions are outages."""
    topic = open_stored_topic(spark, data_dir, "weather_messages")
    return track_sessions(topic, Workspace.at(spark, out_dir))


def _session_aggregates() -> tuple[Column, ...]:
    return (
        F.min("msg_time").alias("session_start"),
        F.max("msg_time").alias("session_end"),
        count("*").alias("messages"),
    )


def _merge_batch(
    table: PartitionOverwriteTable, gap: str, batch_df: DataFrame, batch_id: str
) -> None:
    # A key's messages within a tumbling window of length `gap` always belong to the same session.
    with cached(
        Windows(gap).aggregate(batch_df, ["msg_key"], *_session_aggregates())
    ) as partial_sessions:
        lookback_start = expr(f"min(session_start) - INTERVAL '{gap}'")
        [min_hour] = partial_sessions.agg(period_number(lookback_start, HOUR)).first()
        hours = (
            []
            if min_hour is None
            else [h for h in table.partitions() if int(h) >= min_hour]
        )
        with cached(
            _merge_sessions(union_all([partial_sessions, table.read(hours)]), gap)
        ) as sessions:
            changed_hours_df = (
                sessions.where("is_changed").select(explode("hours")).distinct()
            )
            changed_hours = [hour for (hour,) in changed_hours_df.collect()]
            replacement_df = sessions.where(col("hour").isin(changed_hours)).drop(
                "is_changed", "hours"
            )
            table.replace(changed_hours, replacement_df, batch_id)


def _merge_sessions(sessions: DataFrame, gap: str) -> DataFrame:
    """Merge stored sessions (non-null `hour`) with new partial sessions (null `hour`)."""
    key_window = Window.partitionBy("msg_key").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + expr(f"INTERVAL '{gap}'")
    end_hour = period_number(col("session_end"), HOUR)
    return (
        sessions.withColumn("is_first", is_new_session)
        .withColumn("session", count_if("is_first").over(key_window))
        .groupBy("msg_key", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.max(end_hour).alias("hour"),
            bool_or(isnull("hour")).alias("is_changed"),
            collect_set(end_hour).alias("hours"),
        )
        .drop("session")
    )
