"""Per-city means over processing-time windows, published as each window closes.

This is an alternative to the event-time window job. Messages are assigned to windows by when
they are read, regardless of when they were sent. The windows are not reproducible on replay, but
they do not depend on producer clocks and never wait for late data.

Spark closes a window only when a newer row advances the watermark. A heartbeat stream supplies
those rows, so the last windows are emitted even if the topics go idle. Unlike timers in a stateful
processor, this preserves partial aggregation, which protects the job from skew on a hot city key.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, lit

from skytally.functions.clock import from_instant
from skytally.jobs.aggregate import read_published_summaries
from skytally.operators.feeds import FEED_STEPS
from skytally.operators.joins import union_all, union_with_label
from skytally.operators.parse import UNKNOWN
from skytally.operators.windows import (
    TWO_MINUTE_WINDOWS,
    Windows,
    sort_by_window,
    to_summary_messages,
)
from skytally.schemas import FEEDS
from skytally.session import cached
from skytally.sources.tables import open_stored_topics
from skytally.sources.topics import Topic
from skytally.streaming import side_outputs
from skytally.streaming.runtime import RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

_STARTUP_SECONDS = 2
_PLACEHOLDER_CITY = {"weather": UNKNOWN, "air": None}
_MAIN_MEASURE = {"weather": "temperature", "air": "pm2_5"}


def summarize_by_processing_time(
    topics: Mapping[str, Topic],
    workspace: Workspace,
    windows: Windows = TWO_MINUTE_WINDOWS,
    *,
    every: str = "5 seconds",
    max_windows: int | None = None,
    is_complete: Callable[[str], bool] = lambda feed: False,
    debug: bool = False,
) -> None:
    """Publish each feed's means to its summary topic as the windows close.

    `every` is the trigger interval. The job runs indefinitely, or until each feed has closed
    `max_windows` windows or satisfies `is_complete` after closing one. Invalid messages are written
    to `<feed>_dead_letters`. With `debug`, the first parsed readings and summaries of every batch
    are also printed.
    """
    summary_topics = workspace.topics("summaries")
    closed_counts = dict.fromkeys(topics, 0)
    pending_feeds = set(topics)

    def build_stream(feed: str) -> Stream:
        def publish_batch(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                num_closed, num_invalid = batch_df.agg(
                    count("heartbeat_key"), count("dead_letter")
                ).first()
                if num_invalid:
                    side_outputs.write_dead_letters(batch_df, workspace, feed, batch_id)
                if num_closed:
                    city_summaries = batch_df.where(
                        "heartbeat_key IS NULL AND dead_letter IS NULL"
                    )
                    messages = to_summary_messages(
                        city_summaries, FEED_STEPS[feed].summary_fields
                    )
                    summary_topics[feed].publish(sort_by_window(messages), batch_id)
                    if debug:
                        side_outputs.make_batch_printer(f"{feed} summaries")(
                            city_summaries, batch_id
                        )
                    closed_counts[feed] += num_closed
                    if closed_counts[feed] >= (max_windows or inf) or is_complete(feed):
                        pending_feeds.discard(feed)

        summaries = _summaries(feed, topics[feed], windows)
        return Stream(summaries, publish_batch, workspace.checkpoint(f"{feed}_clock"))

    debug_streams = [
        side_outputs.build_console_stream(
            feed, source, workspace.checkpoint(f"{feed}_clock_debug")
        )
        for feed, source in topics.items()
        if debug
    ]
    run_streams(
        *debug_streams,
        *map(build_stream, topics),
        pace=RunPolicy(every, until=lambda: not pending_feeds),
    )


def drain_by_processing_time(
    topics: Mapping[str, Topic],
    workspace: Workspace,
    windows: Windows = TWO_MINUTE_WINDOWS,
    *,
    every: str = "5 seconds",
    debug: bool = False,
) -> DataFrame:
    """Run until published summaries cover all current messages, then return `get_output_counts`.

    Use this for a graceful shutdown that leaves no data in an open window. Completion is detected
    by comparing counts, so the summary topics must hold all summaries of these messages and no others.
    """
    expected_counts = {feed: topic.read().count() for feed, topic in topics.items()}

    def is_complete(feed: str) -> bool:
        published_count = (
            read_published_summaries(workspace, (feed,))
            .agg(F.sum("readings"))
            .first()[0]
        )
        return (published_count or 0) >= expected_counts[feed]

    summarize_by_processing_time(
        topics, workspace, windows, every=every, is_complete=is_complete, debug=debug
    )
    return get_output_counts(workspace, tuple(topics))


def get_output_counts(
    workspace: Workspace, feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """Return counts of the written output per topic and city.

    `windows` counts the summaries, `readings` the messages in them and `reported` the dead letters,
    which are attributed to the feed's placeholder city. `mean_value` is the mean temperature or
    PM2.5 across the summaries, weighted by `readings`.
    """

    def read_outputs(feed: str) -> DataFrame:
        summaries = read_published_summaries(workspace, (feed,)).selectExpr(
            "city_key", "readings", f"{_MAIN_MEASURE[feed]} AS value"
        )
        dead_letters = side_outputs.dead_letter_table(workspace, feed).read()
        city = lit(_PLACEHOLDER_CITY[feed]).cast("string")
        return union_all(
            [summaries, dead_letters.select(city.alias("city_key"), "reason")]
        )

    outputs = union_with_label("topic", {feed: read_outputs(feed) for feed in feeds})
    return outputs.groupBy("topic", "city_key").agg(
        expr("nvl(sum(readings), 0) AS readings"),
        count("reason").alias("reported"),
        count("readings").alias("windows"),
        expr("sum(value * readings) / sum(readings) AS mean_value"),
    )


def wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both raw topics over a two-minute processing-time window and return the summaries.

    The window is offset to end a few seconds from now, to avoid waiting for the next even minute.
    """
    workspace = Workspace.at(spark, None)
    topics = open_stored_topics(spark, data_dir, "messages")
    windows = replace(
        TWO_MINUTE_WINDOWS, offset=f"{_estimate_ready_time(topics) % 120} seconds"
    )
    summarize_by_processing_time(
        topics, workspace, windows, every="500 milliseconds", max_windows=1
    )
    return read_published_summaries(workspace).drop("msg_value")


def wall_clock_accounting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    debug: bool = False,
) -> DataFrame:
    """Drain both raw topics using one-second processing-time windows and return per-city counts."""
    topics = open_stored_topics(spark, data_dir, "messages")
    workspace = Workspace.at(spark, out_dir)
    windows = Windows("1 second")
    return drain_by_processing_time(
        topics, workspace, windows, every="500 milliseconds", debug=debug
    )


def _estimate_ready_time(topics: Mapping[str, Topic]) -> int:
    """Estimate the Unix time by which streams started now will be reading, based on planning time."""
    start_time = time.time()
    for feed, topic in topics.items():
        _summaries(feed, topic, TWO_MINUTE_WINDOWS)
    now = time.time()
    return ceil(now + 2 * (now - start_time) + _STARTUP_SECONDS)


def _summaries(feed: str, source: Topic, windows: Windows) -> DataFrame:
    """Build a stream of windowed city summaries, one `heartbeat_key` row per window, and dead letters."""
    readings = side_outputs.parse_feed_once(feed, source)
    rate_reader = readings.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = rate_reader.load(rowsPerBatch=1, numPartitions=1).selectExpr(
        "true AS heartbeat"
    )
    timestamped = union_all([readings, heartbeats]).withColumn(
        "msg_time", from_instant(current_timestamp())
    )
    zero_lateness_windows = replace(windows, lateness="0 seconds")
    summaries = FEED_STEPS[feed].summarize(
        timestamped, zero_lateness_windows, ("city", "heartbeat")
    )
    return union_all([summaries, side_outputs.dead_letter_branch(readings)])
