"""Stage two: aggregate the raw topics into summary topics of two-minute means per city.

When a window is published depends on `Windows.lateness`:

* If unset, no message is dropped as late. A run drains its topic, then publishes each updated
  window once. If a later run finds more messages for a window, it publishes an updated summary,
  which supersedes the earlier one in `read_published_summaries` and in the loaded tables.
* If set, it is the watermark delay. Once the watermark passes a window's end, it is published and
  its state is evicted. Continuous jobs require this. `count_late_drops` counts dropped late data.

Invalid messages are aggregated with their placeholder values. All of them, however late, are
written to `<feed>_dead_letters`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.functions.clock import format_time
from skytally.operators.feeds import FEED_STEPS
from skytally.operators.joins import union_all, union_with_label
from skytally.operators.windows import (
    TWO_MINUTE_WINDOWS,
    Windows,
    deduplicate_summaries,
    sort_by_window,
    parse_summaries,
    to_summary_messages,
)
from skytally.schemas import AIR_READING, FEEDS, WEATHER_READING
from skytally.session import cached
from skytally.sources.tables import open_stored_topic, open_stored_topics
from skytally.sources.topics import FolderTopic, Topic
from skytally.streaming import side_outputs
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

_STAGING_SCHEMA = (
    "msg_time timestamp_ntz, msg_key string, msg_value string, "
    "window_start timestamp_ntz, readings bigint"
)


def aggregate(
    source_topics: Mapping[str, Topic],
    workspace: Workspace,
    *,
    windows: Windows = TWO_MINUTE_WINDOWS,
    pace: RunPolicy = DRAIN,
    debug: bool = False,
) -> None:
    """Aggregate the given feeds concurrently, each from its own checkpoint.

    If `debug` is set, also print the first parsed readings and summaries of every batch.
    """
    if pace.every and not windows.lateness:
        raise ValueError(
            "A job that keeps running needs a lateness to tell when windows end"
        )
    summary_streams, publish_streams = [], []
    for feed, source in source_topics.items():
        target = workspace.topic(f"{feed}_summaries")
        if _needs_staging(source, windows):
            staging = FolderTopic(
                workspace.spark, workspace.path("drafts", feed), _STAGING_SCHEMA
            )
            publish_streams.append(
                _release(staging, target, workspace.checkpoint(f"{feed}_release"))
            )
            target = staging
        summary_streams.append(
            _build_summary_stream(feed, source, target, workspace, windows, debug)
        )
        if debug:
            checkpoint = workspace.checkpoint(f"{feed}_debug")
            summary_streams.append(
                side_outputs.build_console_stream(feed, source, checkpoint)
            )
    if run_streams(*summary_streams, pace=pace):
        run_streams(*publish_streams)


def read_published_summaries(
    workspace: Workspace, feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """Read and parse the most complete summary per window. Fields missing from a topic are null."""
    topics = workspace.topics("summaries")
    summaries = {
        feed: parse_summaries(topics[feed].read(), FEED_STEPS[feed].summary_fields)
        for feed in feeds
    }
    return union_with_label(
        "topic", {feed: deduplicate_summaries(summaries[feed]) for feed in feeds}
    )


def weather_window_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish two-minute weather means per city, and list them."""
    value_cols = (name for name in WEATHER_READING if name != "city")
    summaries_df = _aggregate_feed("weather", spark, data_dir, out_dir)
    return summaries_df.select("city", "window_start", "readings", *value_cols)


def air_window_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish two-minute pollutant means per city, and list them."""
    summaries_df = _aggregate_feed("air", spark, data_dir, out_dir)
    return summaries_df.select("city_key", "window_start", "readings", *AIR_READING)


def aggregate_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    debug: bool = False,
) -> DataFrame:
    """Run the weather and air aggregations as one job, and list the published messages."""
    workspace = Workspace.at(spark, out_dir)
    aggregate(open_stored_topics(spark, data_dir, "messages"), workspace, debug=debug)
    return read_published_summaries(workspace).select(
        "topic",
        "city_key",
        "window_start",
        "country",
        format_time(col("created_at")).alias("created_at"),
        "temperature",
        "humidity",
        "pm2_5",
        "aqi",
        "msg_value",
    )


def _aggregate_feed(
    feed: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    workspace = Workspace.at(spark, out_dir)
    aggregate({feed: open_stored_topic(spark, data_dir, f"{feed}_messages")}, workspace)
    return read_published_summaries(workspace, (feed,))


def _needs_staging(source: Topic, windows: Windows) -> bool:
    """Return whether later batches may update a window, requiring staging until the drain ends."""
    return bool(source.batch_limit) and not windows.lateness


def _build_summary_stream(
    feed: str,
    source: Topic,
    target: Topic,
    workspace: Workspace,
    windows: Windows,
    debug: bool,
) -> Stream:
    steps = FEED_STEPS[feed]
    readings_df = side_outputs.parse_feed_once(feed, source)
    if windows.lateness:
        side_output_df = readings_df.select("msg_time", "dead_letter")
    else:
        side_output_df = side_outputs.dead_letter_branch(readings_df)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            side_outputs.write_dead_letters(batch_df, workspace, feed, batch_id)
            if windows.lateness:
                side_outputs.write_input_counts(
                    batch_df, windows, workspace, feed, batch_id
                )
            summaries_df = batch_df.where("readings IS NOT NULL").drop(
                *side_output_df.columns
            )
            messages_df = to_summary_messages(summaries_df, steps.summary_fields)
            # Staged summaries are sorted later, when `_release` publishes them.
            if not _needs_staging(source, windows):
                messages_df = sort_by_window(messages_df)
            target.publish(messages_df, batch_id)
            if debug:
                side_outputs.make_batch_printer(f"{feed} summaries")(
                    summaries_df, batch_id
                )

    combined_df = union_all(
        [steps.summarize(readings_df, windows, ("city",)), side_output_df]
    )
    output_mode = "append" if windows.lateness else "update"
    return Stream(
        combined_df, process_batch, workspace.checkpoint(f"{feed}_windows"), output_mode
    )


def _release(staging: Topic, target: Topic, checkpoint: str) -> Stream:
    """Build a stream that publishes the most complete newly staged summary for each window.

    Deduplication uses the output's partitioning and order, so both share one shuffle and one
    sort. Even a high-volume city has at most one staged summary per window and batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = deduplicate_summaries(
            batch_df.repartition("msg_key"), ("window_start", "msg_key")
        )
        target.publish(sort_by_window(deduped_df), batch_id)

    return Stream(staging.stream(), process_batch, checkpoint)
