"""Side outputs of the windowed jobs: dead letters, late-message counts and debug output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from skytally.operators.feeds import FEED_STEPS
from skytally.operators.parse import extract_dead_letters, with_dead_letter
from skytally.operators.tuning import optimizer_barrier
from skytally.operators.windows import Windows
from skytally.sinks.folders import AppendTable
from skytally.sources.topics import Topic
from skytally.streaming.runtime import Stream
from skytally.workspace import Workspace

_DEAD_LETTER_SCHEMA = "message_id bigint, msg_time timestamp_ntz, msg_key string, reason string, preview string"
_INPUT_COUNTS_SCHEMA = "window_start timestamp_ntz, received bigint, summarized bigint"


def parse_feed_once(feed: str, source: Topic) -> DataFrame:
    """Parse a feed into a stream of readings with a `dead_letter` column, for reuse across branches.

    Spark evaluates each branch of a union independently, up to a shared shuffle.
    Shuffling the narrow parsed rows is much cheaper than parsing the JSON twice.
    """
    return optimizer_barrier(
        with_dead_letter(FEED_STEPS[feed].parse(source.stream())).repartition(
            "message_id"
        )
    )


def dead_letter_branch(readings: DataFrame) -> DataFrame:
    """Select dead letters to union with an aggregation, bypassing its state and watermark."""
    return readings.where("dead_letter IS NOT NULL").select("dead_letter")


def dead_letter_table(workspace: Workspace, feed: str) -> AppendTable:
    return workspace.append_table(f"{feed}_dead_letters", schema=_DEAD_LETTER_SCHEMA)


def write_dead_letters(
    batch_df: DataFrame, workspace: Workspace, feed: str, batch_id: str
) -> None:
    dead_letter_table(workspace, feed).write(extract_dead_letters(batch_df), batch_id)


def write_input_counts(
    batch_df: DataFrame,
    windows: Windows,
    workspace: Workspace,
    feed: str,
    batch_id: str,
) -> None:
    """Write a batch's per-window counts of messages received (by `msg_time`) and summarized."""
    received = windows.aggregate(
        batch_df.select("msg_time"), [], count("*"), lit(0).cast("long")
    )
    summarized = batch_df.where("readings IS NOT NULL").groupBy("window_start")
    counts = received.union(summarized.agg(lit(0), F.sum("readings")))
    _intake(workspace, feed).write(
        counts.toDF("window_start", "received", "summarized"), batch_id
    )


def count_late_drops(workspace: Workspace, feed: str) -> DataFrame:
    """Count the messages `dropped` for arriving after their window closed, per window.

    Only windows up to and including the latest published one are counted.
    """
    counts = _intake(workspace, feed).read()
    latest_published = (
        counts.where("summarized > 0").select(F.max("window_start")).scalar()
    )
    closed_windows = counts.where(col("window_start") <= latest_published).groupBy(
        "window_start"
    )
    return closed_windows.agg(expr("sum(received - summarized) AS dropped")).where(
        "dropped > 0"
    )


def build_console_stream(feed: str, source: Topic, checkpoint: str) -> Stream:
    readings = FEED_STEPS[feed].parse(source.stream()).drop("msg_value")
    return Stream(readings, make_batch_printer(f"{feed} readings"), checkpoint)


def make_batch_printer(title: str) -> Callable[[DataFrame, str], None]:
    def print_batch(batch_df: DataFrame, batch_id: str) -> None:
        print(f"{title}, batch {batch_id}")
        batch_df.show(truncate=False)

    return print_batch


def _intake(workspace: Workspace, feed: str) -> AppendTable:
    return workspace.append_table(f"{feed}_intake", schema=_INPUT_COUNTS_SCHEMA)
