"""Stage three: load the summary topics into the weather and air tables.

Each run consumes the messages that arrived since the previous run and exits, so any scheduler can
trigger it every few minutes. Rejected messages are written to `<feed>_unloadable`, and
`<feed>_ledger` records what each run consumed.
"""

import logging
import time
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.feeds import FEED_STEPS
from skytally.operators.joins import union_with_label
from skytally.operators.table_rows import (
    WINDOW_COLUMNS,
    get_loadable_rows,
    get_rejected_rows,
)
from skytally.schemas import FEEDS, TABLE_COLUMNS
from skytally.session import cached
from skytally.sinks.folders import AppendTable, Table
from skytally.sinks.readings import FixedSchemaTable
from skytally.sources.tables import open_stored_topic
from skytally.sources.topics import Topic
from skytally.streaming.runtime import Stream, run_streams
from skytally.workspace import Workspace

_LEDGER_SCHEMA = (
    "run_at timestamp_ntz, first_message_id bigint, last_message_id bigint, "
    "loaded bigint, rejected bigint"
)

_log = logging.getLogger(__name__)


def load(
    summaries: Mapping[str, Topic],
    workspace: Workspace,
    *,
    tables: Mapping[str, Table] | None = None,
    run_at: datetime | None = None,
    retries: int = 1,
    retry_delay_s: float = 0,
) -> None:
    """Load the given feeds sequentially, weather first; abort if a feed exhausts its retries.

    A failed feed is retried from its checkpoint, without losing or duplicating rows.
    `tables` overrides the workspace's target tables, and `run_at` is the run's UTC timestamp.
    """
    run_at = run_at or datetime.now(UTC).replace(tzinfo=None)
    for feed in sorted(summaries, key=FEEDS.index):
        table = (tables or {}).get(feed) or workspace.loaded_table(feed)
        stream = _build_load_stream(feed, summaries[feed], table, workspace, run_at)
        for retries_left in range(retries, -1, -1):
            try:
                run_streams(stream)
                break
            except StreamingQueryException:
                if not retries_left:
                    raise
                _log.warning(
                    "The %s load failed; trying again in %s s", feed, retry_delay_s
                )
                time.sleep(retry_delay_s)


def append_to_existing(
    summaries: Mapping[str, Topic], tables: Mapping[str, Table], workspace: Workspace
) -> DataFrame:
    """Append to tables with the fixed 14-column reading schema; return both, labelled by `target`.

    Schemas and existing rows are unchanged, since checkpoints, ledgers and rejected messages are
    all stored in `workspace`. The load is append-only: each loadable message adds one row.
    """
    fixed_tables = {
        feed: FixedSchemaTable(tables[feed], TABLE_COLUMNS[feed]) for feed in summaries
    }
    load(summaries, workspace, tables=fixed_tables)
    return union_with_label(
        "target", {feed: table.read() for feed, table in fixed_tables.items()}
    )


def read_loaded_rows(workspace: Workspace) -> DataFrame:
    """Return the union of both tables, labelled by `target`, with nulls for missing columns."""
    return union_with_label(
        "target", {feed: workspace.loaded_table(feed).read() for feed in FEEDS}
    )


def read_load_runs(workspace: Workspace) -> DataFrame:
    """Return one row per topic and non-empty run, with the cumulative count of loaded rows."""
    batches = union_with_label(
        "topic", {feed: _ledger(workspace, feed).read() for feed in FEEDS}
    )
    runs = batches.groupBy("topic", "run_at").agg(
        F.min("first_message_id").alias("first_message_id"),
        F.max("last_message_id").alias("last_message_id"),
        F.sum("loaded").alias("loaded"),
        F.sum("rejected").alias("rejected"),
    )
    cumulative_window = Window.partitionBy("topic").orderBy("run_at")
    return runs.withColumn("table_rows", F.sum("loaded").over(cumulative_window))


def weather_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain the weather summaries into the weather table, and list its rows."""
    return _load_feed("weather", spark, data_dir, out_dir)


def air_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain the air summaries into the air table with their index, and list its rows."""
    return _load_feed("air", spark, data_dir, out_dir)


def _load_feed(
    feed: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    workspace = Workspace.at(spark, out_dir)
    load({feed: open_stored_topic(spark, data_dir, f"{feed}_summaries")}, workspace)
    return workspace.loaded_table(feed).read().drop(*WINDOW_COLUMNS)


def _build_load_stream(
    feed: str, source: Topic, table: Table, workspace: Workspace, run_at: datetime
) -> Stream:
    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(batch):
            table.write(get_loadable_rows(batch), batch_id)
            workspace.append_table(f"{feed}_unloadable").write(
                get_rejected_rows(batch), batch_id
            )
            _ledger(workspace, feed).write(_build_ledger_entry(batch, run_at), batch_id)

    validated = FEED_STEPS[feed].table_rows(source.stream())
    return Stream(validated, process_batch, workspace.checkpoint(f"{feed}_load"))


def _ledger(workspace: Workspace, feed: str) -> AppendTable:
    return workspace.append_table(f"{feed}_ledger", schema=_LEDGER_SCHEMA)


def _build_ledger_entry(validated: DataFrame, run_at: datetime) -> DataFrame:
    entry = validated.selectExpr(
        f"TIMESTAMP_NTZ '{run_at}' AS run_at",
        "min(message_id) AS first_message_id",
        "max(message_id) AS last_message_id",
        "count_if(is_loadable) AS loaded",
        "count_if(NOT is_loadable) AS rejected",
    )
    return entry.where("loaded + rejected > 0")
