"""Incrementally refresh the hourly weather and air table for dashboards from the summary topics.

The table holds means per place and hour, each with its exact running total. New rows are merged
into those totals, so a refresh matches a full rebuild without rereading history. The table is
partitioned by day, and a batch reads and rewrites only the partitions that it has rows for.

All rows have equal weight, including duplicates. Rows without a place or timestamp are dropped. An
out-of-range value is excluded from its mean, but its row is still counted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date

from skytally.functions.air_index import INDEXED_POLLUTANTS, air_index
from skytally.functions.clock import HOUR, floor_time
from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import (
    exact_mean_state,
    finalize_mean,
    merge_mean_states,
)
from skytally.operators.feeds import FEED_STEPS
from skytally.operators.joins import union_all, union_with_label
from skytally.operators.table_rows import get_loadable_rows, get_rejected_rows
from skytally.schemas import FEEDS, PLACE_KEYS
from skytally.session import cached
from skytally.sources.tables import read_feed_tables, open_stored_topics
from skytally.sources.topics import Topic
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

TABLE = "hourly_conditions"

_KEY = ("hour_start", *PLACE_KEYS)
_COUNTS = tuple(f"{feed}_readings" for feed in FEEDS)
_MEAN_STATE_COLUMNS = {
    name: f"{name}_total" for name in ("temperature", *INDEXED_POLLUTANTS)
}


def refresh_dashboard(
    history: DataFrame,
    summaries: Mapping[str, Topic],
    workspace: Workspace,
    pace: RunPolicy = DRAIN,
) -> DataFrame:
    """Merge new summaries into the `hourly_conditions` table and return it.

    `history` holds the stored rows of both feeds, labelled by `feed`, and is read only on the first
    run. Rejected messages are written to `<feed>_dashboard_unloadable`.
    """
    table = workspace.partition_table(TABLE, "day")

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(batch):
            for feed in FEEDS:
                rejects = workspace.append_table(f"{feed}_dashboard_unloadable")
                rejects.write(
                    get_rejected_rows(batch.where(batch.feed == feed)), batch_id
                )
            table.merge(
                _aggregate_hourly(get_loadable_rows(batch)),
                _merge_hourly_aggregates,
                batch_id,
            )

    if not table.commits_made():
        table.write(_aggregate_hourly(history))
    # A table supports only one writer, so union both topics into a single stream.
    validated = {
        feed: FEED_STEPS[feed].table_rows(summaries[feed].stream()) for feed in FEEDS
    }
    stream = Stream(
        union_with_label("feed", validated), process_batch, workspace.checkpoint(TABLE)
    )
    run_streams(stream, pace=pace)
    return table.read().select(
        *PLACE_KEYS, "hour_start", *_COUNTS, *_MEAN_STATE_COLUMNS, "aqi"
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly weather and air table from history, then merge in the new summaries."""
    history = read_feed_tables(spark, data_dir, "history", "feed")
    summaries = open_stored_topics(spark, data_dir, "summaries")
    return refresh_dashboard(history, summaries, Workspace.at(spark, out_dir))


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    cleaned = readings.dropna(subset=[*PLACE_KEYS, "created_at"]).withColumns(
        {
            "hour_start": floor_time(col("created_at"), HOUR),
            **nullify_out_of_range(*_MEAN_STATE_COLUMNS),
        }
    )
    hourly = cleaned.groupBy(*_KEY).agg(
        *(
            count_if(col("feed") == feed).alias(name)
            for feed, name in zip(FEEDS, _COUNTS)
        ),
        *(
            exact_mean_state(name).alias(state_col)
            for name, state_col in _MEAN_STATE_COLUMNS.items()
        ),
    )
    return _with_means(hourly)


def _merge_hourly_aggregates(stored: DataFrame, new: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNTS)
    mean_states = (
        merge_mean_states(state_col).alias(state_col)
        for state_col in _MEAN_STATE_COLUMNS.values()
    )
    return _with_means(
        union_all([stored, new]).groupBy(*_KEY).agg(*counts, *mean_states)
    )


def _with_means(hourly: DataFrame) -> DataFrame:
    means = hourly.withColumns(
        {
            name: finalize_mean(state_col, 2)
            for name, state_col in _MEAN_STATE_COLUMNS.items()
        }
    )
    return means.withColumns({"aqi": air_index(), "day": to_date("hour_start")})
