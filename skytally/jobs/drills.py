"""Recovery drills that stop, fail and restart the real jobs on a stored copy of their input.

Each drill returns the interrupted job's output, which must equal that of an uninterrupted run.
They show on real data and real storage that a restart causes no data loss or duplicates.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, greatest, lit, percentile_approx

from skytally.functions.clock import MINUTE, period_number, period_start
from skytally.jobs.aggregate import aggregate, read_published_summaries
from skytally.jobs.ingest import ingest, read_published_messages
from skytally.jobs.load import load, read_load_runs, read_loaded_rows
from skytally.operators.ordered import with_preceding_max
from skytally.schemas import PLACE_KEYS, POLLUTANTS, WEATHER_MEASURES
from skytally.sinks.folders import Table
from skytally.sources.tables import read_feed_tables, read_table, open_stored_topics
from skytally.sources.topics import FolderTopic, read_topics
from skytally.streaming.runtime import DRAIN, RunPolicy
from skytally.workspace import Workspace

LOAD_INTERVAL = 5 * MINUTE
_STOP_THEN_RESUME = (RunPolicy(max_batches=1), DRAIN)


class FailOnceTable:
    """Table wrapper whose first write stores its rows and then raises `ConnectionError`."""

    def __init__(self, table: Table):
        self._table = table
        self.has_failed = False

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        self._table.write(df, batch_id)
        if not self.has_failed:
            self.has_failed = True
            raise ConnectionError(
                "Drill: the connection was lost after the rows were written"
            )

    def read(self) -> DataFrame:
        return self._table.read()


def split_into_two_batches(
    topics: Mapping[str, FolderTopic], order_col: str, workspace: Workspace
) -> dict[str, FolderTopic]:
    """Copy each topic so it streams as two micro-batches, the lower half by `order_col` first."""
    by_topic = read_topics(topics).groupBy("topic")
    medians = dict(
        by_topic.agg(percentile_approx(order_col, 0.5, 100).cast("string")).collect()
    )
    copies = {}
    for name, topic in topics.items():
        num_files = max(topic.scan_tasks(), topic.spark.sparkContext.defaultParallelism)
        copy = FolderTopic(
            topic.spark, workspace.path("copies", name), topic.schema, num_files
        )
        in_first_batch = col(order_col) <= lit(medians.get(name))
        for batch_filter in (in_first_batch, ~in_first_batch):
            copy.publish(topic.read().where(batch_filter).repartition(num_files))
        copies[name] = copy
    return copies


def load_on_schedule(summaries: DataFrame, workspace: Workspace, interval: int) -> None:
    """Replay both topics' retained summaries, running the load every `interval` of message time.

    A message becomes available once all earlier messages in its log have been sent, and the next
    run consumes it. Only the list of runs is collected to the driver.
    """
    sent_at = col("msg_time")
    with_high_water_mark = with_preceding_max(
        summaries, ["topic"], "message_id", sent_at, "high_mark"
    )
    run = period_number(greatest(sent_at, "high_mark"), interval) + 1
    backlog = workspace.partition_table("backlog", "run")
    backlog.write(with_high_water_mark.withColumn("run", run).drop("high_mark"))

    run_at = period_start(col("run"), interval).cast("string")
    runs = backlog.read().groupBy("run").agg(run_at, collect_set("topic"))
    topics = workspace.topics("summaries")
    for run_number, run_time, feeds in sorted(runs.collect()):
        run_messages = backlog.read([run_number])
        for feed in feeds:
            topics[feed].publish(run_messages.where(run_messages.topic == feed))
        load(
            {feed: topics[feed] for feed in feeds},
            workspace,
            run_at=datetime.fromisoformat(run_time),
        )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming ingest halfway, restart it, and return the messages from both runs."""
    workspace = Workspace.at(spark, None)
    cities = read_table(spark, data_dir, "cities")
    responses = split_into_two_batches(
        open_stored_topics(spark, data_dir, "responses"), "fetched_at", workspace
    )
    for policy in _STOP_THEN_RESUME:
        ingest(cities, responses, workspace, pace=policy)
    return read_published_messages(workspace)


def aggregate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the aggregation job while windows are open, restart it, and return its summaries."""
    workspace = Workspace.at(spark, None)
    messages = split_into_two_batches(
        open_stored_topics(spark, data_dir, "messages"), "message_id", workspace
    )
    for policy in _STOP_THEN_RESUME:
        aggregate(messages, workspace, pace=policy)
    return read_published_summaries(workspace).selectExpr(
        "topic",
        "city_key",
        "window_start",
        "readings",
        "first_message_id",
        "last_message_id",
        "coalesce(temperature, pm2_5) AS mean_value",
        "created_at",
    )


def load_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both summary topics with an injected air table failure, and return both tables."""
    workspace = Workspace.at(spark, out_dir)
    tables = {"air": FailOnceTable(workspace.loaded_table("air"))}
    load(open_stored_topics(spark, data_dir, "summaries"), workspace, tables=tables)
    value_cols = (
        "neighborhood",
        "created_at",
        "lat",
        "lon",
        *WEATHER_MEASURES,
        *POLLUTANTS,
        "aqi",
    )
    return read_loaded_rows(workspace).select(
        "target", "message_id", *PLACE_KEYS, *value_cols
    )


def scheduled_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both summary topics on a simulated five-minute schedule and return the run ledger."""
    workspace = Workspace.at(spark, None)
    load_on_schedule(
        read_feed_tables(spark, data_dir, "summaries"), workspace, LOAD_INTERVAL
    )
    return read_load_runs(workspace)
