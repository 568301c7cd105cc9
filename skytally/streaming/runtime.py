"""Start, await and stop streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from math import inf
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from skytally.files import FileSystemClient
from skytally.session import SKEW_JOIN_SETTINGS, session_settings

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its micro-batch handler.

    `handle` receives a batch and an id that is unique across all streams. The stream resumes
    from `checkpoint`. After a failure, the last batch is replayed with the same id.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, str], None]
    checkpoint: str
    mode: str = "append"


@dataclass(frozen=True)
class RunPolicy:
    """Trigger and stop conditions. By default, streams process all available input and stop.

    `every` sets a processing-time trigger; streams then run indefinitely unless `until` returns True.
    `max_batches` stops each stream after that many batches, even if input remains.
    """

    every: str | None = None
    until: Callable[[], bool] = lambda: False
    max_batches: int | None = None


DRAIN = RunPolicy()


class StopRequested(Exception):
    """Raised to stop a stream at a batch boundary, which `StreamingQuery.stop` cannot guarantee."""


def run_streams(*streams: Stream, pace: RunPolicy = DRAIN) -> bool:
    """Run streams concurrently and return whether they all drained their sources.

    If one fails, the others are stopped after their current batch and its error is raised.
    """
    runs = []
    try:
        for stream in streams:
            runs.append(_RunningStream(stream, pace))
        while not all([run.has_ended() for run in runs]):
            if pace.until():
                return False
        return not any(run.left_input for run in runs)
    finally:
        for run in runs:
            run.stop()


class _RunningStream:
    """Manages the lifecycle of a single streaming query."""

    def __init__(self, stream: Stream, pace: RunPolicy):
        self._handle = stream.handle
        self._batches_left = inf if pace.max_batches is None else pace.max_batches
        self._handling = Lock()
        self.left_input = False

        spark = stream.rows.sparkSession
        trigger = (
            {"processingTime": pace.every} if pace.every else {"availableNow": True}
        )
        writer = stream.rows.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        with session_settings(spark, _stream_defaults(spark, stream.checkpoint)):
            self._query = writer.start(
                outputMode=stream.mode, checkpointLocation=stream.checkpoint
            )

    def has_ended(self) -> bool:
        try:
            return self._query.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException:
            if self.left_input:
                return True
            raise

    def stop(self) -> None:
        with self._handling:
            self._batches_left = 0
        self._query.stop()
        # The query references this object through its callback. Neither Python nor the JVM can
        # garbage-collect a cycle that spans both, so break it to avoid leaking the query plans.
        del self._query

    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        with self._handling:
            if not self._batches_left:
                self.left_input = True
                raise StopRequested(f"Batch {epoch_id} is left for the next run")
            self._batches_left -= 1
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark disables adaptive query execution (AQE) for stateful streams. The handler runs
            # ordinary batch queries and needs AQE to split skewed partitions.
            with session_settings(
                spark, {"spark.sql.adaptive.enabled": "true", **SKEW_JOIN_SETTINGS}
            ):
                self._handle(batch_df, f"{query_id}/{epoch_id}")


def _stream_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the default streaming settings, excluding any already set on the session."""
    # RocksDB keeps state on disk rather than on the heap, and changelog checkpointing
    # persists only each batch's changes.
    settings = {
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if (
        spark.sparkContext.master.startswith("local")
        and FileSystemClient(spark, checkpoint).is_local()
    ):
        # State partitions are never coalesced, so use one per core in local mode. On a local file
        # system, the default checkpoint file manager would spawn several processes per rename.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        settings[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return {
        name: value
        for name, value in settings.items()
        if not spark.conf.get(name, None)
    }
