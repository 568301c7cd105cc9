"""Topics: logs of keyed messages, backed by Kafka or by a folder of files.

Both backends return the columns of `schemas.MESSAGE_SCHEMA`, so jobs work with either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from skytally.files import FileSystemClient, DiskUsage
from skytally.functions.clock import from_instant
from skytally.operators.joins import lookup, union_with_label
from skytally.operators.tuning import repartition_across_cores
from skytally.schemas import MESSAGE_SCHEMA
from skytally.sinks.folders import AppendTable

_PARTITION_BITS = 20
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_BYTES_PER_SCAN_TASK = 128 << 20
_NEGLIGIBLE_BYTES = 200 << 10
# Extract the commit number, task number and per-task file index from a published file's path.
_FILE_ORDER_PATTERNS = (
    r"/commit=(\d+)/[^/]*\z",
    r"/part-(\d+)-[^/]*\z",
    r"-c(\d+)\.[^/]*\z",
)


class Topic(Protocol):
    batch_limit: int | None
    """Maximum micro-batch size: in files for a folder, in messages for Kafka."""

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest message, or resume from a checkpoint."""

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages; `batch_id` lets a topic detect a replayed micro-batch."""


def read_topics(topics: Mapping[str, Topic]) -> DataFrame:
    """Read and union several topics, labelling each row with its `topic` name."""
    return union_with_label(
        "topic", {name: topic.read() for name, topic in topics.items()}
    )


def stream_topics(topics: Mapping[str, Topic]) -> DataFrame:
    """Union several topics into one stream, labelling each row with its `topic` name."""
    return union_with_label(
        "topic", {name: topic.stream() for name, topic in topics.items()}
    )


def log_position(offset: Column, partition: Column) -> Column:
    """Combine an offset and a partition into a unique id that increases within each partition."""
    return shiftleft(offset, _PARTITION_BITS) + partition


def generate_row_ids(start_id: int) -> Column:
    """Generate unique, non-consecutive ids from `start_id` without coordination between tasks."""
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return log_position(row_index, spark_partition_id()) + start_id


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic with exactly-once delivery.

    Messages are published as Parquet. Set `format` to read other formats, such as JSON Lines,
    that an external producer lands in the folder.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    batch_limit: int | None = None
    format: str = "parquet"

    def read(self) -> DataFrame:
        if not FileSystemClient(self.spark, self.path).exists(self.path):
            return self._log().read()
        reader = self.spark.read.option("recursiveFileLookup", True)
        return self._spread(reader.load(self.path, self.format, self.schema))

    def read_with_positions(self) -> DataFrame:
        """Read the published messages with a zero-based `log_position` assigned in file order."""
        log = self._log()
        if not log.commits_made():
            return log.read().selectExpr("*", "0L AS log_position")
        messages = self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        rows = messages.selectExpr(
            "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
        )
        order = (
            regexp_extract("file", regex, 1).cast("long")
            for regex in _FILE_ORDER_PATTERNS
        )
        start_offset = F.sum("count").over(Window.orderBy(*order)) - col("count")
        file_offsets = (
            rows.groupBy("file").count().select("file", start_offset.alias("start"))
        )
        with_offsets = lookup(rows, file_offsets, ["file"])
        return with_offsets.selectExpr(*messages.columns, "start + row AS log_position")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        # Use a glob pattern so that the path may also be a single file or not exist yet.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return self._spread(
            reader.load(f"{parent}{slash}{{{name}}}", self.format, self.schema)
        )

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append messages. If they have no id column, generate ids above all existing ones."""
        if self.format != "parquet":
            raise ValueError(
                f"Cannot publish to {self.path}, which holds {self.format} files"
            )
        columns = StructType.fromDDL(self.schema).names
        if "message_id" in columns and "message_id" not in messages.columns:
            messages = messages.withColumn(
                "message_id", generate_row_ids(self.next_value("message_id"))
            )
        self._log().write(messages.select(*columns), batch_id)

    def next_value(self, sequence_col: str) -> int:
        """Return the maximum published value of an increasing column plus one, or 0 if none."""
        log = self._log()
        for commit in log.newest_first():
            max_value = log.read_folders([commit]).agg(F.max(sequence_col)).first()[0]
            if max_value is not None:
                return max_value + 1
        return 0

    def scan_tasks(self) -> int:
        """Estimate the number of tasks in a scan of the stored files."""
        return self._usage().size // _BYTES_PER_SCAN_TASK + 1

    def _usage(self) -> DiskUsage:
        return FileSystemClient(self.spark, self.path).usage(self.path)

    def _log(self) -> AppendTable:
        return AppendTable(self.spark, self.path, schema=self.schema)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a topic that has too few files to give every core a scan task.

        Parsing its JSON costs far more than this shuffle, unless the topic is tiny.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if self._log().commits_made() >= cores:
            return rows
        file_count, size = self._usage()
        has_idle_cores = max(file_count, size // _BYTES_PER_SCAN_TASK) < cores
        return (
            repartition_across_cores(rows)
            if has_idle_cores and size > _NEGLIGIBLE_BYTES
            else rows
        )


@dataclass(frozen=True)
class KafkaConfig:
    """Kafka connection settings.

    `topics` maps logical topic names to Kafka topic names where they differ. `options` holds
    additional options for Spark's Kafka connector, such as credentials.
    """

    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    A city's messages share a key and therefore a partition, so their ids increase in offset order.
    """

    spark: SparkSession
    cluster: KafkaConfig
    name: str
    batch_limit: int | None = None

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        if self.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish messages. Kafka assigns the offsets and cannot detect a replayed batch."""
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()

    def read_options(self) -> dict[str, str]:
        return {"startingOffsets": "earliest", **self._options(naming="subscribe")}

    def write_options(self) -> dict[str, str]:
        return self._options(naming="topic")

    def _options(self, naming: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.cluster.servers,
            naming: self.cluster.topics.get(self.name, self.name),
            **self.cluster.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        log_position(col("offset"), col("partition")).alias("message_id"),
        from_instant(col("timestamp")).alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, sorted by id within each key since offsets replace ids.

    Each key maps to a single Kafka partition anyway, so more tasks per key would not be faster.
    """
    if "message_id" in messages.columns:
        messages = messages.repartition("msg_key").sortWithinPartitions("message_id")
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )
