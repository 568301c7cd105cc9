"""Storage locations for job topics, tables and streaming checkpoints."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skytally.schemas import FEEDS
from skytally.session import new_scratch_path
from skytally.sinks.database import DatabaseConfig, DatabaseTable
from skytally.sinks.folders import (
    AppendTable,
    PartitionOverwriteTable,
    SnapshotTable,
    Table,
)
from skytally.sinks.readings import ReadingsTable
from skytally.sources.topics import FolderTopic, KafkaConfig, KafkaTopic, Topic


@dataclass(frozen=True)
class Workspace:
    """A shared folder containing `topics/`, `tables/` and `checkpoints/`.

    If `kafka` is set, topics are stored in Kafka instead. If `database` is set, the two readings
    tables are stored in the database. `batch_limit` applies to every topic. A job restarted in the
    same workspace resumes where it left off.
    """

    spark: SparkSession
    root: str
    kafka: KafkaConfig | None = None
    database: DatabaseConfig | None = None
    batch_limit: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Workspace":
        """Return the workspace at `folder`, defaulting to a new one in the shared folder."""
        return cls(spark, str(folder or new_scratch_path(spark, "workspace")))

    def topic(self, name: str) -> Topic:
        if self.kafka:
            return KafkaTopic(self.spark, self.kafka, name, self.batch_limit)
        return FolderTopic(
            self.spark, self.path("topics", name), batch_limit=self.batch_limit
        )

    def topics(self, stage: str) -> dict[str, Topic]:
        """Return the weather and air topics for a stage: 'messages' or 'summaries'."""
        return {feed: self.topic(f"{feed}_{stage}") for feed in FEEDS}

    def loaded_table(self, feed: str) -> Table:
        """Return the table that a feed's summaries are loaded into."""
        name = f"{feed}_readings"
        if self.database:
            return DatabaseTable(self.spark, self.database, name)
        return ReadingsTable(self.spark, self.path("tables", name))

    def append_table(self, name: str, **options: str) -> AppendTable:
        return AppendTable(self.spark, self.path("tables", name), **options)

    def snapshot_table(self, name: str, **options: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("tables", name), **options)

    def partition_table(
        self, name: str, partition_by: str, **options: str
    ) -> PartitionOverwriteTable:
        path = self.path("tables", name)
        return PartitionOverwriteTable(
            self.spark, path, partition_by=partition_by, **options
        )

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))
