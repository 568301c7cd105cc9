"""Input tables in a data directory, each a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.joins import union_with_label
from skytally.schemas import FEEDS, TABLE_SCHEMAS
from skytally.sources.topics import FolderTopic


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_feed_tables(
    spark: SparkSession, data_dir: str, stage: str, label: str = "topic"
) -> DataFrame:
    """Union a stage's weather and air tables, with 'weather' or 'air' in the `label` column."""
    tables = {feed: read_table(spark, data_dir, f"{feed}_{stage}") for feed in FEEDS}
    return union_with_label(label, tables)


def open_stored_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open a stored table of responses or messages as a file-backed topic."""
    return FolderTopic(spark, _path(data_dir, name), TABLE_SCHEMAS[name])


def open_stored_topics(
    spark: SparkSession, data_dir: str, stage: str
) -> dict[str, FolderTopic]:
    """Open the weather and air topics for a stage: 'responses', 'messages' or 'summaries'."""
    return {
        feed: open_stored_topic(spark, data_dir, f"{feed}_{stage}") for feed in FEEDS
    }


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
