"""End-to-end pipeline: run all three stages, from endpoint responses to the two output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.aggregate import aggregate
from skytally.jobs.ingest import ingest
from skytally.jobs.load import load, read_loaded_rows
from skytally.operators.table_rows import WINDOW_COLUMNS
from skytally.schemas import POLLUTANTS, WEATHER_MEASURES
from skytally.sources.tables import read_table, open_stored_topics
from skytally.sources.topics import Topic
from skytally.workspace import Workspace


def run_stages(
    cities: DataFrame, responses: Mapping[str, Topic], workspace: Workspace
) -> None:
    """Ingest, aggregate and load new data. Each stage drains the previous stage's topics."""
    ingest(cities, responses, workspace)
    aggregate(workspace.topics("messages"), workspace)
    load(workspace.topics("summaries"), workspace)


def end_to_end_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three stages on the stored responses and return the rows of both tables."""
    workspace = Workspace.at(spark, out_dir)
    cities = read_table(spark, data_dir, "cities")
    run_stages(cities, open_stored_topics(spark, data_dir, "responses"), workspace)
    value_cols = (
        "country",
        "created_at",
        "lat",
        "lon",
        *WEATHER_MEASURES,
        *POLLUTANTS,
        "aqi",
    )
    return read_loaded_rows(workspace).select("target", *WINDOW_COLUMNS, *value_cols)
