"""Upsert the summary topics into tables with one row per location and observation time.

Each table is initialized from the stored history and partitioned by day, so a batch rewrites only
the affected partitions. Messages take precedence over history rows, and ties go to the highest id.
The merge is therefore idempotent and independent of batch order.

`action` records where a key appears: 'kept' in the history only, 'inserted' in messages only and
'updated' in both. `source_id` is the id of the selected record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct, to_date

from skytally.functions.air_index import air_index
from skytally.operators.feeds import FEED_STEPS
from skytally.operators.table_rows import get_loadable_rows, get_rejected_rows
from skytally.schemas import PLACE_KEYS, POLLUTANTS, WEATHER_MEASURES
from skytally.session import cached
from skytally.sources.tables import read_table, open_stored_topic
from skytally.sources.topics import Topic
from skytally.streaming.runtime import DRAIN, RunPolicy, Stream, run_streams
from skytally.workspace import Workspace

MERGE_KEY = (*PLACE_KEYS, "created_at")
VALUE_COLUMNS = {
    "weather": ("neighborhood", *WEATHER_MEASURES, "lat", "lon"),
    "air": (*POLLUTANTS, "aqi", "lat", "lon"),
}
_HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in MERGE_KEY)


def merge_summaries(
    feed: str,
    history_df: DataFrame,
    summary_topic: Topic,
    workspace: Workspace,
    run_policy: RunPolicy = DRAIN,
) -> DataFrame:
    """Upsert new summaries into `<feed>_merged`, initialized from `history_df`, and return it.

    Rows with a null merge key column go to `<feed>_merge_keyless`, and messages that fail schema
    validation go to `<feed>_merge_unloadable`.
    """
    value_columns = VALUE_COLUMNS[feed]
    target_table = workspace.partition_table(f"{feed}_merged", "day")
    null_key_table = workspace.append_table(f"{feed}_merge_keyless")
    rejects_table = workspace.append_table(f"{feed}_merge_unloadable")

    def prepare_for_merge(
        df: DataFrame, action: str, id_column: str, batch_id: str
    ) -> DataFrame:
        df = df.selectExpr(
            *MERGE_KEY,
            f"'{action}' AS action",
            f"{id_column} AS source_id",
            *value_columns,
        )
        null_key_table.write(df.where(f"NOT ({_HAS_KEY})"), batch_id)
        return df.where(_HAS_KEY).withColumn("day", to_date("created_at"))

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            rejects_table.write(get_rejected_rows(batch_df), batch_id)
            incoming_df = prepare_for_merge(
                get_loadable_rows(batch_df), "inserted", "message_id", batch_id
            )
            target_table.merge(
                incoming_df,
                lambda old, new: _resolve_key_conflicts(
                    old.unionByName(new), value_columns
                ),
                batch_id,
            )

    if not target_table.commits_made():
        target_table.write(
            _resolve_key_conflicts(
                prepare_for_merge(history_df, "kept", "row_id", "history"),
                value_columns,
            )
        )
    validated_df = FEED_STEPS[feed].table_rows(summary_topic.stream())
    run_streams(
        Stream(validated_df, upsert_batch, workspace.checkpoint(f"{feed}_merge")),
        pace=run_policy,
    )
    return target_table.read().drop("day")


def weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the weather summaries into the stored weather, one row per place and time."""
    history_df = read_table(spark, data_dir, "weather_history")
    summary_topic = open_stored_topic(spark, data_dir, "weather_summaries")
    return merge_summaries(
        "weather", history_df, summary_topic, Workspace.at(spark, out_dir)
    )


def air_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the air summaries into the stored air readings, keeping their index current."""
    history_df = read_table(spark, data_dir, "air_history").withColumn(
        "aqi", air_index()
    )
    summary_topic = open_stored_topic(spark, data_dir, "air_summaries")
    return merge_summaries(
        "air", history_df, summary_topic, Workspace.at(spark, out_dir)
    )


def _resolve_key_conflicts(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    precedence = expr("struct(action != 'kept', source_id)")
    # This is a sort-based aggregation, which is fastest with the most selective key first.
    merged_df = df.groupBy("created_at", *PLACE_KEYS, "day").agg(
        expr("if(min(action) = max(action), min(action), 'updated') AS action"),
        max_by(struct("source_id", *value_columns), precedence).alias("winner"),
    )
    return merged_df.select(*MERGE_KEY, "action", "winner.*", "day")
