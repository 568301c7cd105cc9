"""Tables of windowed aggregates, updated incrementally from a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.functions.clock import HOUR, period_number
from skytally.streaming.runtime import RunPolicy, Stream, run_streams
from skytally.workspace import Workspace


def upsert_windows(
    name: str,
    totals: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    run_policy: RunPolicy,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert streaming `totals` into table `name` on `keys` and `window_start`, and return the table.

    A window is inserted on its first message and updated by each later one. The table is
    partitioned by hour, so a batch rewrites only the affected partitions.

    A streaming query cannot rank or re-aggregate totals that are still updating. `transform` does
    that in batch mode for the affected hours. Table `name` then stores its result, which must
    include `window_start`.
    """
    table = workspace.partition_table(name, "hour")
    details_table = (
        workspace.partition_table(f"{name}_details", "hour") if transform else table
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        details_table.upsert(_with_hour(batch_df), [*keys, "window_start"], batch_id)
        if transform:
            table.write(_with_hour(transform(details_table.read_newest())), batch_id)

    run_streams(
        Stream(totals, upsert_batch, workspace.checkpoint(name), "update"),
        pace=run_policy,
    )
    return table.read().drop("hour")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", period_number(col("window_start"), HOUR))
