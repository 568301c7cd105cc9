"""Performance helpers for work whose per-row cost Spark underestimates. None affects results."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

KEY_HASH = "key_hash"
_VALUES_PER_STEP = 6


def optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Force Spark to evaluate the current columns exactly once per row.

    Predicate pushdown inlines a projection into every downstream filter, re-evaluating it each
    time. A generator blocks pushdown and starts a new method in the generated code. It also
    blocks column pruning, so select the required columns first.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def with_values(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add a column per expensive SQL expression, in batches small enough for the JIT compiler."""
    # Spark's size estimates ignore columns added by a generator, but shrink when they are dropped.
    # Adding them before the barrier keeps a large input from looking small enough to broadcast.
    for batch in batched(exprs.items(), _VALUES_PER_STEP):
        rows = optimizer_barrier(
            rows.selectExpr("*", *(f"{sql} AS `{name}`" for name, sql in batch))
        )
    return rows


def with_key_hash(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Add the `KEY_HASH` column. Using it as the first sort key avoids most string comparisons."""
    return rows.withColumn(KEY_HASH, xxhash64(*keys))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism so that small inputs still use all cores."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
