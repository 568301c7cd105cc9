"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    last,
    lit,
    max_by,
    sequence,
    struct,
)

from skytally.functions.clock import to_micros
from skytally.functions.numbers import floor_divide
from skytally.operators.tuning import KEY_HASH, with_key_hash

_TOLERANCES_PER_SLOT = 8


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to the lookup table `facts`, which has one or a few rows per key.

    No broadcast is forced. Adaptive query execution (AQE) broadcasts `facts` if its runtime size
    is small enough, and otherwise splits skewed partitions. Splitting requires both join inputs
    to come directly from a shuffle, which is not the case after grouping by the same keys.
    Adding the key hash to the join keys forces that shuffle on both sides.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(facts.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"The keys {keys} hash alike only if both sides give them the same types"
        )
    left = with_key_hash(rows, *keys)
    right = with_key_hash(facts, *keys)
    return left.join(right, [KEY_HASH, *keys], how).drop(KEY_HASH)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend `label_col` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    tiebreak_col: str,
) -> DataFrame:
    """Add `match`: the latest candidate with the same key, at most `tolerance` microseconds older.

    `match` is a struct of the candidate's non-key columns, or null. Timestamp ties are resolved
    by the highest `tiebreak_col`. Null keys and timestamps never match.

    Both sides are deduplicated by key and timestamp, then merged in time buckets a few tolerances
    wide. Candidates near the end of a bucket are replicated into the next. This avoids a range
    join and limits each window partition to one key's distinct timestamps in one bucket.
    """
    join_keys = [*keys, time_col]
    micros = to_micros(col(time_col))
    bucket_width = max(tolerance, 1) * _TOLERANCES_PER_SLOT
    bucket, last_bucket = (
        floor_divide(micros + offset, bucket_width) for offset in (0, tolerance)
    )
    value_cols = [name for name in candidates.columns if name not in join_keys]
    right = (
        candidates.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            struct(
                time_col,
                *(max_by(name, tiebreak_col).alias(name) for name in value_cols),
            )
        )
        .toDF(*join_keys, "offer")
        .withColumn("slot", explode(sequence(bucket, last_bucket)))
    )
    left = rows.select(*join_keys).dropna().distinct().withColumn("slot", bucket)

    running_window = (
        Window.partitionBy(KEY_HASH, "slot", *keys)
        .orderBy(time_col, isnull("offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        with_key_hash(union_all([left, right]), "slot", *keys)
        .withColumn("match", last("offer", ignorenulls=True).over(running_window))
        .where(
            isnull("offer") & (micros - to_micros(col("match")[time_col]) <= tolerance)
        )
        .select(*join_keys, "match")
    )
    return lookup(rows, matches, join_keys, "left")
