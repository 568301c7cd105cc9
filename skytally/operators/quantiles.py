"""Exact medians and percentiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module counts
occurrences of each value and sorts directly only when cardinality is low. Otherwise it builds a
histogram and uses cumulative counts to find the buckets containing the target ranks. Buckets that
are still too large to sort are subdivided, leaving at most a few million distinct doubles in each.
Rows with a null key are dropped, and values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from skytally.session import materialize

# Maximum distinct values per group to sort without bucketing (a few megabytes).
_MAX_VALUES_TO_SORT = 2**15
# Log-scale buckets per factor of e. First-level buckets have a relative width of about 0.4%.
_BAND_DENSITIES = {"band": 2**8, "fine_band": 2**30}
# Shifts the logarithm of every positive double above zero.
_LOG_OFFSET = 745

# Ranks of the two middle values, which are equal when the group size is odd.
MEDIAN_RANKS = {"middle_low": "(size - 1) div 2", "middle_high": "size div 2"}


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with its `size` and the value at each named rank in `ranks`.

    Ranks are SQL expressions over `size`, 0-based in ascending order. An out-of-range rank
    yields null. `weight` optionally names a column of frequency weights.
    """
    signed_log = f"sign({value_col}) * (ln(abs(double({value_col}))) + {_LOG_OFFSET})"
    buckets = {
        name: expr(f"nvl(floor({signed_log} * {n}), 0)")
        for name, n in _BAND_DENSITIES.items()
    }
    frequency = F.sum(weight) if weight else F.count("*")
    for key in keys:
        df = df.where(isnotnull(key))
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(frequency.alias("copies"))
    )

    def filter_to_ranks(
        counts: DataFrame, partition_cols: list[str], *order_by: str
    ) -> DataFrame:
        """Keep rows covering a target rank, advancing `below` to each row's own starting rank."""
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        if "size" not in counts.columns:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            counts = counts.withColumns(
                {"size": F.sum("copies").over(full_window), "below": lit(0)}
            )
        start_rank = col("below") + F.sum("copies").over(window) - col("copies")
        covers_rank = " OR ".join(
            _rank_in_range(rank, "below", "copies") for rank in ranks.values()
        )
        return counts.withColumn("below", start_rank).where(covers_rank)

    partition_cols = list(keys)
    for name, bucket in buckets.items():
        if _has_low_cardinality(value_counts, partition_cols):
            break
        bucketed = value_counts.withColumn(name, bucket)
        by_bucket = bucketed.groupBy(*bucketed.drop(value_col, "copies").columns)
        targets = filter_to_ranks(
            by_bucket.agg(F.sum("copies").alias("copies")), partition_cols, name
        )
        partition_cols.append(name)
        value_counts = materialize(
            bucketed.drop("size", "below").join(targets.drop("copies"), partition_cols)
        )
    # Sort null and NaN next to zero, since they share its bucket.
    sortable = value_counts.selectExpr(
        "*", f"nanvl(nvl({value_col}, 0), 0) AS sort_value"
    )
    ranked = filter_to_ranks(sortable, partition_cols, "sort_value", value_col)
    return ranked.groupBy(*keys, "size").agg(
        *(
            expr(
                f"max(if({_rank_in_range(rank, 'below', 'copies')}, {value_col}, NULL)) AS {name}"
            )
            for name, rank in ranks.items()
        )
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each key's `size` and linearly interpolated percentile columns such as `p90`."""
    ranks = {}
    for percent in percents:
        ranks[f"low_{percent}"] = f"(size - 1) * {percent} div 100"
        ranks[f"high_{percent}"] = f"((size - 1) * {percent} + 99) div 100"

    def interpolate(percent: int) -> Column:
        low = f"low_{percent}"
        high = f"high_{percent}"
        frac = f"(size - 1) * {percent} % 100 / 100"
        return expr(f"{low} + ({high} - {low}) * ({frac}) AS p{percent}")

    bounds = values_at_ranks(df, keys, value_col, ranks)
    return bounds.select(*keys, "size", *map(interpolate, percents))


def _has_low_cardinality(value_counts: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every key has few enough distinct values to sort directly.

    Shuffles key hashes instead of keys. Hash collisions can only overestimate cardinality.
    """
    cardinalities = value_counts.groupBy(F.hash(struct(*keys))).count()
    return cardinalities.where(f"count > {_MAX_VALUES_TO_SORT}").count() == 0


def _rank_in_range(rank: str, start: str, count: str) -> str:
    return f"(({rank}) >= {start} AND ({rank}) < {start} + {count})"
