"""Skew-tolerant operations on the ordered rows of each key.

A window partitioned by key alone sends all of a key's rows to a single task. These operators
split each key into blocks, process the blocks in parallel, and propagate only an aggregate
from one block to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    shiftright,
    to_date,
)

from skytally.functions.clock import DAY, to_micros
from skytally.operators.joins import lookup, union_all
from skytally.operators.tuning import KEY_HASH, with_key_hash
from skytally.session import materialize

# IDs are unique, so a block has at most 2**22 rows. Three levels of blocks cover all 64 bits.
_BLOCK_BITS = 22
_BLOCK_LEVELS = 3


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based `position`.

    Spark applies the per-key limit in each task before the shuffle, so hot keys cause no skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {n}")


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], id_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: the maximum `value` over rows with the same key and a lower `id_col`.

    IDs must be unique. If `value` is a struct starting with the ID, this is equivalent to `lag`.
    """
    scan_input = df.withColumns({"scan_at": col(id_col), "scan_value": value})
    scanned = _prefix_scan(scan_input, keys, F.max, _BLOCK_LEVELS)
    return scanned.select(*df.columns, col("scan_before").alias(output_col))


def with_row_number(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the 1-based row number within each key, ordered by the unique `id_col`."""
    scan_input = df.withColumns(
        {"scan_at": col(id_col), "scan_value": lit(1).cast("long")}
    )
    scanned = _prefix_scan(scan_input, keys, F.sum, _BLOCK_LEVELS)
    return scanned.select(
        *df.columns, F.expr("nvl(scan_before, 0) + 1").alias(output_col)
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    time_col: str,
    id_col: str,
    condition: Column,
) -> DataFrame:
    """Find maximal runs of equal `value_col` per key, ordered by `time_col` and then `id_col`.

    Each run has `first_row_id`, `run_start`, `run_end` and `readings`. Only runs that satisfy
    `condition`, a predicate on those columns, are returned. Values must not be null.

    Runs are merged in progressively larger blocks: an ID range within a timestamp, a day, then the
    whole key. Runs that fail `condition` advance only at block boundaries, where they can grow.
    """
    runs = df.selectExpr(
        *keys,
        value_col,
        f"{id_col} AS first_row_id",
        f"{time_col} AS run_start",
        f"{time_col} AS run_end",
        "1L AS readings",
        "false AS follows_change",
    )
    timestamp_id_block = [col("run_start"), shiftright("first_row_id", _BLOCK_BITS)]
    for block_exprs in (timestamp_id_block, [to_date("run_start")], []):
        merged = _merge_adjacent_runs(runs, keys, value_col, block_exprs)
        runs = merged.where(condition | F.expr("ends_block OR NOT follows_change"))
    return runs.where(condition).select(
        *keys, "first_row_id", "run_start", "run_end", "readings", value_col
    )


def with_rolling_24h_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add `readings_24h`, `mean_24h` and `max_24h`: rolling 24-hour stats of `value_col` per key.

    The window is (t - 24h, t]. It combines today's rows up to the current time of day with
    yesterday's rows after it (van Herk, 1992). Both parts are running aggregates, whereas Spark
    recomputes a sliding frame for every row. Each window partition holds at most two days of
    distinct timestamps for one key.
    """
    timestamp_stats = df.groupBy(*keys, time_col).agg(
        count(value_col).alias("n"),
        F.sum(value_col).alias("total"),
        F.max(value_col).alias("peak"),
    )
    exploded = (
        timestamp_stats.withColumn("clock", pmod(to_micros(col(time_col)), lit(DAY)))
        .withColumn("date", to_date(time_col))
        .selectExpr("*", "posexplode(array(date, date + 1)) AS (days_ago, day)")
        .transform(with_key_hash, *keys, "day")
    )
    by_day = Window.partitionBy(KEY_HASH, *keys, "day")
    prefix_window = by_day.orderBy("clock").rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = by_day.orderBy(desc("clock"), "days_ago").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def build_partial_aggs(
        agg_func: Callable[[Column], Column], name: str
    ) -> list[Column]:
        return [
            agg_func(F.expr(f"if(days_ago = {days_ago}, {name}, NULL)")).over(window)
            for days_ago, window in enumerate((prefix_window, suffix_window))
        ]

    def rolling_sum(name: str) -> Column:
        today, yesterday = build_partial_aggs(F.sum, name)
        return today + coalesce(yesterday, lit(0))

    rolling_stats = exploded.select(
        *keys,
        time_col,
        "days_ago",
        rolling_sum("n").alias("readings_24h"),
        (rolling_sum("total") / rolling_sum("n")).alias("mean_24h"),
        greatest(*build_partial_aggs(F.max, "peak")).alias("max_24h"),
    )
    return lookup(
        df, rolling_stats.where("days_ago = 0").drop("days_ago"), [*keys, time_col]
    )


def _prefix_scan(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column], levels: int
) -> DataFrame:
    """Run an exclusive prefix scan, seeding each block with the aggregate of all earlier blocks."""
    partition_cols = list(keys)
    if levels > 1:
        partition_cols.append("scan_block")
        df = df.withColumn("scan_block", shiftright("scan_at", _BLOCK_BITS))
        block_aggs = df.groupBy(*keys, col("scan_block").alias("scan_at")).agg(
            agg_func("scan_value").alias("scan_value")
        )
        seed_rows = _prefix_scan(
            materialize(block_aggs), keys, agg_func, levels - 1
        ).selectExpr(*keys, "scan_at AS scan_block", "scan_before AS scan_value")
        df = union_all([df, seed_rows])
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(asc_nulls_first("scan_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = df.withColumn(
        "scan_before", agg_func("scan_value").over(preceding_window)
    )
    return scanned.where("scan_at IS NOT NULL")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str, block_exprs: Sequence[Column]
) -> DataFrame:
    """Merge adjacent runs with the same value within each block."""
    block_keys = {f"block_{i}": expr for i, expr in enumerate(block_exprs)}
    partition_cols = (KEY_HASH, *keys, *block_keys)
    block_window = Window.partitionBy(*partition_cols).orderBy(
        "run_start", "first_row_id"
    )
    prev_value = lag(value_col).over(block_window)
    has_changed = col("follows_change") | (prev_value != col(value_col)).eqNullSafe(
        True
    )
    keyed = with_key_hash(runs, *keys, *block_exprs).withColumns(block_keys)
    flagged = keyed.withColumns(
        {
            "changes": has_changed,
            "leads": has_changed | prev_value.isNull(),
            "ends_block": lead(value_col).over(block_window).isNull(),
        }
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("run", count_if("changes").over(running_window))
    return numbered.groupBy(*partition_cols, "run", value_col).agg(
        F.expr("max(if(leads, first_row_id, NULL)) AS first_row_id"),
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("readings").alias("readings"),
        F.max("ends_block").alias("ends_block"),
        F.expr("run > 0 AS follows_change"),
    )
