"""Build hourly and daily time series per place from stored readings.

A place is a (country, city) pair. After aggregating by hour or day, series length is bounded by
the date range rather than the number of readings, so a window partitioned by place is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    to_date,
    when,
)

from skytally.functions.clock import HOUR, period_number, period_start
from skytally.functions.limits import is_within_limits
from skytally.schemas import PLACE_KEYS

# EWMA weights grow by a factor of 2 to this power within a block, well below double overflow.
_HALF_LIVES_PER_BLOCK = 256


def filter_valid_readings(
    history: DataFrame, measure_col: str | None = None
) -> DataFrame:
    """Keep rows with a place, a timestamp and, if given, a `measure_col` value within limits."""
    df = history.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*PLACE_KEYS, "created_at"))
    )
    return df.where(is_within_limits(measure_col)) if measure_col else df


def local_hour() -> Column:
    """Return `created_at` as whole hours since the epoch."""
    return period_number(col("created_at"), HOUR)


def group_by_place_hour(df: DataFrame) -> GroupedData:
    """Group by place and local `hour`."""
    return df.groupBy(*PLACE_KEYS, local_hour().alias("hour"))


def group_by_place_day(df: DataFrame) -> GroupedData:
    """Group by place and local `day`."""
    return df.groupBy(*PLACE_KEYS, to_date("created_at").alias("day"))


def hour_start(hour_expr: str = "hour") -> Column:
    """Return the start timestamp of an epoch hour given as a SQL expression."""
    return period_start(expr(hour_expr), HOUR)


def previous_day_value(value_col: str) -> Column:
    """Return the previous calendar day's value in a daily series, or null if the day is missing."""
    window = Window.partitionBy(*PLACE_KEYS).orderBy("day")
    return when(
        datediff("day", lag("day").over(window)) == 1, lag(value_col).over(window)
    )


def share_of_readings(keys: Sequence[str]) -> Column:
    """Return each aggregated row's `readings` as a fraction of the total for its `keys`."""
    return col("readings") / F.sum("readings").over(Window.partitionBy(*keys))


def with_ewma(hourly_df: DataFrame, value_col: str, half_life: float) -> DataFrame:
    """Add `smoothed`: the exponentially weighted moving average, with `half_life` in hours.

    Each hour weights the previous mean by `0.5 ** (gap / half_life)` and its own value by the
    remainder. The recurrence unrolls into a running sum of terms scaled to a reference hour.
    The reference advances with each block to avoid overflow, and earlier blocks carry forward.
    """
    block_hours = round(half_life * _HALF_LIVES_PER_BLOCK)
    place_window = Window.partitionBy(*PLACE_KEYS).orderBy("hour")
    running_window = place_window.rowsBetween(Window.unboundedPreceding, 0)
    block_window = Window.partitionBy(*PLACE_KEYS, "block_end").orderBy("hour")

    def decay(elapsed: str) -> str:
        return f"pow(0.5D, ({elapsed}) / {half_life})"

    term = f"nvl(1 - {decay('gap')}, 1) * {value_col} * {decay('block_end - hour')}"
    block_total = "if(next_hour >= block_end, struct(block_end AS hour, running), NULL)"
    merge_expr = (
        f"(total, block) -> total + block.running * {decay('hour - block.hour')}"
    )
    ewma = expr(
        f"aggregate(earlier_blocks, running * {decay('hour - block_end')}, {merge_expr})"
    )
    # Clamp to the running min and max so rounding errors cannot push the mean out of range.
    clamped = least(
        greatest(ewma, F.min(value_col).over(running_window)),
        F.max(value_col).over(running_window),
    )
    return (
        hourly_df.withColumn("gap", col("hour") - lag("hour").over(place_window))
        .withColumn("next_hour", lead("hour").over(place_window))
        .withColumn(
            "block_end", expr(f"hour - pmod(hour, {block_hours}) + {block_hours}")
        )
        .withColumn("running", F.sum(expr(term)).over(block_window))
        .withColumn(
            "earlier_blocks",
            collect_list(expr(block_total)).over(
                place_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*hourly_df.columns, clamped.alias("smoothed"))
    )
