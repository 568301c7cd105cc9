"""Maintenance jobs for the history tables. Each writes new tables without modifying its input."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, to_date

from skytally.functions.limits import (
    AIR_LIMITS,
    WEATHER_LIMITS,
    is_within_limits,
    nullify_out_of_range,
)
from skytally.functions.numbers import exact_mean
from skytally.operators.joins import union_all, union_with_label
from skytally.schemas import PLACE_KEYS, POLLUTANTS
from skytally.sources.tables import read_table
from skytally.workspace import Workspace

RETENTION_CUTOFF = datetime(2024, 4, 5)
_LIMITS = {"weather": WEATHER_LIMITS, "air": AIR_LIMITS}


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `row_id`, keeping the lowest; add `day` and `copies`."""
    value_cols = [name for name in history.columns if name != "row_id"]
    deduplicated = history.groupBy(*value_cols).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return deduplicated.select(
        "row_id", *value_cols, to_date("created_at").alias("day"), "copies"
    )


def downsample_to_daily(air: DataFrame, cutoff: datetime) -> DataFrame:
    """Replace the rows before `cutoff` with one row of means per place and day."""
    is_before_cutoff = expr(f"created_at < TIMESTAMP_NTZ '{cutoff}'")
    daily_means = (
        air.where(is_before_cutoff)
        .withColumns(nullify_out_of_range(*POLLUTANTS))
        .groupBy(
            *PLACE_KEYS, to_date("created_at").cast("timestamp_ntz").alias("created_at")
        )
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("readings"),
            *(exact_mean(name).alias(name) for name in POLLUTANTS),
        )
    )
    recent = air.where(~is_before_cutoff | isnull("created_at")).withColumn(
        "readings", lit(1)
    )
    return union_with_label("grain", {"day": daily_means, "row": recent}).select(
        "row_id", "grain", *PLACE_KEYS, "created_at", "readings", *POLLUTANTS
    )


def validate(feed: str, history: DataFrame, workspace: Workspace) -> DataFrame:
    """Split a table into `<feed>_clean` and `<feed>_quarantine`, and return the violations.

    A row is quarantined if any of its values is physically impossible. Nulls pass validation.
    """
    limits = _LIMITS[feed]
    has_violation = reduce(or_, (~is_within_limits(name) for name in limits))
    quarantine = workspace.snapshot_table(f"{feed}_quarantine")
    quarantine.write(history.where(has_violation))
    workspace.snapshot_table(f"{feed}_clean").write(
        history.where(~has_violation.eqNullSafe(True))
    )
    return _find_violations(quarantine.read(), limits).select(
        lit(feed).alias("source"), "*"
    )


def history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the weather history partitioned by day, removing duplicates from retried loads."""
    table = Workspace.at(spark, out_dir).snapshot_table(
        "weather_compacted", partition_by="day"
    )
    table.write(deduplicate_history(read_table(spark, data_dir, "weather_history")))
    return table.read()


def history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Rewrite the air history, downsampling the rows before `cutoff` to daily means."""
    table = Workspace.at(spark, out_dir).snapshot_table("air_retained")
    table.write(downsample_to_daily(read_table(spark, data_dir, "air_history"), cutoff))
    return table.read()


def implausible_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine history rows with out-of-range values and return one row per violation."""
    workspace = Workspace.at(spark, out_dir)
    histories = {
        feed: read_table(spark, data_dir, f"{feed}_history") for feed in _LIMITS
    }
    return union_all(
        validate(feed, history, workspace) for feed, history in histories.items()
    )


def _find_violations(
    df: DataFrame, limits: Mapping[str, tuple[float, float]]
) -> DataFrame:
    checks = (
        f"struct('{name}' AS field, double({name}) AS bad_value, "
        f"CASE WHEN {name} < {low} THEN 'low' WHEN {name} > double('{high}') THEN 'high' END side)"
        for name, (low, high) in limits.items()
    )
    check_results = df.selectExpr(
        "row_id", f"inline(array({', '.join(checks)}))", *PLACE_KEYS, "created_at"
    )
    return check_results.where("side IS NOT NULL")
