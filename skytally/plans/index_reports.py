"""Air quality index (AQI) reports and diagnostics for the stored air readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    nullifzero,
    stack,
    to_date,
    when,
)

from skytally.functions.air_index import (
    BREAKPOINTS,
    INDEXED_POLLUTANTS,
    air_index,
    to_breakpoint_units,
    index_level,
    is_in_breakpoint_range,
    sub_index,
)
from skytally.functions.limits import is_within_limits, nullify_out_of_range
from skytally.functions.numbers import exact_mean
from skytally.operators.series import (
    group_by_place_day,
    filter_valid_readings,
    share_of_readings,
)
from skytally.schemas import PLACE_KEYS
from skytally.sources.tables import read_table

_SUB_INDICES = tuple(f"{name}_index" for name in INDEXED_POLLUTANTS)


def with_indices(air: DataFrame) -> DataFrame:
    """Add the four sub-index columns, such as `pm2_5_index`, and the overall index as `aqi`."""
    sub_indices = dict(zip(_SUB_INDICES, map(sub_index, INDEXED_POLLUTANTS)))
    return air.withColumns(sub_indices).withColumn(
        "aqi", nullifzero(greatest(*sub_indices))
    )


def audit_bands(air: DataFrame) -> DataFrame:
    """Count each pollutant's values by outcome: within a breakpoint range, or the reason if not."""

    def classify_value(pollutant: str) -> Column:
        return (
            when(isnull(pollutant), "missing")
            .when(col(pollutant) < 0, "negative")
            .when(is_in_breakpoint_range(pollutant), "in_band")
            .when(
                to_breakpoint_units(pollutant) > BREAKPOINTS[pollutant][-1][1], "above"
            )
            .otherwise("gap")
        )

    stack_args = (
        arg
        for name in INDEXED_POLLUTANTS
        for arg in (lit(name), classify_value(name), name)
    )
    stack_expr = stack(lit(len(INDEXED_POLLUTANTS)), *stack_args)
    unpivoted = air.select(stack_expr.alias("pollutant", "outcome", "value"))
    counts = unpivoted.groupBy("pollutant", "outcome").agg(
        count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    share = share_of_readings(["pollutant"]).alias("share")
    return counts.select(
        "pollutant", "outcome", "readings", share, "min_value", "max_value"
    )


def compare_grades(air: DataFrame) -> DataFrame:
    """Cross-tabulate the source's grade, rounded half up, against the computed AQI level."""
    grade = when(
        is_within_limits("source_aqi"), floor(col("source_aqi") + 0.5).cast("int")
    )
    counts = (
        air.withColumn("aqi", air_index())
        .groupBy(grade.alias("grade"), index_level(col("aqi")).alias("level"))
        .agg(count("*").alias("readings"), avg("aqi").alias("mean_index"))
    )
    share = share_of_readings(["grade"]).alias("share_of_grade")
    return counts.select("grade", "level", "readings", share, "mean_index")


def compute_daily_index(air: DataFrame) -> DataFrame:
    """Compute daily pollutant means per place and the AQI of those means."""
    daily_means = group_by_place_day(
        filter_valid_readings(air).withColumns(
            nullify_out_of_range(*INDEXED_POLLUTANTS)
        )
    ).agg(
        count("*").alias("readings"),
        *(exact_mean(name, 2).alias(name) for name in INDEXED_POLLUTANTS),
    )
    return daily_means.withColumn("aqi", air_index())


def compute_level_shares(air: DataFrame) -> DataFrame:
    """Compute each AQI level's share of readings per country and day. Level 0 means a null AQI."""
    level = coalesce(index_level(col("aqi")), lit(0))
    counts = (
        air.where("country IS NOT NULL AND created_at IS NOT NULL")
        .withColumn("aqi", air_index())
        .groupBy("country", to_date("created_at").alias("day"), level.alias("level"))
        .agg(count("*").alias("readings"))
    )
    return counts.withColumn("share", share_of_readings(["country", "day"]))


def count_dominant_pollutants(air: DataFrame) -> DataFrame:
    """Count how often each pollutant determines the AQI per place.

    Ties go to the pollutant listed first in `INDEXED_POLLUTANTS`.
    """
    when_clauses = (
        f"WHEN rint({index_col} * 1e6) THEN '{name}'"
        for name, index_col in zip(INDEXED_POLLUTANTS, _SUB_INDICES)
    )
    counts = (
        with_indices(air.where("country IS NOT NULL AND city IS NOT NULL"))
        .groupBy(
            *PLACE_KEYS,
            expr(f"CASE rint(aqi * 1e6) {' '.join(when_clauses)} END").alias(
                "pollutant"
            ),
        )
        .agg(count("aqi").alias("readings"), F.max("aqi").alias("max_index"))
        .where("readings > 0")
    )
    share = share_of_readings(PLACE_KEYS).alias("share")
    return counts.select(*PLACE_KEYS, "pollutant", "readings", share, "max_index")


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four sub-indices and the AQI for every stored air reading."""
    indexed = with_indices(read_table(spark, data_dir, "air_history"))
    return indexed.select("row_id", *_SUB_INDICES, "aqi")


def index_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concentrations that are missing, negative, too high or between breakpoint ranges."""
    return audit_bands(read_table(spark, data_dir, "air_history"))


def source_grade_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's five-level grade with the computed AQI that replaces it."""
    return compare_grades(read_table(spark, data_dir, "air_history"))


def daily_air_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pollutant means and their AQI per place."""
    return compute_daily_index(read_table(spark, data_dir, "air_history"))


def index_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of readings at each AQI level per country and day."""
    return compute_level_shares(read_table(spark, data_dir, "air_history"))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each pollutant determines the AQI in each place."""
    return count_dominant_pollutants(read_table(spark, data_dir, "air_history"))
