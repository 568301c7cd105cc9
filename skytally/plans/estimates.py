"""Approximate dashboard metrics, computed with sketches in one pass and fixed memory per group.

In both reports, a null country marks the global aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    to_date,
    xxhash64,
)

from skytally.functions.limits import nullify_out_of_range
from skytally.operators.series import filter_valid_readings
from skytally.schemas import PLACE_KEYS, POLLUTANTS
from skytally.sources.tables import read_table

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_REGISTER_BITS = 14


def estimate_quantiles(
    air: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate pollutant percentiles per country and globally. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        struct(
            count(name).alias("readings"),
            percentile_approx(name, probabilities, _RANK_ACCURACY).alias("estimates"),
        ).alias(name)
        for name in POLLUTANTS
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), "sketch.estimates")
    )
    return (
        air.where("country IS NOT NULL")
        .withColumns(nullify_out_of_range(*POLLUTANTS))
        .rollup("country")
        .agg(*sketches)
        .unpivot("country", list(POLLUTANTS), "pollutant", "sketch")
        .select("*", exploded_estimates.alias("percent", "estimate"))
        .select("country", "pollutant", "percent", "sketch.readings", "estimate")
    )


def estimate_distinct_places(history: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct place counts, per country and globally.

    Seven-day and global counts come from merging the daily per-country HyperLogLog sketches.
    """
    daily_sketches = (
        filter_valid_readings(history)
        .groupBy("country", to_date("created_at").alias("day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64(*PLACE_KEYS), _REGISTER_BITS).alias("sketch"),
        )
        .groupingSets([["country", "day"], ["day"]], "country", "day")
        .agg(
            F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch")
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_ago")
        .groupBy("country", date_add("day", "days_ago").alias("day"))
        .agg(
            expr("max(if(days_ago = 0, readings, NULL)) AS readings"),
            expr(
                "max(if(days_ago = 0, hll_sketch_estimate(sketch), NULL)) AS places_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("places_7d"),
        )
        .where("readings IS NOT NULL")
        .withColumn("places_7d", greatest("places_7d", "places_day"))
    )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median, 90th and 99th percentile of each pollutant."""
    return estimate_quantiles(read_table(spark, data_dir, "air_history"))


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of places with readings per day and trailing seven days."""
    return estimate_distinct_places(read_table(spark, data_dir, "weather_history"))
