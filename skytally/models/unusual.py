"""Multivariate anomaly scores for historical air readings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, get, lit, log1p, struct, when

from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import deviation
from skytally.functions.python_udfs import mahalanobis_summary
from skytally.models.linear import compute_moments
from skytally.operators.joins import lookup
from skytally.operators.series import (
    group_by_place_hour,
    local_hour,
    filter_valid_readings,
)
from skytally.schemas import PLACE_KEYS, POLLUTANTS
from skytally.session import materialize
from skytally.sources.tables import read_table

_WEATHER_FEATURES = ("temperature", "wind_speed", "humidity")
MEASURES = (*POLLUTANTS, *_WEATHER_FEATURES)

# Shrinkage toward the identity matrix, which keeps the correlation matrix invertible.
_SHRINKAGE = 0.02


def score_readings(
    air: DataFrame, weather: DataFrame, min_readings: int = 12, threshold: float = 4
) -> DataFrame:
    """Score each air reading that has a place and a timestamp against that place's baseline.

    There are eleven features: the log-transformed pollutants and the weather for the same hour.
    Each is standardised per place, provided it has at least `min_readings` values there and
    non-zero variance. Correlations are pooled across places. A reading can therefore be anomalous
    because of one extreme value or an unlikely combination of ordinary values.

    `score` is the Mahalanobis distance over the non-null features (counted in `measures`), mapped
    to a z-score (Wilson and Hilferty, 1931) so that rows with missing values are comparable. It is
    null if all features are null. `leading_measure` is the feature least explained by the others.
    """
    id_columns = ("row_id", *PLACE_KEYS, "created_at")
    hourly_weather = group_by_place_hour(
        filter_valid_readings(weather).withColumns(
            nullify_out_of_range(*_WEATHER_FEATURES)
        )
    ).agg(*(avg(name).alias(name) for name in _WEATHER_FEATURES))
    hourly_air = (
        filter_valid_readings(air)
        .withColumns(nullify_out_of_range(*POLLUTANTS))
        .withColumn("hour", local_hour())
    )
    readings = lookup(hourly_air, hourly_weather, [*PLACE_KEYS, "hour"], "left").select(
        *id_columns,
        *(log1p(name).alias(name) for name in POLLUTANTS),
        *_WEATHER_FEATURES,
    )
    readings = materialize(readings)
    place_stats = readings.groupBy(*PLACE_KEYS).agg(
        *(avg(name).alias(f"{name}_mean") for name in MEASURES),
        *(
            when(count(name) >= min_readings, deviation(name)).alias(f"{name}_spread")
            for name in MEASURES
        ),
    )
    z_scores = lookup(readings, place_stats, PLACE_KEYS).selectExpr(
        *id_columns,
        *(
            f"try_divide(`{name}` - {name}_mean, {name}_spread) AS `{name}`"
            for name in MEASURES
        ),
    )

    correlation = compute_moments(
        z_scores.fillna(0, list(MEASURES)), MEASURES
    ).correlation()
    correlation = (1 - _SHRINKAGE) * correlation + _SHRINKAGE * np.eye(len(MEASURES))
    distances_df = z_scores.withColumn(
        "fit", mahalanobis_summary(struct(*MEASURES), correlation)
    )
    variance = "(2 / (9 * fit.measures))"
    score = f"(cbrt(fit.distance / fit.measures) - 1 + {variance}) / sqrt({variance})"
    has_measures = col("fit.measures") > 0
    return distances_df.select(
        *id_columns,
        "fit.measures",
        when(has_measures, expr(score)).alias("score"),
        when(has_measures, get(lit(list(MEASURES)), "fit.leading")).alias(
            "leading_measure"
        ),
    ).withColumn("is_unusual", expr(f"nvl(score > {threshold}, false)"))


def unusual_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for historical air readings, based on pollutants and weather."""
    air = read_table(spark, data_dir, "air_history")
    return score_readings(air, read_table(spark, data_dir, "weather_history"))
