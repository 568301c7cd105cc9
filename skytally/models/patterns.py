"""Pollution patterns: k-means clustering of places and PCA of pollutants.

Concentrations are transformed with `ln(1 + x)` so that a few spikes do not dominate the results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    log1p,
    struct,
)

from skytally.functions.limits import nullify_out_of_range
from skytally.functions.numbers import deviation, exact_mean
from skytally.models.linear import compute_moments
from skytally.schemas import PLACE_KEYS, POLLUTANTS
from skytally.session import materialize
from skytally.sources.tables import read_table

_COMPONENTS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "pollutant": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "readings": pa.int64(),
    }
)


def cluster_places(air: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the places that measure all eight pollutants by k-means on their standardised means.

    Each place gets a `cluster_id` and its `distance` from the cluster centroid. There are fewer
    than `k` clusters only if there are fewer than `k` distinct profiles.
    """
    profiles = _build_standardized_profiles(air)
    # Taking k + 1 distinct profiles is enough to check whether k-means needs to run.
    centroids = sorted(profiles.select(*POLLUTANTS).distinct().take(k + 1))
    if len(centroids) > k:
        features_df = profiles.select(
            array_to_vector(array(*POLLUTANTS)).alias("features")
        )
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=300).fit(features_df)
        centroids = _fill_empty_clusters(profiles, model.clusterCenters(), k)
    assigned_df = profiles.withColumn("cluster_id", _nearest_centroid(centroids)["id"])
    cluster_means = assigned_df.groupBy("cluster_id").avg(*POLLUTANTS)
    distances = array(*(_distance(row[1:]) for row in sorted(cluster_means.collect())))
    distance = get(distances.cast("array<double>"), "cluster_id")
    return assigned_df.select(
        *PLACE_KEYS, "readings", "cluster_id", distance.alias("distance")
    )


def compute_principal_components(air: DataFrame, n_components: int = 3) -> DataFrame:
    """Run PCA on the pollutant correlation matrix, returning one row per component and pollutant.

    Only rows whose eight values are valid and not all zero are used. Each component is signed so
    that its largest-magnitude loading is positive. A constant pollutant makes the result empty.
    """
    filters = [f"`{name}` >= 0" for name in POLLUTANTS] + [
        f"greatest({', '.join(POLLUTANTS)}) > 0"
    ]
    log_df = (
        air.where(" AND ".join(filters))
        .select(*map(log1p, POLLUTANTS))
        .toDF(*POLLUTANTS)
    )
    moments = compute_moments(log_df, POLLUTANTS, near=log_df.first() or ())
    rows = []
    if (moments.covariance.diagonal() > 0).all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation())
        for rank in range(1, n_components + 1):
            vector, share = eigenvectors[:, -rank], eigenvalues[-rank] / len(POLLUTANTS)
            loadings = vector * np.sign(max(vector, key=abs))
            rows += (
                (rank, *pair, share, moments.count)
                for pair in zip(POLLUTANTS, loadings)
            )
    table = pa.Table.from_pylist(
        [dict(zip(_COMPONENTS_SCHEMA.names, row)) for row in rows], _COMPONENTS_SCHEMA
    )
    return air.sparkSession.createDataFrame(table)


def city_pollution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into four clusters by pollutant profile."""
    return cluster_places(read_table(spark, data_dir, "air_history"))


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutants' top three principal components, which may indicate their sources."""
    return compute_principal_components(read_table(spark, data_dir, "air_history"))


def _build_standardized_profiles(air: DataFrame) -> DataFrame:
    """Return each place's log-transformed means as z-scores across all places."""
    place_means = materialize(
        air.withColumns(nullify_out_of_range(*POLLUTANTS))
        .dropna(subset=PLACE_KEYS)
        .groupBy(*PLACE_KEYS)
        .agg(
            count("*").alias("readings"),
            *(log1p(exact_mean(name)).alias(name) for name in POLLUTANTS),
        )
        .dropna()
    )
    stats = place_means.agg(
        *(struct(avg(name), deviation(name)) for name in POLLUTANTS)
    ).first()
    return place_means.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(POLLUTANTS, stats)
        }
    )


def _fill_empty_clusters(profiles: DataFrame, centroids: list, k: int) -> list:
    """Drop empty clusters and reseed them with the places farthest from their nearest centroid."""
    while True:
        farthest = F.max(struct("nearest.distance", *POLLUTANTS))
        farthest_df = (
            profiles.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.id")
            .agg(farthest)
        )
        farthest_by_cluster = dict(farthest_df.collect())
        centroids = [
            centroids[cluster_id] for cluster_id in sorted(farthest_by_cluster)
        ]
        distance, *profile = max(farthest_by_cluster.values())
        if len(centroids) == k or distance < 1e-9:
            return centroids
        centroids.append(profile)


def _distance(centroid: Sequence[float]) -> Column:
    squares = (
        f"pow(`{name}` - {float(coord)!r}D, 2)"
        for name, coord in zip(POLLUTANTS, centroid)
    )
    return expr(f"sqrt({' + '.join(squares)})")


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the `distance` to the nearest centroid and its `id`."""
    candidates = (
        struct(_distance(centroid), lit(i)) for i, centroid in enumerate(centroids)
    )
    return array_min(
        array(*candidates).cast("array<struct<distance: double, id: int>>")
    )
