"""Validate models on held-out data or against NumPy, and check the error bounds of sketches."""

from datetime import datetime
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from skytally import plain_sql
from skytally.models import forecasts, imputation, patterns, unusual
from skytally.plans import estimates
from skytally.schemas import POLLUTANTS
from skytally.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    run_duckdb_query,
    values,
)

LOCATION_COLUMNS = ["country", "city"]


def load_air_table(data_dir) -> pd.DataFrame:
    air_pdf = pd.read_parquet(f"{data_dir}/air_history.parquet")
    air_pdf[list(POLLUTANTS)] = air_pdf[list(POLLUTANTS)].where(
        lambda concentrations: concentrations >= 0
    )
    return air_pdf


def make_reading(row_id, city, concentration, **overrides) -> dict:
    base_row = {
        "row_id": row_id,
        "country": "X",
        "city": city,
        "created_at": at(hours=row_id),
    }
    return base_row | dict.fromkeys(POLLUTANTS, concentration) | overrides


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir, sample_dir):
    log_means = np.log1p(
        load_air_table(data_dir)
        .groupby(LOCATION_COLUMNS)[list(POLLUTANTS)]
        .mean()
        .dropna()
    )
    profiles = ((log_means - log_means.mean()) / log_means.std(ddof=0)).to_numpy()
    result = (
        patterns.city_pollution_clusters(spark, data_dir)
        .toPandas()
        .set_index(LOCATION_COLUMNS)
    )
    assert sorted(result.index) == sorted(log_means.index)
    result = result.loc[log_means.index]
    assert set(result.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[result.cluster_id == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster_id)
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    if data_dir == sample_dir:
        assert (result.distance**2).sum() <= 0.6 * (profiles**2).sum()


@pytest.mark.parametrize(
    "levels, clusters",
    [([], 0), ([0.1] * 7, 1), ([1, 1, 2, 3], 3), ([1] * 200 + [1.01, 1.02, 1e9], 4)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(
    spark, levels, clusters
):
    air_df = make_df(
        spark, "air_history", [make_reading(n, str(n), x) for n, x in enumerate(levels)]
    )
    result = values(patterns.cluster_places(air_df), "cluster_id", "distance")
    assert {cluster_id for cluster_id, _ in result} == set(range(clusters))
    assert [distance for _, distance in result] == pytest.approx(
        [0] * len(levels), abs=1e-9
    )


def test_principal_components_match_numpy(spark, data_dir):
    concentrations = load_air_table(data_dir)[list(POLLUTANTS)].dropna()
    concentrations = concentrations[concentrations.max(axis=1) > 0]
    eigenvalues, eigenvectors = np.linalg.eigh(np.log1p(concentrations).corr())
    expected = [
        {
            "component": component,
            "pollutant": pollutant,
            "loading": float(
                loading * np.sign(max(eigenvectors[:, -component], key=abs))
            ),
            "variance_share": float(eigenvalues[-component] / 8),
            "readings": len(concentrations),
        }
        for component in (1, 2, 3)
        for pollutant, loading in zip(POLLUTANTS, eigenvectors[:, -component])
    ]
    assert_same_rows(
        collect_rows(patterns.pollutant_components(spark, data_dir)), expected
    )


def test_pca_returns_no_components_when_a_pollutant_is_constant(spark):
    air_df = make_df(
        spark, "air_history", [make_reading(n, "A", n, co=0.1) for n in range(30)]
    )
    assert patterns.compute_principal_components(air_df).isEmpty()


def test_hourly_forecast_outperforms_six_hour_persistence_baseline(spark, sample_dir):
    result = forecasts.particulate_forecast(spark, sample_dir).toPandas()
    model_mae, baseline_mae = (
        (result[name] - result.actual).abs().mean()
        for name in ("predicted", "baseline")
    )
    assert len(result) > 1000 and model_mae < 0.7 * baseline_mae


def test_daily_forecast_has_high_auc_and_lower_brier_score_than_constant_baseline(
    spark, sample_dir
):
    result = forecasts.unhealthy_day_forecast(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        result.probability[result.unhealthy == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8
    assert ((result.probability - result.unhealthy) ** 2).mean() < result.unhealthy.var(
        ddof=0
    )


def test_imputation_is_accurate_on_held_out_rows(spark, sample_dir):
    result = (
        imputation.pollutant_imputation(spark, sample_dir)
        .toPandas()
        .query("role == 'test'")
    )
    assert len(result) > 1000
    assert ((result.estimate / result.actual - 1).abs() <= 0.15).mean() > 0.85


def test_hourly_forecast_covers_every_hour_with_a_baseline(spark, data_dir):
    reference_sql = f"""
        WITH hours AS (
            SELECT country, city, date_trunc('hour', created_at) AS hour_start, avg(pm2_5) AS mean
            FROM air_history WHERE {plain_sql.HAS_PLACE_AND_TIME} AND pm2_5 >= 0 GROUP BY ALL
        )
        SELECT country, city, now.hour_start, now.mean AS actual, earlier.mean AS baseline
        FROM hours now JOIN hours earlier USING (country, city)
        WHERE now.hour_start = earlier.hour_start + INTERVAL 6 HOURS
            AND now.hour_start >= '2024-04-09'"""
    result = collect_rows(forecasts.particulate_forecast(spark, data_dir))
    assert all(0 <= row.pop("predicted") < 1e9 for row in result)
    assert_same_rows(result, run_duckdb_query(reference_sql, data_dir))


def test_daily_forecast_covers_every_day_with_previous_day_data(spark, data_dir):
    reference_sql = f"""
        WITH days AS (
            SELECT country, city, created_at::DATE AS day, {plain_sql.exact_mean("pm2_5")} AS mean
            FROM air_history WHERE {plain_sql.HAS_PLACE_AND_TIME} AND pm2_5 >= 0 GROUP BY ALL
        )
        SELECT country, city, now.day, earlier.mean AS previous_mean, now.mean > 35.4 AS unhealthy
        FROM days now JOIN days earlier USING (country, city)
        WHERE now.day = earlier.day + 1 AND now.day >= '2024-04-08'"""
    result = collect_rows(forecasts.unhealthy_day_forecast(spark, data_dir))
    assert all(0 <= row.pop("probability") <= 1 for row in result)
    assert_same_rows(result, run_duckdb_query(reference_sql, data_dir))


def test_imputation_covers_every_missing_value_and_test_row(spark, data_dir):
    reference_sql = f"""
        SELECT row_id, if(pm10 > 0, 'test', 'fill') AS role, if(pm10 > 0, pm10, NULL) AS actual
        FROM air_history
        WHERE {plain_sql.HAS_PLACE_AND_TIME} AND pm2_5 > 0
            AND (pm10 IS NULL OR pm10 < 0 OR pm10 > 0 AND created_at >= '2024-04-09')"""
    result = collect_rows(imputation.pollutant_imputation(spark, data_dir))
    assert all(0 <= row.pop("estimate") < 1e9 for row in result)
    assert_same_rows(result, run_duckdb_query(reference_sql, data_dir))


def test_predictions_have_no_target_leakage(spark, sample_dir):
    air_df = read_table(spark, sample_dir, "air_history")
    weather_df = read_table(spark, sample_dir, "weather_history")
    cutoff = datetime(2024, 4, 9)

    def scale_test_values(column: str, factor: int):
        return air_df.withColumn(
            column, expr(f"{column} * if(created_at >= '{cutoff}', {factor}, 1)")
        )

    def collect_predictions(factor: int) -> list[list[dict]]:
        hourly_df = forecasts.forecast_hours(scale_test_values("pm2_5", factor), cutoff)
        daily_df = forecasts.forecast_unhealthy_days(
            scale_test_values("pm2_5", factor), weather_df, cutoff.date()
        )
        return [
            collect_rows(
                hourly_df.where("hour_start < '2024-04-09 06:00'").drop("actual")
            ),
            collect_rows(daily_df.where("day = '2024-04-09'").drop("unhealthy")),
            collect_rows(
                imputation.impute_pm10(scale_test_values("pm10", factor), cutoff).drop(
                    "actual"
                )
            ),
        ]

    for original, perturbed in zip(collect_predictions(1), collect_predictions(7)):
        assert original
        assert_same_rows(perturbed, original)


def test_forecast_falls_back_to_baseline_without_training_data(spark):
    air_df = make_df(
        spark, "air_history", [make_reading(0, "A", 20), make_reading(6, "A", 30)]
    )
    result = values(
        forecasts.forecast_hours(air_df, datetime(2000, 1, 1)), "actual", "predicted"
    )
    assert result == [(30, pytest.approx(20))]


def test_flags_multivariate_outlier_with_individually_normal_values(spark):
    random = np.random.default_rng(0)
    rows = [
        make_reading(n, city, None)
        | dict(
            zip(
                POLLUTANTS,
                scale * np.exp(random.normal() / 2 + random.normal(size=8) / 30),
            )
        )
        for n, (city, scale) in enumerate([("Clean", 20), ("Dirty", 2000)] * 300)
    ]
    rows += [
        make_reading(600, "Clean", 12, so2=33),
        make_reading(601, "New", 5),
        make_reading(602, "Clean", -1),
    ]
    weather_df = make_df(
        spark, "weather_history", [row | {"humidity": 50} for row in rows[:100]]
    )
    scored_df = unusual.score_readings(make_df(spark, "air_history", rows), weather_df)
    assert values(scored_df.where("is_unusual"), "row_id", "leading_measure") == [
        (600, "so2")
    ]
    assert values(scored_df.where("score IS NULL"), "row_id", "measures") == [
        (601, 0),
        (602, 0),
    ]


def test_scores_all_readings_with_location_and_time_and_flags_few_outliers(
    spark, data_dir
):
    result = collect_rows(unusual.unusual_air_readings(spark, data_dir))
    valid_pdf = load_air_table(data_dir).dropna(
        subset=[*LOCATION_COLUMNS, "created_at"]
    )
    assert sorted(row["row_id"] for row in result) == sorted(valid_pdf.row_id)
    assert all(isfinite(row["score"]) for row in result if row["measures"])
    assert sum(row["is_unusual"] for row in result) < 0.03 * len(result)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    concentrations = load_air_table(data_dir).melt("country", list(POLLUTANTS)).dropna()
    groups = dict(list(concentrations.groupby(["country", "variable"]).value))
    groups |= {
        (None, name): group for name, group in concentrations.groupby("variable").value
    }
    result = collect_rows(estimates.approx_pollutant_quantiles(spark, data_dir))
    assert len(result) == 3 * len(groups)
    for country, pollutant, percentile, reading_count, estimate in map(
        dict.values, result
    ):
        group = groups[country, pollutant]
        assert reading_count == len(group) and (group == estimate).any()
        assert (group < estimate).sum() <= (
            percentile / 100 + 0.002
        ) * reading_count + 1
        assert (group <= estimate).sum() >= (
            percentile / 100 - 0.002
        ) * reading_count - 1


def test_approx_distinct_locations_are_within_tolerance_and_ignore_duplicates(spark):
    city_ranges = {
        ("X", 0): (0, 9000),
        ("X", 6): (6000, 12_000),
        ("X", 7): (0, 3),
        ("Y", 0): (0, 50),
    }
    rows = [
        {"country": country, "city": str(city), "created_at": at(days=day)}
        for (country, day), city_range in city_ranges.items()
        for city in range(*city_range)
    ]
    incomplete_rows = [
        {"country": "X", "created_at": at()},
        {"country": "X", "city": "A"},
    ]
    result_df = estimates.estimate_distinct_places(
        make_df(spark, "weather_history", rows * 2 + incomplete_rows)
    )
    exact_counts = [
        (None, 0, 9050, 9050),
        (None, 6, 6000, 12_050),
        (None, 7, 3, 6003),
        ("X", 0, 9000, 9000),
        ("X", 6, 6000, 12_000),
        ("X", 7, 3, 6003),
        ("Y", 0, 50, 50),
    ]
    assert values(result_df, *result_df.columns) == [
        (
            country,
            at(days=day).date(),
            2 * daily,
            pytest.approx(daily, 0.03),
            pytest.approx(weekly, 0.03),
        )
        for country, day, daily, weekly in exact_counts
    ]
