"""Test skew-resistant operators against simple single-machine reference implementations."""

import re
from itertools import groupby
from math import inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from skytally.functions.clock import MINUTE
from skytally.operators.components import find_connected_components
from skytally.operators.joins import asof_join, lookup
from skytally.operators.ordered import (
    find_constant_runs,
    with_preceding_max,
    with_rolling_24h_stats,
)
from skytally.operators.quantiles import MEDIAN_RANKS, percentiles, values_at_ranks
from skytally.operators.series import with_ewma
from skytally.session import session_settings
from tests.support import at, make_df, values


def test_preceding_max_propagates_across_all_block_levels(spark):
    rng = Random(0)
    ids = sorted(
        {rng.randint(-(2**bits), 2**bits - 1) for bits in (3, 23, 45, 63) * 60}
    )
    keys = ["a", None]
    rows = [
        (rng.choice(keys), row_id, rng.randint(0, n)) for n, row_id in enumerate(ids)
    ]
    result_df = with_preceding_max(
        make_df(spark, "key string, id bigint, x int", rows),
        ["key"],
        "id",
        col("x"),
        "before",
    )
    assert values(result_df, "id", "before") == [
        (
            row_id,
            max((x for other_key, _, x in rows[:n] if other_key == key), default=None),
        )
        for n, (key, row_id, _) in enumerate(rows)
    ]


def test_constant_runs_span_days_and_split_within_a_timestamp(spark):
    rng = Random(0)
    sort_keys = sorted(
        (at(hours=rng.randrange(0, 200, 9)), n << 19) for n in range(600)
    )
    rows, value = [], 0.0
    for time, row_id in sort_keys:
        value = 1 - value if rng.random() < 0.15 else value
        rows.append(("a", time, row_id, value))
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[3])]
    series_df = make_df(spark, "key string, t timestamp_ntz, id bigint, x double", rows)
    result_df = find_constant_runs(
        series_df, ["key"], "x", "t", "id", col("readings") >= 9
    )
    assert values(
        result_df, "first_row_id", "run_start", "run_end", "readings"
    ) == sorted(
        (run[0][2], run[0][1], run[-1][1], len(run)) for run in runs if len(run) >= 9
    )


def test_rolling_24h_stats_include_tied_timestamps_and_exclude_lower_bound(spark):
    rows = [
        ("a", at(hours=h), x) for h, x in [(0, 9), (1, 3), (24, 1), (24, 2), (60, 5)]
    ]
    series_df = make_df(spark, "key string, t timestamp_ntz, x double", rows)
    result_df = with_rolling_24h_stats(series_df, ["key"], "t", "x")
    assert values(result_df, "x", "readings_24h", "mean_24h", "max_24h") == [
        (1, 3, 2, 3),
        (2, 3, 2, 3),
        (3, 2, 6, 9),
        (5, 1, 5, 5),
        (9, 1, 9, 9),
    ]


def test_asof_join_matches_latest_row_within_tolerance(spark):
    rng = Random(0)
    schema = "key string, t timestamp_ntz, id bigint"
    left_rows, right_rows = (
        [(rng.choice(["a", "b", None]), rng.randrange(900), n) for n in range(count)]
        for count in (500, 200)
    )
    left_df, right_df = (
        make_df(spark, schema, [(key, at(minutes=t), n) for key, t, n in rows])
        for rows in (left_rows, right_rows)
    )

    def find_latest_match(key, time):
        candidates = [
            (t, n)
            for right_key, t, n in right_rows
            if key and right_key == key and 0 <= time - t <= 10
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(left_df, right_df, ["key"], "t", 10 * MINUTE, "id")
    matches_df = joined_df.selectExpr("id", "match.id AS match")
    assert values(matches_df, "id", "match") == [
        (n, find_latest_match(key, time)) for key, time, n in left_rows
    ]


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(0)
    groups = {
        "close": 1000 + rng.random(500) / 1000,
        "repeated": rng.integers(-2, 3, 400).astype(float),
        "single": np.array([7.0]),
        "wide": rng.normal(size=301) * 10.0 ** rng.integers(-200, 200, 301),
    }
    df = make_df(
        spark, "key string, x double", [(key, x) for key in groups for x in groups[key]]
    )
    result_df = percentiles(df, ["key"], "x", [0, 10, 50, 100])
    for key, size, *quantiles in values(result_df, *result_df.columns):
        assert size == len(groups[key])
        assert quantiles == pytest.approx(
            np.percentile(groups.pop(key), [0, 10, 50, 100]), rel=1e-12
        )
    assert not groups


def test_low_cardinality_ranking_uses_one_shuffle_regardless_of_row_count(spark):
    df = spark.range(200_000).selectExpr(
        "if(id < 10, id, 0) AS key", "id % 1000 / 100 AS x"
    )
    result_df = values_at_ranks(df, ["key"], "x", MEDIAN_RANKS)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("band")) == (
        1,
        1,
        0,
    )
    assert values(result_df.where("key < 2"), "*") == [
        (0, 199_991, 5, 5),
        (1, 1, 0.01, 0.01),
    ]


@pytest.mark.parametrize("step, band", [(1, "band"), (2**-30, "fine_band")])
def test_high_cardinality_ranking_sorts_only_within_target_bands(spark, step, band):
    df = spark.range(70_000).selectExpr(
        "'a' AS key", f"1000 + id * {step}D AS x", "3 AS times"
    )
    result_df = values_at_ranks(
        df, ["key"], "x", MEDIAN_RANKS | {"beyond": "size"}, weight="times"
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(key#.* {band}#\w+, \d+\)", plan)
    middle_values = (1000 + rank * step for rank in (34_999, 35_000))
    assert values(result_df, "*") == [("a", 210_000, *middle_values, None)]


@pytest.mark.parametrize("others", [0, 70_000])
def test_null_and_non_finite_values_rank_the_same_with_and_without_bands(spark, others):
    ranked_values = [-inf, -1.0, None, 0.0, nan, 2.0, 2.0, inf]
    edge_cases_df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key in ("", None) for x in ranked_values],
    )
    df = edge_cases_df.union(spark.range(others).selectExpr("'other'", "double(id)"))
    result_df = values_at_ranks(
        df, ["key"], "x", {f"rank_{n}": str(n) for n in range(8)}
    )
    assert repr(values(result_df.where("NOT key <=> 'other'"), "*")) == repr(
        [("", 8, *ranked_values)]
    )
    assert values_at_ranks(df.limit(0), ["key"], "x", MEDIAN_RANKS).isEmpty()


def test_ewma_matches_recurrence_over_multiple_years(spark):
    rng = Random(0)
    hours = sorted({-5, *range(760, 780), *rng.sample(range(470_000, 490_000), 3000)})
    means = [rng.choice([0, rng.uniform(0, 500)]) for _ in hours]
    expected = [means[0]]
    for previous_hour, hour, mean in zip(hours, hours[1:], means[1:]):
        decay = 0.5 ** ((hour - previous_hour) / 3)
        expected.append(decay * expected[-1] + (1 - decay) * mean)
    rows = [("X", "A", hour, mean) for hour, mean in zip(hours, means)]
    series_df = make_df(
        spark, "country string, city string, hour bigint, x double", rows
    )
    actual = values(with_ewma(series_df, "x", 3), "hour", "smoothed")
    assert [smoothed for _, smoothed in actual] == pytest.approx(expected, rel=1e-11)


def test_connected_components_resolve_long_chains_per_key(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [(1, *edge) for edge in zip(chain, chain[1:])] + [
        (2, 5, 9),
        (2, 9, 5),
        (2, 3, 3),
    ]
    roots_df = find_connected_components(
        make_df(spark, "key int, node bigint, other bigint", edges), ["key"]
    )
    assert values(roots_df, "key", "node", "root") == [
        *((1, n, 0) for n in range(1, 300)),
        (2, 9, 5),
    ]


def test_lookup_allows_aqe_skew_join_against_own_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
