from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from skytally.functions import clock, geo
from skytally.functions.air_index import (
    air_index,
    index_level,
    register_sql_functions,
    sub_index,
)
from skytally.functions.numbers import exact_difference, exact_mean, round_double
from skytally.functions.python_udfs import slope_summary, spelling_key
from tests.support import make_df, collect_rows, values


def evaluate_column(spark, schema, rows, column) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["it"]
        for row in collect_rows(make_df(spark, schema, rows).select(column.alias("it")))
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=50))
def test_round_double_matches_python_round(spark, samples):
    numbers = [*samples, *(n / 1000 for n in range(-3005, 3005, 10)), 1e300]
    assert evaluate_column(spark, "x double", numbers, round_double("x")) == [
        round(x, 2) for x in numbers
    ]


def test_exact_mean_rounds_half_to_even(spark):
    random = Random(1)
    groups = [
        [Decimal(random.randint(-(10**digits), 10**digits)) / 100 for _ in range(size)]
        for digits in (1, 4, 10)
        for size in (1, 2, 2, 2, 3, 4, 6, 40) * 25
    ]
    rows = [
        (group_id, float(x)) for group_id, group in enumerate(groups) for x in group
    ]
    means_df = (
        make_df(spark, "n int, x double", rows)
        .groupBy("n")
        .agg(exact_mean("x", 2).alias("mean"))
    )
    expected = [
        (sum(g) / len(g)).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for g in groups
    ]
    assert values(means_df, "n", "mean") == list(enumerate(map(float, expected)))


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_mean_handles_high_precision_large_values_and_large_sums(
    spark, partitions
):
    random = Random(2)
    groups = [
        [12.0900001, 12.0999999],
        [1e17, 1, -1e17],
        [1e300, 0.01, -1e300, 0.09],
        [0.005] * 99 + [0.005000000000000001],
        [999_999_999.01, 999_999_999.02] * 10_000,
        [9.5e18] * 30,
        [1_000_000_000.01, -999_999_999.98],
        *(
            [random.uniform(-1, 1) * 10**exponent for _ in range(5)]
            for exponent in [1, 5, 10, 15] * 20
        ),
    ]
    df = make_df(
        spark, "n int, x double", [(n, x) for n, xs in enumerate(groups) for x in xs]
    )
    means_df = (
        df.repartition(partitions).groupBy("n").agg(exact_mean("x", 2), exact_mean("x"))
    )
    expected_means = [
        sum(Fraction(Decimal(repr(x))) for x in group) / len(group) for group in groups
    ]
    _, rounded, unrounded = zip(*values(means_df.toDF("n", "a", "b"), "n", "a", "b"))
    assert list(rounded) == [float(round(mean, 2)) for mean in expected_means]
    assert unrounded == pytest.approx(
        [float(mean) for mean in expected_means], rel=1e-15
    )


@pytest.mark.parametrize(
    "numbers, expected",
    [
        ([35.39, 35.41, 35.4, None], 35.4),
        ([None], None),
        ([1e300, 3e300], 2e300),
        ([1e-9, 3e-9], pytest.approx(2e-9)),
        ([999_999_999.5] * 20_000, 999_999_999.5),
    ],
)
def test_exact_mean_handles_nulls_and_extreme_values(spark, numbers, expected):
    assert evaluate_column(spark, "x double", numbers, exact_mean("x")) == [expected]


def test_exact_mean_uses_integer_division_for_fixed_point_sums(spark):
    means_df = make_df(spark, "x double", [(0.25,)]).select(
        exact_mean("x", 2).alias("mean")
    )
    assert (
        ".to_place_6) div " in means_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("places", [0, 2, 5, 6])
def test_exact_mean_rounds_consistently_on_integer_and_decimal_paths(spark, places):
    groups = [
        [2.5, None, 2.5],
        [-0.000001],
        [1.01, -0.98],
        [-0.02, -0.03],
        [0.00002, 0.00003],
        [0.02, 0.030001],
        [0.02, 0.0300001],
        [0.02, 0.0300000000001],
        *([999_999_999.02, 999_999_999.03] * pair_count for pair_count in (500, 501)),
    ]
    df = make_df(
        spark, "n int, x double", [(n, x) for n, xs in enumerate(groups) for x in xs]
    )
    means = values(
        df.groupBy("n").agg(exact_mean("x", places).alias("mean")), "n", "mean"
    )
    fraction_groups = [
        [Fraction(Decimal(repr(x))) for x in xs if x is not None] for xs in groups
    ]
    expected = [float(round(sum(xs) / len(xs), places)) for xs in fraction_groups]
    assert [repr(mean) for _, mean in means] == list(map(repr, expected))


def test_exact_difference_avoids_floating_point_error(spark):
    pairs = [
        (20.1, 10.1),
        (0.30000001, 0.10000001),
        (4e9 + 0.1, 4e9),
        (1e300, 1.0),
        (None, 1.0),
    ]
    difference = exact_difference("a", "b")
    assert evaluate_column(spark, "a double, b double", pairs, difference) == [
        10,
        0.2,
        0.1,
        1e300,
        None,
    ]


def test_sub_index_uses_inclusive_breakpoints_and_is_null_in_gaps(spark):
    expected = {
        0: 0,
        6: 25,
        12: 50,
        12.05: None,
        12.1: 51,
        35.4: 100,
        35.5: 101,
        500.4: 500,
    }
    expected |= {-1: None, 500.5: None, None: None}
    actual = evaluate_column(spark, "pm2_5 double", expected, sub_index("pm2_5"))
    assert actual == pytest.approx(list(expected.values()))


@pytest.mark.parametrize(
    "pollutant, micrograms_per_unit, middles",
    [
        ("pm2_5", 1, [6, 23.75, 45.45, 102.95, 200.45, 375.45]),
        ("pm10", 1, [27, 104.5, 204.5, 304.5, 389.5, 514.5]),
        ("no2", 46 / 24.45, [26.5, 77, 230.5, 505, 949.5, 1649.5]),
        ("o3", 48 / 24.45, [27, 62.5, 78, 95.5, 153]),
    ],
)
def test_concentration_midpoints_map_to_aqi_midpoints(
    spark, pollutant, micrograms_per_unit, middles
):
    concentrations = [midpoint * micrograms_per_unit for midpoint in middles]
    actual = evaluate_column(
        spark, f"{pollutant} double", concentrations, sub_index(pollutant)
    )
    assert actual == pytest.approx(
        [25, 75.5, 125.5, 175.5, 250.5, 400.5][: len(middles)]
    )


def test_aqi_is_max_sub_index_in_dataframe_api_and_sql(spark):
    schema = "pm2_5 double, pm10 double, no2 double, o3 double"
    rows = [
        (12, 154, 1, 1),
        (None, None, 46, None),
        (12.05, None, None, 48),
        (0, 0, 0, 0),
    ]
    expected = [100, 24.45 * 50 / 53, 24.45 * 50 / 54, None]
    register_sql_functions(spark)
    assert evaluate_column(spark, schema, rows, air_index()) == pytest.approx(expected)
    sql_expr = expr("air_index(pm2_5, pm10, no2, o3)")
    assert evaluate_column(spark, schema, rows, sql_expr) == pytest.approx(expected)
    assert evaluate_column(spark, schema, rows[-1:], air_index(keep_zero=True)) == [0]


def test_index_level_tolerates_floating_point_error_at_boundaries(spark):
    aqi_values = [0.1, 50.00000000000001, 51, 200, 201, 500, None]
    assert evaluate_column(spark, "x double", aqi_values, index_level(col("x"))) == [
        1,
        1,
        2,
        4,
        5,
        6,
        None,
    ]


def test_local_time_applies_utc_offset_and_requires_four_digit_year(spark):
    cases = {
        (0, -18000): "1969-12-31 19:00:00",
        (1728181800, 0): "2024-10-06 02:30:00",
        (1712791791, 19800): "2024-04-11 04:59:51",
        (-30610224000, 0): "1000-01-01 00:00:00",
        (-30610224000, -1): None,
        (253402300799, 1): None,
        (2**63 - 1, 1): None,
    }
    formatted = clock.format_time(clock.local_time(col("dt"), col("zone")))
    assert evaluate_column(spark, "dt bigint, zone bigint", cases, formatted) == list(
        cases.values()
    )


def test_floor_time_rounds_down_before_epoch(spark):
    floored = clock.floor_time(col("t"), clock.HOUR)
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert evaluate_column(spark, "t timestamp_ntz", [timestamp], floored) == [
        datetime(1969, 12, 31, 23)
    ]


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    inputs = ["2024-9-4 1:2:3", *invalid_inputs, "2024-01-01 00:00:00\n"]
    lenient, strict = (
        clock.parse_time(col("t"), padded=padded) for padded in (False, True)
    )
    assert evaluate_column(spark, "t string", inputs, lenient) == [
        datetime(2024, 9, 4, 1, 2, 3),
        *[None] * 5,
    ]
    assert evaluate_column(spark, "t string", inputs, strict) == [None] * 6


def test_distance_handles_antimeridian_pole_and_antipodes(spark):
    pairs = [(0, 179.5, 0, -179.5), (90, 10, 90, -70), (10, 20, -10, -160)]
    endpoints_df = make_df(
        spark, "a double, b double, c double, d double", pairs
    ).select(geo.position("a", "b").alias("one"), geo.position("c", "d").alias("two"))
    actual = [
        row[0] for row in endpoints_df.select(geo.distance_km("one", "two")).collect()
    ]
    assert actual == pytest.approx([111.1949266, 0, 20015.086796])


def test_spelling_key_normalizes_only_case_unicode_form_and_outer_spaces(spark):
    names = [" ÉL  Sol ", "él  sol", "\tel"]
    assert evaluate_column(spark, "t string", names, spelling_key("t")) == [
        "él  sol",
        "él  sol",
        "\tel",
    ]


def test_slope_summary_matches_brute_force_pairwise_slopes(spark):
    random, rows, expected = Random(0), [], []
    for n, length in enumerate([2, 3, 4, 100, 101, 3, 102, 230, 100, 3650]):
        days = sorted([0, *random.sample(range(19_000, 23_000), length - 1)])
        points = [(day, random.randint(0, 40) * 7 + day % 400) for day in days]
        slopes = np.array(
            [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)]
        )
        median_slope = pytest.approx(np.median(slopes) / 100, rel=1e-12)
        expected.append((n, median_slope, (slopes > 0).sum(), (slopes < 0).sum()))
        rows += [(n, x, y / 100) for x, y in points]
    sorted_points = expr("sort_array(collect_list(struct(x, y))) AS points")
    series_df = (
        make_df(spark, "n int, x int, y double", rows).groupBy("n").agg(sorted_points)
    )
    assert (
        values(series_df.withColumn("slopes", slope_summary("points")), "n", "slopes.*")
        == expected
    )
