"""Test report thresholds and tie-breaking on small inputs with explicit expected results."""

import pytest

from skytally.plans import combined, history_quality, pollution, topic_health
from skytally.schemas import MESSAGE_SCHEMA
from tests.support import at, make_df, make_message, values


def history(spark, table: str, column: str, series, city: str = "A"):
    """Build a history DataFrame for one city from (hours after noon, value) pairs."""
    rows = [
        {
            "row_id": n,
            "country": "X",
            "city": city,
            "created_at": at(hours=hour),
            column: value,
        }
        for n, (hour, value) in enumerate(series)
    ]
    return make_df(spark, table, rows)


def make_temperature_history(spark, series):
    return history(spark, "weather_history", "temperature", series)


def make_pm2_5_history(spark, series, city: str = "A"):
    return history(spark, "air_history", "pm2_5", series, city)


def test_interval_of_exactly_three_hours_is_not_a_gap(spark):
    weather_df = make_temperature_history(spark, [(0, None), (3, 1), (3, 1), (6.25, 1)])
    gaps_df = history_quality.find_gaps(
        weather_df.selectExpr("*", "'weather' AS source")
    )
    assert values(gaps_df, "gap_start", "gap_hours") == [(at(hours=3), 3.25)]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    hourly_df = history_quality.interpolate_hourly_gaps(
        make_temperature_history(spark, [(0, 0), (3, 61), (7, 14), (15, 5)])
    )
    assert values(hourly_df, "hour_start", "temperature", "filled") == [
        *((at(hours=hour), 2 * hour, 0 < hour < 7) for hour in range(8)),
        (at(hours=15), 5, False),
    ]


def test_null_does_not_split_a_run_of_stuck_readings(spark):
    weather_df = make_temperature_history(
        spark, [(0, 1), (1, 1), (2, None), (3, 1), (6, 1), (7, 2), (8, 1)]
    )
    assert values(
        history_quality.find_stuck_readings(weather_df), "first_row_id", "readings"
    ) == [(0, 4)]


def test_deviation_of_exactly_ten_degrees_is_not_an_anomaly(spark):
    series = [
        (24 * day, value) for day, value in enumerate([10.1, 10.1, 10.1, 20.1, 0.09])
    ]
    anomalies_df = history_quality.find_anomalies(
        make_temperature_history(spark, series)
    )
    assert values(anomalies_df, "temperature", "usual", "deviation") == [
        (0.09, 10.1, -10.01)
    ]


def test_mean_equal_to_threshold_ends_an_episode(spark):
    threshold_readings = [(3, 35.1), (3, 35.2), (3, 35.9)]
    series = [(0, 40), (1, 50), (2, 50), *threshold_readings, (4, 40), (5, 40), (7, 40)]
    episodes_df = pollution.find_episodes(make_pm2_5_history(spark, series))
    assert values(episodes_df, "episode_end", "hours", "peak_hour") == [
        (at(hours=3), 3, at(hours=1))
    ]


def test_previous_position_can_be_outside_top_n(spark):
    air_df = make_pm2_5_history(spark, [(0, 5), (24, 9), (72, 9)], "C")
    for city in "AB":
        air_df = air_df.union(make_pm2_5_history(spark, [(0, 5)], city))
    ranked_df = pollution.rank_places(air_df, count=1, min_readings=1)
    actual = [row[1:] for row in values(ranked_df, "day", "city", "previous_position")]
    assert actual == [("A", None), ("C", 3), ("C", None)]


@pytest.mark.parametrize("constant", [0.1, 0.9, 27.3])
def test_constant_series_has_null_correlation_regardless_of_partitioning(
    spark, constant
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    weather_df = make_temperature_history(
        session, [(hour, constant) for hour in range(100)]
    )
    air_df = make_pm2_5_history(session, [(hour, hour % 7) for hour in range(100)])
    assert values(
        combined.correlate_weather_with_pollution(weather_df, air_df),
        "hours",
        "correlation",
    ) == [(100, None)]


def test_exactly_thirty_seconds_is_not_late_but_closes_a_window(spark):
    messages = [
        make_message(n, None, seconds)
        for n, seconds in enumerate([150, 120, 119.5, 200, 121])
    ]
    late_df = topic_health.find_late_messages(
        make_df(spark, MESSAGE_SCHEMA, messages).selectExpr("*", "'air' AS topic")
    )
    assert values(late_df, "delay_s", "window_closed") == [(30.5, True), (79, False)]
