"""End-to-end query tests for ties, nulls and boundary values. Malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from skytally.catalog import discover_queries
from tests.support import NOON, make_air_payload, at, make_message, values, write_tables

DAY = NOON.date()
EPOCH_NOON = int(NOON.replace(tzinfo=UTC).timestamp())


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns sorted rows."""

    def run_query(query_name: str, *args: str, **tables: list) -> list[tuple]:
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path / "data", **tables), *args
        )
        return values(result_df, *result_df.columns)

    return run_query


def stored(*rows: dict) -> list[dict]:
    """Build history rows with IDs starting at 1, defaulting to one location and a noon timestamp."""
    defaults = {"country": "X", "city": "A", "created_at": NOON}
    return [{"row_id": row_id} | defaults | row for row_id, row in enumerate(rows, 1)]


def test_poll_outcomes(result):
    weather = [(1, 1, 7, NOON, 200, "junk")] * 2
    weather += [(2, 1, 7, NOON, 200, ""), (3, 9, 7, NOON, None, "")]
    air = [
        (1, 9, 8, at(seconds=5), 200, ""),
        (3, 1, 7, NOON, 429, ""),
        (4, 1, 8, NOON, 200, ""),
    ]
    actual = result(
        "poll_outcomes", cities=[(1, "A")], weather_responses=weather, air_responses=air
    )
    assert actual == [
        (7, 3, 1, 1, 0, 1, 1, 1, NOON, at(seconds=5)),
        (8, 1, 0, 0, 1, 0, 0, 0, NOON, NOON),
    ]


def test_observation_staleness(result):
    def make_response(
        poll_id: int, age: object, timezone: int = 0, status: int = 200
    ) -> tuple:
        payload = {
            "dt": EPOCH_NOON - age if isinstance(age, int) else age,
            "timezone": timezone,
        }
        return poll_id, 5, 1, at(seconds=0.9), status, json.dumps(payload)

    valid_responses = [
        make_response(1, -60, 3600),
        make_response(2, -60, 7200),
        *[make_response(3, 1)] * 2,
        make_response(4, 900),
    ]
    responses = [
        *valid_responses,
        make_response(5, "12"),
        make_response(6, 5000, status=500),
    ]
    assert result("observation_staleness", weather_responses=responses) == [
        (5, None, 4, 3, -29.5, 900, at(minutes=1), at(minutes=121))
    ]


def test_silent_cities(result):
    cities = [(1, "A", "X"), (2, "B", "X"), (3, "B", "Y"), (4, None, "X")]
    weather = [
        make_message(1, None, 600),
        make_message(2, None, 0, "B"),
        make_message(3, None, 600, None),
    ]
    air = [make_message(1, None, 1), make_message(2, None, 1, "B")]
    assert result(
        "silent_cities", cities=cities, weather_messages=weather, air_messages=air
    ) == [
        (2, "B", "X", NOON, at(seconds=1), "weather"),
        (3, "B", "Y", NOON, at(seconds=1), "weather"),
        (4, None, "X", None, None, "both"),
    ]


def test_topic_pair_reconciliation(result):
    def make_messages(*created_at_values: object) -> list[dict]:
        payloads = (
            {"country": "X", "city": "é", "created_at": created_at}
            for created_at in created_at_values
        )
        return [
            make_message(i, payload, seconds=i) for i, payload in enumerate(payloads)
        ]

    weather = make_messages("even", "", "two", "two", 5)
    air = make_messages("even", "two", "air")
    assert result(
        "topic_pair_reconciliation", weather_messages=weather, air_messages=air
    ) == [
        ("X", "é", "", 1, 0, "no_air", at(seconds=1)),
        ("X", "é", "air", 0, 1, "no_weather", at(seconds=2)),
        ("X", "é", "two", 2, 1, "uneven", at(seconds=1)),
    ]


def test_lateness_losses(result):
    messages = [
        make_message(i, None, seconds) for i, seconds in enumerate([0, 150, 119, -1])
    ]
    assert result("lateness_losses", air_messages=messages)[:5] == [
        ("air", 0, 2, 4, 0.5),
        ("air", 30, 2, 4, 0.5),
        ("air", 60, 1, 4, 0.25),
        ("air", 120, 1, 4, 0.25),
        ("air", 300, 0, 4, 0),
    ]


def test_latest_city_conditions(result):
    weather = stored(
        {"temperature": 5, "lat": 1}, {"humidity": 50}, {"created_at": None, "lat": 2}
    )
    air = stored(
        {"pm2_5": 12, "lat": 3}, {"city": "B", "pm10": 0, "lat": 4}, {"city": None}
    )
    assert result(
        "latest_city_conditions", weather_history=weather, air_history=air
    ) == [
        ("X", "A", None, None, NOON, None, None, 50, NOON, 12, None, 50),
        ("X", "B", 4, None, None, None, None, None, NOON, None, 0, None),
    ]


def test_country_air_rollup(result):
    invalid_rows = [{"pm2_5": -1}, {"pm2_5": None}, {"city": None, "pm2_5": 99}]
    air = stored(*[{"pm2_5": 0}] * 3, {"country": "Y", "pm2_5": 8}, *invalid_rows)
    assert result("country_air_rollup", air_history=air) == [
        ("all", None, None, 4, 2, 2, 4, 8),
        ("country", "X", None, 3, 1, 0, 0, 0),
        ("country", "Y", None, 1, 1, 8, 8, 8),
        ("country_day", "X", DAY, 3, 1, 0, 0, 0),
        ("country_day", "Y", DAY, 1, 1, 8, 8, 8),
        ("day", None, DAY, 4, 2, 2, 4, 8),
    ]


def test_weather_extremes(result):
    earlier_row = {"city": "B", "temperature": 60, "created_at": at(hours=-1)}
    out_of_range_row = {"temperature": 60.01, "wind_speed": 120.01}
    weather = stored(
        {"temperature": 60}, earlier_row, out_of_range_row, *[{"temperature": -90}] * 2
    )
    assert result("weather_extremes", weather_history=weather) == [
        ("X", DAY, "coldest", -90, "A", NOON, 4),
        ("X", DAY, "hottest", 60, "B", at(hours=-1), 2),
    ]


def test_dominant_pollutant(result):
    tied_row = {"pm2_5": 12, "pm10": 54}
    breakpoint_gap_row = {"pm2_5": 12.05, "pm10": 27}
    air = stored(tied_row, tied_row, {"pm2_5": 35.4}, breakpoint_gap_row, {"pm2_5": 0})
    assert result("dominant_pollutant", air_history=air) == [
        ("X", "A", "pm10", 1, 0.25, 25),
        ("X", "A", "pm2_5", 3, 0.75, 100),
    ]


def test_map_grid_cells(result):
    readings = [
        (-0.3, 15, 1),
        (-0.3, 15, 2),
        (-1, 15.9, 6),
        (0, 0, 9),
        (90.1, 0, 9),
        (-1, 15, -1),
    ]
    air = stored(
        *(
            {"city": None, "lat": lat, "lon": lon, "pm2_5": pm2_5}
            for lat, lon, pm2_5 in readings
        )
    )
    expected = [
        (cell_size, -cell_size, 15, DAY, 3, 2, 3, 6) for cell_size in (1, 5, 15)
    ]
    assert result("map_grid_cells", air_history=air) == expected


def test_stream_index_alerts(result):
    payloads = (
        {"country": "X", "city": "A", "pm2_5": pm2_5}
        for pm2_5 in (12, 12.1, 12.05, "99", 35.4, 6)
    )
    summaries = [
        make_message(i, payload, seconds=-i) for i, payload in enumerate(payloads)
    ]
    assert result("stream_index_alerts", air_summaries=summaries) == [
        (1, at(seconds=-1), "X", "A", 1, 2, 51),
        (5, at(seconds=-5), "X", "A", 2, 1, 25),
    ]


def test_stream_country_leaders(result):
    readings = [
        ("a", 1.02),
        ("B", 1.01),
        ("B", 1.02),
        ("É", 1.02),
        ("Z", 2),
        ("Z", -1),
        ("Y", "9"),
    ]
    messages = [
        make_message(i, make_air_payload(city, pm2_5=pm2_5), 599)
        for i, (city, pm2_5) in enumerate(readings)
    ]
    messages.append(make_message(9, make_air_payload("É", pm2_5=0), 600))
    assert result("stream_country_leaders", air_messages=messages) == [
        ("X", NOON, 1, "Z", 2, 1),
        ("X", NOON, 2, "B", 1.02, 2),
        ("X", NOON, 3, "a", 1.02, 1),
        ("X", at(minutes=10), 1, "É", 0, 1),
    ]


def test_stream_baseline_exceedance(result):
    history = [
        {"city": "A", "pm2_5": pm2_5, "created_at": None} for pm2_5 in range(1, 25)
    ]
    history += [{"city": "B", "pm2_5": pm2_5} for pm2_5 in range(-1, 23)]
    readings = [("A", 23), ("A", 23.01), ("A", 23.01), ("A", "99"), ("B", 99)]
    messages = [
        make_message(i, make_air_payload(city, pm2_5=pm2_5))
        for i, (city, pm2_5) in enumerate(readings)
    ]
    tables = {"air_history": stored(*history), "air_messages": messages}
    actual = result("stream_baseline_exceedance", **tables)
    assert actual == [
        (message_id, NOON, "X", "A", 23.01, 23, 24) for message_id in (1, 2)
    ]


def test_history_retention_is_idempotent(result, workspace):
    cutoff = datetime(2024, 4, 5)
    expired_row = {"city": None, "created_at": datetime(2024, 4, 4, 23, 59)}
    retained_rows = [{"created_at": cutoff, "co": -1}, {"created_at": None}]
    air = stored(
        expired_row | {"co": 1},
        expired_row | {"co": 2, "no": -1},
        expired_row | {"co": -9},
        *retained_rows
    )
    for _ in range(2):
        actual = result("history_retention", workspace.root, air_history=air)
        assert [row[:8] for row in actual] == [
            (1, "day", "X", None, datetime(2024, 4, 4), 3, 1.5, None),
            (4, "row", "X", "A", cutoff, 1, -1, None),
            (5, "row", "X", "A", None, 1, None, None),
        ]
