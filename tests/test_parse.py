"""Test parsing of missing, null and wrongly typed fields. Corrupt payloads are synthetic."""

from datetime import datetime

from skytally.operators.parse import (
    extract_dead_letters,
    parse_air,
    parse_weather,
    with_dead_letter,
)
from skytally.operators.table_rows import air_rows, weather_rows
from skytally.plans.topic_health import profile_payloads
from skytally.schemas import AIR_READING, WEATHER_READING
from tests.support import make_air_payload, make_messages_df, collect_rows, values


def assert_parses(spark, parse, cases: list[tuple[object, dict]]) -> None:
    rows = collect_rows(
        parse(make_messages_df(spark, [payload for payload, _ in cases]))
    )
    assert len(rows) == len(cases)
    for row in rows:
        payload, expected = cases[row["message_id"]]
        assert {name: row[name] for name in expected} == expected, payload


def test_weather_defaults_apply_only_to_missing_keys(spark):
    defaults = dict(zip(WEATHER_READING, ["Unknown"] * 4 + [0] * 9 + [None]))
    cases = [
        ({}, defaults),
        ({"name": "N"}, {"city": "N"}),
        ({"name": "N", "city": None}, {"city": None}),
        ({"name": 5, "city": ""}, {"city": ""}),
        ({"coord": {"lat": None}}, {"lat": None, "lon": 0}),
        (
            {"main": {"temp": 300, "humidity": "85"}},
            {"temperature": 26.85, "humidity": 85},
        ),
        (
            {"wind": {"speed": 2.675}, "visibility": -85.9},
            {"wind_speed": 2.67, "visibility": -85},
        ),
        (
            {"created_at": "2025-9-4 1:2:3"},
            {"created_at": datetime(2025, 9, 4, 1, 2, 3)},
        ),
        ({"created_at": 5}, {"created_at": None}),
        ('{"visibility": 1e3, "city": "\\u00e9"}\n', {"visibility": 1000, "city": "é"}),
    ]
    assert_parses(
        spark,
        parse_weather,
        [(payload, row | {"problem": None}) for payload, row in cases],
    )


def test_invalid_weather_payload_yields_placeholder_with_reason(spark):
    placeholder = dict(zip(WEATHER_READING, ["Unknown"] * 4 + [0] * 9 + [None]))
    valid_payload = {"city": "A", "visibility": 9, "created_at": "2024-01-01 00:00:00"}
    invalid_fields = [
        *({"main": value} for value in (None, [], 3, {"temp": None}, {"temp": "300"})),
        *({"visibility": value} for value in (None, "85.5", True, 2**31, [1])),
        {"coord": {"lat": "1"}},
        {"country": 5},
    ]
    payloads_by_problem = {
        "empty": [None, ""],
        "malformed": [
            " ",
            "{bad",
            "{} {}",
            "{},1",
            "{}]",
            '{"a":NaN}',
            '{"a":1,"a":1}',
            "{'a':1}",
        ],
        "not_object": ["[]", "null", "1", '"text"', "[{}]"],
        "bad_field": [
            *(valid_payload | field for field in invalid_fields),
            '{"wind": {"speed": -1e999}}',
        ],
    }
    cases = [
        (payload, placeholder | {"problem": problem})
        for problem, payloads in payloads_by_problem.items()
        for payload in payloads
    ]
    assert_parses(spark, parse_weather, cases)


def test_parse_air_reads_first_list_element_and_preserves_missing_values(spark):
    cases = [
        ({}, {"co": None, "lat": 0, "city": "Unknown"}),
        (
            make_air_payload(co=-9999, no=None, o3=1.005),
            {"co": -9999, "no": None, "o3": 1.005},
        ),
        (
            {"list": [{"main": {"aqi": 2}}, "ignored"], "city": None},
            {"aqi": 2, "city": None},
        ),
    ]
    assert_parses(
        spark, parse_air, [(payload, row | {"problem": None}) for payload, row in cases]
    )


def test_invalid_air_payload_yields_placeholder(spark):
    placeholder = dict(zip(AIR_READING, [0] * 11 + [None] * 3), problem="bad_field")
    invalid_lists = (None, [], {}, [None], [[]], [{"components": None}], [{"main": 1}])
    payloads = [
        *({"list": value} for value in invalid_lists),
        make_air_payload(co="1"),
        {"coord": None},
    ]
    assert_parses(spark, parse_air, [(payload, placeholder) for payload in payloads])


def test_dead_letter_preview_truncates_by_code_point(spark):
    dead_letters_df = extract_dead_letters(
        with_dead_letter(parse_air(make_messages_df(spark, ["😀" * 150, {}])))
    )
    assert values(dead_letters_df, "message_id", "reason", "preview") == [
        (0, "malformed", "😀" * 100)
    ]


def test_weather_summaries_must_match_table_schema(spark):
    required_fields = {"lat": None, "lon": 1, "created_at": None}
    unpadded_timestamp = {"created_at": "2024-1-1 0:0:0"}
    invalid_fields = (
        {"humidity": 7.0},
        {"humidity": 2**31},
        {"city": 1},
        unpadded_timestamp,
    )
    cases = [
        (
            required_fields | {"state": 5, "neighbourhood": "Ward", "other": []},
            {"is_loadable": True, "state": None, "neighborhood": "Ward", "city": None},
        ),
        ({"lat": 1, "lon": 1}, {"is_loadable": False}),
        *(
            (required_fields | field, {"is_loadable": False})
            for field in invalid_fields
        ),
    ]
    assert_parses(spark, weather_rows, cases)


def test_air_summaries_replace_source_grade_with_computed_aqi(spark):
    cases = [
        (
            {"pm2_5": 12, "aqi": "x"},
            {"is_loadable": True, "aqi": 50, "city": "Unknown"},
        ),
        ({"pm2_5": 0, "city": None}, {"is_loadable": True, "aqi": None, "city": None}),
        ({"co": "1"}, {"is_loadable": False}),
    ]
    assert_parses(spark, air_rows, cases)


def test_profile_handles_deep_nesting_and_ignores_json_inside_strings(spark):
    nested_payload = '{"d":' * 60 + "[[1e5]]" + "}" * 60
    json_like_string = '\\": {"x": 1}' + "é" * 20_000
    mixed_payload = {
        "1h": -0.5,
        'q"': json_like_string,
        "list": [1, "a", None, 2],
        "e": True,
    }
    messages_df = make_messages_df(
        spark, [nested_payload, mixed_payload, mixed_payload, "[1]"]
    ).selectExpr("*", "'air' topic")
    profile = set(
        values(profile_payloads(messages_df), "path", "json_type", "messages", "share")
    )
    assert (".".join("d" * 60) + "[][]", "number", 1, 1 / 3) in profile
    assert {entry[:2] for entry in profile if entry[2] == 2} == {
        ("1h", "number"),
        ('q"', "string"),
        ("e", "boolean"),
        ("list", "array"),
        *(("list[]", json_type) for json_type in ("number", "string", "null")),
    }
