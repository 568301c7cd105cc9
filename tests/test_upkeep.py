"""Tests for the output of the merge, backfill, city and maintenance jobs. Malformed input is synthetic."""

from dataclasses import replace
from pathlib import Path

from skytally.jobs.backfill import backfill_air
from skytally.jobs.cities import parse_city_lines, update_cities
from skytally.jobs.maintenance import history_compaction, validate
from skytally.jobs.upsert import merge_summaries
from skytally.schemas import MESSAGE_SCHEMA
from tests.support import (
    NOON,
    make_air_payload,
    at,
    make_df,
    make_message,
    append_to_topic,
    values,
    write_tables,
)

SECONDS_PER_DAY = 24 * 3600


def stored(row_id, city, **overrides) -> dict:
    return {
        "row_id": row_id,
        "country": "X",
        "city": city,
        "created_at": NOON,
    } | overrides


def summary(message_id, city, temperature) -> dict:
    location = {"country": "X", "city": city, "lat": 0, "lon": 0}
    return make_message(
        message_id, location | {"created_at": str(NOON), "temperature": temperature}
    )


def test_merge_handles_out_of_order_and_duplicate_messages(spark, workspace):
    history_rows = [stored(90, "A", temperature=1), stored(91, None)]
    history_rows.append(stored(92, "C", created_at=at(days=-1)))
    topic = replace(workspace.topic("weather_summaries"), batch_limit=1)
    append_to_topic(
        topic, summary(5, "A", None), summary(6, "B", 6), make_message(7, "{bad")
    )
    append_to_topic(topic, summary(1, "A", 2), summary(2, "B", 2), summary(3, None, 3))
    append_to_topic(topic, summary(5, "A", None), summary(6, "B", 6))
    merged_df = merge_summaries(
        "weather", make_df(spark, "weather_history", history_rows), topic, workspace
    )
    assert values(merged_df, "city", "action", "source_id", "temperature") == [
        ("A", "updated", 5, None),
        ("B", "inserted", 6, 6),
        ("C", "kept", 92, None),
    ]
    assert any("commit=0/day=2024-04-09" in file for file in merged_df.inputFiles())
    null_key_df = workspace.append_table("weather_merge_keyless").read()
    assert values(null_key_df, "source_id") == [(3,), (91,)]
    assert values(
        workspace.append_table("weather_merge_unloadable").read(), "message_id"
    ) == [(7,)]


def test_backfill_overwrites_only_day_partitions_in_input(spark, workspace):
    first_batch = [
        make_message(1, make_air_payload(co=1)),
        make_message(2, make_air_payload(co=2), SECONDS_PER_DAY),
        make_message(3, "[]"),
    ]
    second_batch = [
        make_message(i, make_air_payload("B", co=co), SECONDS_PER_DAY)
        for i, co in enumerate([4, None, -9999])
    ]
    backfill_air(make_df(spark, MESSAGE_SCHEMA, first_batch), workspace)
    backfilled_df = backfill_air(
        make_df(spark, MESSAGE_SCHEMA, second_batch), workspace
    )
    actual = values(backfilled_df, "window_start", "city", "readings", "co")
    assert actual == [(NOON, "A", 1, 1), (at(days=1), "B", 3, 4)]
    quarantine_df = workspace.partition_table("air_backfill_quarantine", "day").read()
    assert values(quarantine_df, "message_id", "reason") == [(3, "not_object")]


def test_backfill_clears_quarantine_partition_for_corrected_day(spark, workspace):
    for payload in ("[]", make_air_payload(co=1)):
        backfilled_df = backfill_air(
            make_df(spark, MESSAGE_SCHEMA, [make_message(1, payload)]), workspace
        )
        quarantine_df = workspace.partition_table(
            "air_backfill_quarantine", "day"
        ).read()
        assert backfilled_df.count() + quarantine_df.count() == 1
    assert quarantine_df.isEmpty()


def test_city_csv_lines_are_parsed_strictly(spark):
    expected_by_line = {
        '"Po ""Old"", Town",,"-90",+180.0': ('Po "Old", Town', None, -90, None),
        " A , B ,0,0": (" A ", " B ", 0, None),
        "A,B,1": "fields",
        "A,B,1,2,": "fields",
        '"A,B,1,2': "fields",
        'A"a,B,1,2': "fields",
        '"",B,x,2': "name",
        "A,B,NaN,2": "coordinates",
        "A,B,1e1,2": "coordinates",
        "A,B,90.01,2": "coordinates",
    }
    lines = [*expected_by_line, "", "name,country_name,latitude,longitude"]
    parsed_df = parse_city_lines(make_df(spark, "city_csv_lines", enumerate(lines)))
    actual = values(
        parsed_df, "csv_line", "name", "country_name", "latitude", "problem"
    )
    assert {line: tuple(fields) for line, *fields in actual} == {
        line: (None, None, None, expected) if isinstance(expected, str) else expected
        for line, expected in expected_by_line.items()
    }


def test_update_cities_is_idempotent(spark, workspace):
    cities_df = make_df(spark, "cities", [(1, "A", None, 999, 0), (2, "A", "X", 5, 5)])
    lines_df = make_df(
        spark, "city_csv_lines", enumerate(["A,,1,1", "A,,2,2", "B,X,3,3", "broken"])
    )
    expected = [(None, "B", 3), (1, "A", 2), (2, "A", 5)]
    for _ in range(2):
        cities_df = update_cities(cities_df, lines_df, workspace)
        assert values(cities_df, "city_id", "name", "latitude") == expected
    rejected_df = workspace.snapshot_table("rejected_city_lines").read()
    assert values(rejected_df, "csv_line") == [("broken",)]


def test_compaction_partitions_by_day_and_overwrites_previous_output(
    spark, workspace, tmp_path
):
    history_rows = [stored(1, "A"), stored(2, "A"), stored(3, None, created_at=None)]
    data_dir = write_tables(tmp_path / "data", weather_history=history_rows)
    for _ in range(2):
        compacted_df = history_compaction(spark, data_dir, workspace.root)
    assert values(compacted_df, "row_id", "day", "copies") == [
        (1, NOON.date(), 2),
        (3, None, 1),
    ]
    assert all(
        Path(file).parent.name.startswith("day=") for file in compacted_df.inputFiles()
    )


def test_validation_routes_each_row_to_clean_or_quarantine_exactly_once(
    spark, workspace
):
    history_rows = [
        stored(1, "A"),
        stored(2, "A", humidity=100),
        stored(3, "A", humidity=255, pressure=0),
    ]
    violations_df = validate(
        "weather", make_df(spark, "weather_history", history_rows), workspace
    )
    assert values(violations_df, "field", "side") == [
        ("humidity", "high"),
        ("pressure", "low"),
    ]
    assert values(workspace.snapshot_table("weather_clean").read(), "row_id") == [
        (1,),
        (2,),
    ]
    assert values(workspace.snapshot_table("weather_quarantine").read(), "row_id") == [
        (3,)
    ]
