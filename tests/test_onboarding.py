"""Tests that new cities are assigned unused, stable IDs. Malformed CSV lines are synthetic."""

import json

from skytally.jobs.cities import city_onboarding_job, onboard_cities
from skytally.jobs.ingest import ingest_batch, read_published_messages
from skytally.jobs.upkeep_sql import CITY_LIST_MERGE
from skytally.sources.tables import open_stored_topics
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_query,
    values,
    write_tables,
)

CSV_LINES = [(1, "A,X,1,1"), (2, "A,,2,2"), (3, "broken")]


def make_response(poll_id: int, city_id: int) -> tuple:
    return poll_id, city_id, 1, NOON, 200, json.dumps({"dt": 0, "timezone": 0})


def collect_city_ids(cities_df) -> dict[tuple, int]:
    return {
        row[:2]: row[2] for row in values(cities_df, "name", "country_name", "city_id")
    }


def test_onboarding_returns_merged_city_list_with_unique_ids(spark, messy_dir):
    onboarded_df = city_onboarding_job(spark, messy_dir)
    merged_df = onboarded_df.drop("city_id").withColumnRenamed("listed_id", "city_id")
    assert_same_rows(
        collect_rows(merged_df), run_duckdb_query(CITY_LIST_MERGE, messy_dir)
    )
    id_pairs = values(onboarded_df, "city_id", "listed_id")
    assert len(dict(id_pairs).keys() - {None}) == len(id_pairs)
    assert all(listed_id in (None, city_id) for city_id, listed_id in id_pairs)


def test_extended_csv_preserves_ids_and_new_cities_can_be_published(
    spark, workspace, tmp_path
):
    initial_ids = collect_city_ids(
        onboard_cities(make_df(spark, "city_csv_lines", CSV_LINES), workspace)
    )
    extended_lines_df = make_df(
        spark, "city_csv_lines", [(0, "B,X,3,3"), *CSV_LINES, (4, "A,X,9,9")]
    )
    cities_df = onboard_cities(extended_lines_df, workspace)
    assert (
        cities_df.count() == 3
        and initial_ids.items() < collect_city_ids(cities_df).items()
    )
    rejected_df = workspace.snapshot_table("rejected_city_lines").read()
    assert values(rejected_df, "csv_line") == [("broken",)]

    input_dir = write_tables(
        tmp_path / "data", weather_responses=[make_response(1, initial_ids["A", "X"])]
    )
    ingest_batch(
        cities_df, open_stored_topics(spark, input_dir, "responses"), workspace
    )
    assert values(read_published_messages(workspace), "msg_key", "country") == [
        ("A", "X")
    ]


def test_polled_ids_are_preserved_and_not_assigned_to_new_cities(
    spark, workspace, tmp_path
):
    input_dir = write_tables(tmp_path / "before", city_csv_lines=CSV_LINES)
    initial_ids = collect_city_ids(
        city_onboarding_job(spark, input_dir, workspace.root)
    )
    polled_ids = [initial_ids["A", "X"], initial_ids["A", "X"] ^ 1]
    input_dir = write_tables(
        tmp_path / "after",
        city_csv_lines=CSV_LINES[::-1],
        weather_responses=[make_response(1, polled_ids[0])],
        air_responses=[make_response(2, polled_ids[1])],
    )
    assert (
        collect_city_ids(city_onboarding_job(spark, input_dir, workspace.root))
        == initial_ids
    )
    rebuilt_ids = collect_city_ids(city_onboarding_job(spark, input_dir))
    assert (
        rebuilt_ids["A", "X"] not in (None, *polled_ids)
        and rebuilt_ids["A", None] == initial_ids["A", None]
    )
