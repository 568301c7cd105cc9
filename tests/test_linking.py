"""Tests for linking history rows to the city list by name, falling back to coordinates."""

from random import Random

from skytally.jobs.linking import LINK_COLUMNS, history_city_linking, link_to_cities
from skytally.jobs.upkeep_sql import HISTORY_CITY_LINKING
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_query,
    values,
    write_tables,
)


def stored(row_id: int, city: str | None, lat: float | None, lon: float) -> dict:
    return {"row_id": row_id, "country": "X", "city": city, "lat": lat, "lon": lon}


def test_linking_prefers_name_over_position_and_breaks_ties_by_lowest_id(
    spark, workspace
):
    cities = [
        (1, "A", "X", 999, 0),
        (2, "A", "X", 0, 11),
        (3, "A", "X", 0, 9),
        (4, "B", "X", 0, 0),
        (5, None, "X", 0, 180),
    ]
    expected_links = {
        ("A", 0, 9): ("name", 3, 0),
        ("A", 0, 10): ("name", 2, 111195),
        ("A", 0, 0): ("name", 1, None),
        ("B", 0, 9): ("name", 4, None),
        ("a", 0, 9.001): ("position", 3, 111),
        (None, 0, -179.991003): ("position", 5, 1000),
        (None, 0, -179.991002): (None, None, None),
        ("C", 0, 0.001): (None, None, None),
        ("C", None, 9): (None, None, None),
    }
    history_df = make_df(
        spark,
        "air_history",
        (stored(n, *site) for n, site in enumerate(expected_links)),
    )
    linked_df = link_to_cities(
        {"air": history_df}, make_df(spark, "cities", cities), workspace
    )["air"]
    assert linked_df.columns == [*history_df.columns, *LINK_COLUMNS]
    assert [row[1:] for row in values(linked_df, "row_id", *LINK_COLUMNS)] == list(
        expected_links.values()
    )


def test_linking_matches_reference_sql_for_dense_same_name_cities(spark, tmp_path):
    random = Random(0)

    def sample_coordinates() -> tuple[float, float]:
        spread = random.choice([0.00002, 0.02, 40])
        return 48 + random.uniform(-spread, spread), 11 + random.uniform(
            -spread, spread
        )

    input_dir = write_tables(
        tmp_path / "data",
        cities=[(n, "A", "X", *sample_coordinates()) for n in range(600)],
        weather_history=[
            stored(n, random.choice("AB"), *sample_coordinates()) for n in range(400)
        ],
    )
    actual = collect_rows(history_city_linking(spark, input_dir))
    assert_same_rows(actual, run_duckdb_query(HISTORY_CITY_LINKING, input_dir))


def test_rows_remain_unlinked_when_city_list_is_empty(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", air_history=[stored(1, "A", 1, 1)])
    assert values(history_city_linking(spark, input_dir), "row_id", *LINK_COLUMNS) == [
        (1, None, None, None)
    ]
