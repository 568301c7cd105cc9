import json
from pathlib import Path

import pytest

from skytally.cli import main
from skytally.deployment import Deployment
from skytally.jobs.cities import city_id_assignment, assign_city_ids
from skytally.jobs.ingest import read_published_messages
from skytally.jobs.load import read_loaded_rows
from tests.support import NOON, make_df, append_to_topic, values, write_tables

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "deployment.example.toml"


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data", cities=[(1, "A", "X", 0, 0), (2, "B", "X", 0, 0.1)]
    )


def test_pipeline_stages_load_raw_json_into_tables(
    spark, workspace, data_dir, tmp_path
):
    bodies = {
        "weather": {"dt": 0, "timezone": 0, "main": {"temp": 283.15}},
        "air": {"list": [{"components": {"pm10": 54}}]},
    }
    poll = {
        "poll_id": 1,
        "city_id": 1,
        "fetched_at": "2024-04-10T12:00:00",
        "http_status": 200,
    }
    for feed, body in bodies.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "0.json").write_text(
            json.dumps(poll | {"body": json.dumps(body)})
        )
    config_path = tmp_path / "site.toml"
    config_path.write_text(f"""
        root = "{workspace.root}"
        [inputs]
        cities = "{data_dir}/cities.parquet"
        weather = "{tmp_path}/weather"
        air = "{tmp_path}/air"
        format = "json"
    """)
    for stage in ("ingest", "aggregate", "load"):
        main([stage, str(config_path)], spark)
    actual = values(read_loaded_rows(workspace), "target", "city", "temperature", "aqi")
    assert actual == [("air", "A", None, 50), ("weather", "A", 10, None)]

    (tmp_path / "more.csv").write_text(
        "name,country_name,latitude,longitude\nB,X,5,5\n"
    )
    main(["cities", str(config_path), str(tmp_path / "more.csv")], spark)
    assert values(workspace.snapshot_table("cities").read(), "latitude") == [(0,), (5,)]


def test_csv_city_list_supports_ingest_and_has_stable_ids(spark, workspace, tmp_path):
    config_path = tmp_path / "site.toml"
    csv_path = tmp_path / "cities.csv"
    config_path.write_text(f"""
        root = "{workspace.root}"
        inputs = {{ cities = "{csv_path}", weather = "{tmp_path}/weather", air = "{tmp_path}/air" }}
    """)
    deployment = Deployment.read(spark, str(config_path))
    csv_path.write_text("name,country_name,latitude,longitude\nA,X,1,1\nA,,2,2\n")
    initial_cities = values(deployment.cities(), "name", "country_name", "city_id")
    body = json.dumps({"dt": 0, "timezone": 0})
    polls = (
        (n, city_id, 1, NOON, 200, body)
        for n, (*_, city_id) in enumerate(initial_cities)
    )
    append_to_topic(deployment.responses()["weather"], *polls)
    main(["ingest", str(config_path)], spark)
    assert values(read_published_messages(workspace), "msg_key", "country") == [
        ("A", None),
        ("A", "X"),
    ]

    csv_path.write_text("B,X,3,3\nA,,2,2\nA,X,9,9\n")
    updated_cities = values(deployment.cities(), "name", "country_name", "city_id")
    assert (
        updated_cities[:2] == initial_cities
        and len({city_id for *_, city_id in updated_cities}) == 3
    )


def test_assigns_ids_to_new_cities_and_preserves_existing_ids(spark, tmp_path):
    lines = [(1, "A,X,5,5"), (2, "B,X,6,6")]
    input_dir = write_tables(
        tmp_path / "data", cities=[(7, "A", "X", 0, 0)], city_csv_lines=lines
    )
    existing_city, new_city = values(
        city_id_assignment(spark, input_dir), "name", "action", "city_id"
    )
    assert existing_city == ("A", "updated", 7) and new_city[:2] == ("B", "inserted")
    colliding_df = make_df(
        spark, "cities", [(new_city[2], "C", "X", 0, 0), (None, "B", "X", 0, 0)]
    )
    assert values(assign_city_ids(colliding_df), "name", "city_id") == [
        ("B", new_city[2] ^ 1),
        ("C", new_city[2]),
    ]


def test_lists_queries_and_runs_them_by_name(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "nearest_cities" in capsys.readouterr().out
    main(["run", "nearest_cities", data_dir, "--output", str(tmp_path / "out")], spark)
    actual = values(spark.read.parquet(str(tmp_path / "out")), "city_id", "distance_m")
    assert actual == [(1, 11119), (2, 11119)]


def test_example_deployment_reads_credentials_from_environment(spark, monkeypatch):
    # The credentials and API key are dummy test values.
    monkeypatch.setenv("READINGS_USER", "loader")
    monkeypatch.setenv("READINGS_PASSWORD", "made-up")
    monkeypatch.setenv("FEED_API_KEY", "made-up")
    deployment = Deployment.read(spark, str(EXAMPLE_CONFIG_PATH))
    assert deployment.workspace.database.options == {
        "user": "loader",
        "password": "made-up",
    }
    assert "made-up" not in repr(deployment)
    assert (
        deployment.workspace.topic("air_messages").read_options()["subscribe"]
        == "air.raw"
    )
