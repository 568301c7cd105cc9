"""Test ingest, windowing and load across batches, restarts and failures. Invalid payloads are synthetic."""

import gc
import json
import time
import tomllib
import weakref
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import coalesce

from skytally.jobs.aggregate import (
    aggregate,
    aggregate_job,
    air_window_stream,
    read_published_summaries,
    weather_window_stream,
)
from skytally.jobs.chain import end_to_end_job
from skytally.jobs.drills import FailOnceTable
from skytally.jobs.ingest import (
    FAILURES_TABLE,
    PENDING_TABLE,
    ingest,
    ingest_batch,
    read_published_messages,
)
from skytally.jobs.load import load, read_load_runs
from skytally.operators.joins import union_all
from skytally.operators.windows import Windows, parse_summaries, summarize_air
from skytally.schemas import FEEDS, RESPONSE_SCHEMA, WEATHER_READING
from skytally.sinks.database import DatabaseConfig
from skytally.sources.tables import open_stored_topics
from skytally.sources.topics import FolderTopic
from skytally.streaming.runtime import RunPolicy, Stream, run_streams
from skytally.streaming.side_outputs import (
    dead_letter_branch,
    count_late_drops,
    parse_feed_once,
)
from tests.support import (
    NOON,
    make_air_payload,
    assert_same_rows,
    at,
    make_df,
    make_message,
    collect_rows,
    append_to_topic,
    values,
    make_weather_payload,
    write_tables,
)

EXAMPLE_CONFIG = tomllib.loads(
    (Path(__file__).parents[1] / "deployment.example.toml").read_text()
)
CITIES = [(1, 'Oé "Old"', None, 0, 0)]
TIME_FIELDS = {"dt": 0, "timezone": 3600}
ENRICHMENT_FIELDS = {
    "city": 'Oé "Old"',
    "country": None,
    "created_at": "1970-01-01 01:00:00",
}
SUMMARY = {
    "city": "Oé",
    "lat": 1.5,
    "lon": None,
    "created_at": "2024-04-10 12:00:00",
    "pm2_5": 12,
}


def make_response(poll_id, body, status=200, city_id=1, seconds=0) -> tuple:
    text = body if isinstance(body, str) else json.dumps(body)
    return (poll_id, city_id, 1, at(seconds=seconds), status, text)


@pytest.fixture
def cities(spark):
    return make_df(spark, "cities", CITIES)


@pytest.fixture
def landing(spark, tmp_path):
    return {
        feed: FolderTopic(spark, str(tmp_path / feed), RESPONSE_SCHEMA, 1)
        for feed in FEEDS
    }


def test_ingest_preserves_payloads_and_records_failures(workspace, cities, landing):
    nested_payload = TIME_FIELDS | {
        "rain": {"1h": 0.25, "city": "}"},
        "list": [None, True, "é"],
    }
    append_to_topic(
        landing["weather"],
        make_response(1, nested_payload),
        make_response(2, TIME_FIELDS | {"city": "Theirs", "created_at": None}),
        make_response(3, TIME_FIELDS, status=429),
        make_response(4, {"dt": "0", "timezone": 0}),
        make_response(5, TIME_FIELDS, city_id=9),
    )
    append_to_topic(
        landing["air"],
        make_response(1, " { } "),
        make_response(2, "<html>"),
        make_response(3, {}),
    )
    ingest_batch(cities, landing, workspace)
    published = values(
        read_published_messages(workspace), "topic", "poll_id", "msg_value"
    )
    assert [
        (topic, poll_id, json.loads(text)) for topic, poll_id, text in published
    ] == [
        ("air", 1, ENRICHMENT_FIELDS),
        ("weather", 1, nested_payload | ENRICHMENT_FIELDS),
        ("weather", 2, TIME_FIELDS | ENRICHMENT_FIELDS),
    ]
    assert published[-1][-1].count('"city"') == 1
    failures = values(
        workspace.append_table(FAILURES_TABLE).read(), "poll_id", "problem"
    )
    assert failures == [(2, "body"), (3, "status"), (4, "no_time"), (5, "unlisted")]


def test_ingest_pairs_responses_in_any_order_across_restarts(
    workspace, cities, landing
):
    append_to_topic(landing["weather"], make_response(1, TIME_FIELDS, seconds=1))
    append_to_topic(landing["air"], make_response(2, {}))
    append_to_topic(
        landing["weather"],
        make_response(2, TIME_FIELDS, seconds=2),
        make_response(1, TIME_FIELDS, seconds=1),
    )
    append_to_topic(landing["air"], make_response(1, {}))
    append_to_topic(landing["air"], make_response(1, {}), make_response(2, {}))
    ingest(cities, landing, workspace, pace=RunPolicy(max_batches=1))
    assert values(read_published_messages(workspace), "topic", "poll_id") == [
        ("weather", 1)
    ]
    ingest(cities, landing, workspace)
    assert values(
        read_published_messages(workspace), "topic", "poll_id", "msg_time"
    ) == [
        (topic, poll_id, at(seconds=poll_id))
        for topic in ("air", "weather")
        for poll_id in (1, 2)
    ]


def test_ingest_retains_response_body_only_while_pending(
    spark, workspace, cities, landing
):
    append_to_topic(
        landing["weather"], make_response(1, TIME_FIELDS), make_response(2, TIME_FIELDS)
    )
    append_to_topic(
        landing["air"],
        make_response(1, {}),
        make_response(3, {"co": 1}),
        make_response(4, "oops", status=500),
    )
    ingest(cities, landing, workspace)
    pending_df = workspace.snapshot_table(PENDING_TABLE).read()
    actual = values(
        pending_df,
        "poll_id",
        "weather.local_time",
        coalesce("weather.body", "air.body"),
    )
    assert actual == [
        (2, datetime(1970, 1, 1, 1), None),
        (3, None, '{"co": 1}'),
        (4, None, None),
    ]
    state_df = spark.read.load(workspace.checkpoint("ingest"), "statestore")
    assert values(state_df, "value.*") == [(1,)] * 5


def test_ingest_with_pairing_timeout_accounts_for_every_response(
    workspace, cities, landing
):
    def append_and_ingest(weather_responses: list, air_responses: list) -> None:
        append_to_topic(landing["weather"], *weather_responses)
        append_to_topic(landing["air"], *air_responses)
        ingest(
            cities, landing, workspace, patience=EXAMPLE_CONFIG["inputs"]["patience"]
        )

    append_and_ingest(
        [make_response(1, TIME_FIELDS), make_response(2, TIME_FIELDS)],
        [make_response(1, {}, seconds=30), make_response(4, {})],
    )
    append_and_ingest(
        [make_response(1, TIME_FIELDS), make_response(3, TIME_FIELDS, seconds=600)],
        [make_response(2, {}, seconds=90)],
    )
    append_and_ingest([make_response(4, TIME_FIELDS, seconds=1)], [])
    published = values(read_published_messages(workspace), "topic", "poll_id")
    assert published == [
        ("air", 1),
        ("air", 2),
        ("weather", 1),
        ("weather", 2),
        ("weather", 3),
    ]
    failures = values(
        workspace.append_table(FAILURES_TABLE).read(), "topic", "poll_id", "problem"
    )
    assert failures == [("air", 4, "unpaired"), ("weather", 4, "late")]
    assert values(workspace.snapshot_table(PENDING_TABLE).read(), "poll_id") == [(3,)]


def test_windows_are_published_once_after_backlog_is_processed(workspace):
    topic = replace(workspace.topic("weather_messages"), batch_limit=1)
    append_to_topic(
        topic,
        make_message(1, make_weather_payload(283.16, state="First")),
        make_message(2, "{bad"),
    )
    append_to_topic(topic, make_message(3, make_weather_payload(), seconds=3600))
    append_to_topic(
        topic,
        make_message(
            4, make_weather_payload(283.17, created_at="2024-1-2 3:4:5"), seconds=119.9
        ),
    )

    aggregate({"weather": topic}, workspace, pace=RunPolicy(max_batches=1))
    assert workspace.topic("weather_summaries").read().isEmpty()
    for _ in range(2):
        aggregate({"weather": topic}, workspace)
    summaries_df = read_published_summaries(workspace, ("weather",))
    assert values(
        summaries_df, "city", "window_start", "readings", "temperature", "state"
    ) == [
        ("A", NOON, 2, 10.02, "First"),
        ("A", at(hours=1), 1, 10, "Unknown"),
        ("Unknown", NOON, 1, 0, "Unknown"),
    ]
    payloads = [
        json.loads(row[-1])
        for row in values(summaries_df, "city", "window_start", "msg_value")
    ]
    assert all(set(WEATHER_READING) <= set(payload) for payload in payloads)
    assert [payload["created_at"] for payload in payloads] == [
        "2024-01-02 03:04:05",
        None,
        None,
    ]
    dead_letters_df = workspace.append_table("weather_dead_letters").read()
    assert values(dead_letters_df, "message_id", "preview") == [(2, "{bad")]


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_single_city_backlog_is_published_oldest_window_first(workspace, batch_limit):
    topic = replace(workspace.topic("air_messages"), batch_limit=batch_limit)
    append_to_topic(
        topic,
        *(make_message(n, make_air_payload(co=n), seconds=120 * n) for n in range(30)),
    )
    aggregate({"air": topic}, workspace)
    published = values(
        workspace.topic("air_summaries").read(), "message_id", "msg_value"
    )
    assert [json.loads(text)["co"] for _, text in published] == list(range(30))


def test_publishing_staged_summaries_uses_one_shuffle_and_one_sort(
    workspace, monkeypatch
):
    topic = replace(workspace.topic("air_messages"), batch_limit=1)
    append_to_topic(topic, make_message(1, make_air_payload(co=1)))
    plans, original_publish = [], FolderTopic.publish

    def capture_plan_and_publish(target_topic, messages, batch_id):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        original_publish(target_topic, messages, batch_id)

    monkeypatch.setattr(FolderTopic, "publish", capture_plan_and_publish)
    aggregate({"air": topic}, workspace)
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (0, 0),
        (1, 1),
    ]


def test_staged_summaries_for_null_city_and_duplicate_messages_are_published_once(
    workspace,
):
    topic = replace(workspace.topic("air_messages"), batch_limit=1)
    duplicate = make_message(1, make_air_payload(co=1), seconds=120)
    append_to_topic(
        topic, duplicate, make_message(2, None, seconds=120), make_message(3, "")
    )
    append_to_topic(topic)
    append_to_topic(
        topic,
        duplicate,
        make_message(4, make_air_payload(co=2)),
        make_message(5, make_air_payload(city=None)),
    )
    aggregate({"air": topic}, workspace)
    published_df = parse_summaries(
        workspace.topic("air_summaries").read().orderBy("message_id"), []
    )
    by_city = {}
    for row in collect_rows(published_df):
        by_city.setdefault(row["city_key"], []).append(
            (row["window_start"], row["readings"])
        )
    assert by_city == {
        "A": [(NOON, 1), (at(minutes=2), 2)],
        None: [(NOON, 2), (at(minutes=2), 1)],
    }


def test_later_run_updates_window_and_prints_debug_output(workspace, capsys):
    topic = workspace.topic("air_messages")
    for message_id, payload in enumerate(
        [make_air_payload(co=3), make_air_payload(co=None)]
    ):
        append_to_topic(topic, make_message(message_id, payload))
        aggregate({"air": topic}, workspace, debug=True)
    assert values(read_published_summaries(workspace, ("air",)), "readings", "co") == [
        (2, 1.5)
    ]
    stdout = capsys.readouterr().out
    assert "air readings" in stdout and "air summaries" in stdout


def test_watermarked_aggregation_publishes_only_closed_windows(workspace):
    topic = workspace.topic("air_messages")
    windows = Windows(lateness="1 minute")
    append_to_topic(
        topic,
        make_message(1, make_air_payload(co=1)),
        make_message(2, make_air_payload(co=2), seconds=180),
    )
    aggregate({"air": topic}, workspace, windows=windows)
    assert values(
        read_published_summaries(workspace, ("air",)), "window_start", "co"
    ) == [(NOON, 1)]
    with pytest.raises(ValueError, match="lateness"):
        aggregate({"air": topic}, workspace, pace=RunPolicy(every="1 second"))


def test_watermarked_aggregation_records_dead_letters_and_counts_late_drops(workspace):
    topic = replace(workspace.topic("air_messages"), batch_limit=1)
    append_to_topic(
        topic,
        make_message(1, make_air_payload(co=1)),
        make_message(2, make_air_payload(co=2), seconds=3600),
    )
    append_to_topic(topic, make_message(3, make_air_payload(co=3), seconds=3601))
    append_to_topic(
        topic,
        make_message(4, make_air_payload(co=4), seconds=1),
        make_message(5, "{bad", seconds=-200),
    )
    aggregate({"air": topic}, workspace, windows=Windows(**EXAMPLE_CONFIG["windows"]))
    assert values(
        read_published_summaries(workspace, ("air",)), "window_start", "co"
    ) == [(NOON, 1)]
    assert values(workspace.append_table("air_dead_letters").read(), "message_id") == [
        (5,)
    ]
    drop_counts = values(count_late_drops(workspace, "air"), "window_start", "dropped")
    assert drop_counts == [(at(minutes=-4), 1), (NOON, 1)]


def test_dead_letters_share_parsing_with_aggregation_without_adding_state(
    spark, workspace
):
    topic = workspace.topic("air_messages")
    append_to_topic(topic, *(make_message(n, "{bad") for n in range(9)))
    aggregate({"air": topic}, workspace)
    assert (
        spark.read.load(workspace.checkpoint("air_windows"), "statestore").count() == 1
    )

    readings_df = parse_feed_once("air", topic)
    writer = union_all(
        [summarize_air(readings_df), dead_letter_branch(readings_df)]
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        outputMode="update", checkpointLocation=workspace.checkpoint("probe")
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 9


def test_running_job_reads_topic_created_after_startup(workspace):
    topic = workspace.topic("air_messages")
    summaries_topic = workspace.topic("air_summaries")
    pending_messages = [
        make_message(2, make_air_payload(co=2), seconds=180),
        make_message(1, make_air_payload(co=1)),
    ]
    deadline = time.monotonic() + 120

    def send_until_published() -> bool:
        if pending_messages:
            append_to_topic(topic, pending_messages.pop())
        time.sleep(0.5)
        return not summaries_topic.read().isEmpty() or time.monotonic() > deadline

    run_policy = RunPolicy(every="200 milliseconds", until=send_until_published)
    aggregate(
        {"air": topic}, workspace, windows=Windows(lateness="1 minute"), pace=run_policy
    )
    assert values(
        read_published_summaries(workspace, ("air",)), "window_start", "co"
    ) == [(NOON, 1)]


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_retried_load_writes_each_row_exactly_once(workspace, in_database):
    if in_database:
        derby_config = DatabaseConfig(
            "jdbc:derby:memory:readings;create=true", rows_per_insert=50
        )
        workspace = replace(workspace, database=derby_config)
    topic = workspace.topic("air_summaries")
    table = FailOnceTable(workspace.loaded_table("air"))
    append_to_topic(
        topic, *(make_message(n, SUMMARY) for n in range(120)), make_message(120, "[]")
    )
    load({"air": topic}, workspace, tables={"air": table}, run_at=NOON)
    append_to_topic(topic, make_message(121, SUMMARY))
    for minutes in (5, 10):
        load({"air": topic}, workspace, run_at=at(minutes=minutes))

    assert table.has_failed
    assert values(table.read(), "message_id", "city", "lon", "created_at", "aqi") == [
        (n, "Oé", None, NOON, 50) for n in (*range(120), 121)
    ]
    assert values(workspace.append_table("air_unloadable").read(), "msg_value") == [
        ("[]",)
    ]
    load_runs = values(
        read_load_runs(workspace), "run_at", "loaded", "rejected", "table_rows"
    )
    assert load_runs == [(NOON, 120, 1, 120), (at(minutes=5), 1, 0, 121)]


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_load_upserts_window_when_summary_has_at_least_as_many_readings(
    workspace, in_database
):
    if in_database:
        workspace = replace(
            workspace, database=DatabaseConfig("jdbc:derby:memory:windows;create=true")
        )

    def make_summary(message_id: int, key: str | None, reading_count: int) -> dict:
        window_fields = {
            "window_start": "2024-04-10 12:00:00",
            "readings": reading_count,
        }
        return make_message(message_id, SUMMARY | window_fields, key=key)

    topic = workspace.topic("air_summaries")
    first_batch = [
        make_summary(1, "A", 1),
        make_summary(2, None, 5),
        make_summary(3, "A ", 1),
        make_message(4, SUMMARY),
    ]
    second_batch = [
        make_summary(5, "A", 2),
        make_summary(6, "A", 2),
        make_summary(7, None, 4),
        make_message(8, SUMMARY),
    ]
    for batch in (first_batch, second_batch):
        append_to_topic(topic, *batch)
        load({"air": topic}, workspace, retries=0)
    stored_df = workspace.loaded_table("air").read()
    assert values(stored_df, "message_id") == [(2,), (3,), (4,), (6,), (8,)]


def test_load_writes_only_columns_in_existing_table_schema(spark, workspace):
    url = "jdbc:derby:memory:existing;create=true"
    make_df(spark, "city string, aqi double", [("Old", 1)]).write.jdbc(
        url, "air_readings"
    )
    workspace = replace(workspace, database=DatabaseConfig(url))
    append_to_topic(topic := workspace.topic("air_summaries"), make_message(1, SUMMARY))
    load({"air": topic}, workspace, retries=0)
    assert values(spark.read.jdbc(url, "air_readings"), "*") == [("Old", 1), ("Oé", 50)]


def test_air_is_not_loaded_when_weather_load_exhausts_retries(workspace):
    class UnreachableTable:
        attempts = 0

        def write(self, df, batch_id):
            self.attempts += 1
            raise ConnectionError

    topics = workspace.topics("summaries")
    weather_table = UnreachableTable()
    for topic in topics.values():
        append_to_topic(topic, make_message(1, SUMMARY))
    with pytest.raises(StreamingQueryException):
        load(
            dict(reversed(topics.items())), workspace, tables={"weather": weather_table}
        )
    assert weather_table.attempts == 2
    assert not workspace.loaded_table("air").commits()


def test_finished_stream_handler_is_garbage_collected(spark, workspace):
    def process_batch(batch_df, batch_id):
        batch_df.count()

    append_to_topic(
        topic := workspace.topic("air_messages"), make_message(1, make_air_payload())
    )
    run_streams(Stream(topic.stream(), process_batch, workspace.checkpoint("first")))
    handler_ref = weakref.ref(process_batch)
    del process_batch
    # Spark holds a reference to the last terminated stream, so run another to release the first.
    run_streams(Stream(topic.stream(), lambda *_: None, workspace.checkpoint("second")))
    for _ in range(20):
        if handler_ref():
            spark._jvm.System.gc()
            time.sleep(0.5)
            gc.collect()
    assert handler_ref() is None


def test_end_to_end_job_is_idempotent(spark, workspace, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        cities=CITIES,
        weather_responses=[
            make_response(n, TIME_FIELDS | {"main": {"temp": 280 + n}}) for n in (1, 2)
        ],
        air_responses=[make_response(1, make_air_payload(pm2_5=12))],
    )
    first_run_df = end_to_end_job(spark, data_dir, workspace.root)
    actual = values(first_run_df, "target", "readings", "temperature", "aqi")
    assert actual == [("air", 1, None, 50), ("weather", 2, 8.35, None)]
    assert_same_rows(
        collect_rows(end_to_end_job(spark, data_dir, workspace.root)),
        collect_rows(first_run_df),
    )


@pytest.mark.parametrize(
    "query, stage",
    [
        (weather_window_stream, "messages"),
        (air_window_stream, "messages"),
        (aggregate_job, "messages"),
        (end_to_end_job, "responses"),
    ],
)
def test_resuming_mid_window_matches_single_run(
    spark, workspace, tmp_path, query, stage
):
    make_df(spark, "cities", CITIES).write.parquet(str(tmp_path / "cities.parquet"))
    for n in (1, 2):
        bodies = (
            TIME_FIELDS | make_weather_payload(280 + n),
            make_air_payload(pm2_5=n),
        )
        for topic, body in zip(
            open_stored_topics(spark, tmp_path, stage).values(), bodies
        ):
            append_to_topic(
                topic,
                (
                    make_message(n, body)
                    if stage == "messages"
                    else make_response(n, body)
                ),
            )
        resumed_rows = collect_rows(query(spark, str(tmp_path), workspace.root))
    assert_same_rows(resumed_rows, collect_rows(query(spark, str(tmp_path))))
