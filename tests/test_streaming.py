"""Tests for streaming views with multi-batch input and crash recovery."""

from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import batched
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from skytally.jobs.aggregate import read_published_summaries
from skytally.operators.windows import Windows
from skytally.sinks.folders import FolderTable
from skytally.sources.tables import read_table
from skytally.sources.topics import FolderTopic
from skytally.streaming import live_air, live_sql, live_weather, monitors
from skytally.streaming.runtime import RunPolicy, Stream, run_streams
from skytally.streaming.sessions import track_sessions
from skytally.streaming.wall_clock import (
    summarize_by_processing_time,
    wall_clock_windows,
)
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_message,
    collect_rows,
    append_to_topic,
    run_duckdb_query,
    values,
    make_weather_payload,
)

VIEWS = {
    "dead_letters": (monitors.route_dead_letters, "both", live_sql.DEAD_LETTERS),
    "throughput": (monitors.track_throughput, "both", live_sql.TOPIC_THROUGHPUT),
    "sessions": (track_sessions, "weather", live_sql.STREAM_REPORTING_SESSIONS),
    "latest": (live_weather.track_latest, "weather", live_sql.STREAM_LATEST_READINGS),
    "conditions": (live_air.track_conditions, "both", live_sql.STREAM_WEATHER_AIR_JOIN),
    "sliding_index": (
        live_air.track_sliding_index,
        "air",
        live_sql.STREAM_SLIDING_INDEX,
    ),
    "leaders": (live_air.track_leaders, "air", live_sql.STREAM_COUNTRY_LEADERS),
    "alerts": (live_air.raise_alerts, "summaries", live_sql.STREAM_INDEX_ALERTS),
    "first_messages": (
        lambda *args: live_weather.deduplicate_observations(*args)
        .read()
        .drop("msg_key"),
        "weather",
        f"SELECT message_id, msg_time, msg_value FROM ({live_sql.STREAM_DEDUP})",
    ),
}


@pytest.fixture(scope="module")
def sliced(spark, messy_dir, tmp_path_factory) -> dict:
    """Load the messy dataset into topics, each split into three batches by message ID."""
    topics_dir = tmp_path_factory.mktemp("sliced")
    topics = {}
    tables = {
        "weather": "weather_messages",
        "air": "air_messages",
        "summaries": "air_summaries",
    }
    for name, table in tables.items():
        topics[name] = FolderTopic(spark, str(topics_dir / name), batch_limit=1)
        for rows in batched(
            run_duckdb_query(f"FROM {table} ORDER BY message_id", messy_dir), 250
        ):
            append_to_topic(topics[name], *reversed(rows))
    return topics | {"both": {feed: topics[feed] for feed in ("weather", "air")}}


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"), batch_limit=1)


def run_with_crash_and_restart(run_view: Callable[[], DataFrame]) -> DataFrame:
    """Run a view, inject a failure after the first write of its second batch, then restart it."""
    original_commit = FolderTable._commit

    def commit_then_fail(table, df, batch_id, *args):
        original_commit(table, df, batch_id, *args)
        if batch_id.endswith("/1"):
            raise ConnectionError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FolderTable, "_commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="Connection"):
            run_view()
    return run_view()


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_reference_sql_after_crash_recovery(
    sliced, messy_dir, workspace, name
):
    run_view, source, reference_sql = VIEWS[name]
    actual_df = run_with_crash_and_restart(lambda: run_view(sliced[source], workspace))
    assert_same_rows(
        collect_rows(actual_df), run_duckdb_query(reference_sql, messy_dir)
    )


def test_exceedances_match_reference_sql_after_crash_recovery(
    spark, sliced, messy_dir, workspace
):
    thresholds_df = live_air.compute_thresholds(
        read_table(spark, messy_dir, "air_history")
    )
    actual_df = run_with_crash_and_restart(
        lambda: live_air.flag_exceedances(sliced["air"], thresholds_df, workspace)
    )
    assert_same_rows(
        collect_rows(actual_df),
        run_duckdb_query(live_sql.STREAM_BASELINE_EXCEEDANCE, messy_dir),
    )


def test_batch_does_not_rewrite_unaffected_session_partitions(topic, workspace):
    append_to_topic(
        topic,
        *(
            make_message(seconds, None, seconds)
            for seconds in (-7200, 3300, 3900, 9000)
        ),
    )
    initial_files = set(track_sessions(topic, workspace).inputFiles())
    append_to_topic(topic, make_message(9001, None, 3600))
    sessions_df = track_sessions(topic, workspace)
    assert values(sessions_df, "session_start", "session_end", "messages") == [
        (at(hours=-2), at(hours=-2), 1),
        (at(minutes=55), at(minutes=65), 3),
        (at(minutes=150), at(minutes=150), 1),
    ]
    unchanged_files = initial_files & set(sessions_df.inputFiles())
    assert len({Path(file).parent for file in unchanged_files}) == 2


def test_closed_windows_are_immutable_and_dropped_messages_are_counted(
    topic, workspace
):
    def make_messages(*offsets_seconds):
        return [
            make_message(int(offset * 10), make_weather_payload(), offset)
            for offset in offsets_seconds
        ]

    append_to_topic(
        topic, *make_messages(0, 149.9), make_message(1, {}, seconds=9999, key=None)
    )
    assert live_weather.close_windows(topic, workspace).isEmpty()
    append_to_topic(topic, *make_messages(119, 150))
    live_weather.close_windows(topic, workspace)
    append_to_topic(topic, *make_messages(1, 2, -500, 270))
    closed_windows_df = live_weather.close_windows(topic, workspace)
    actual = values(closed_windows_df, "window_start", "readings", "temperature")
    assert actual == [(NOON, 2, 10), (at(minutes=2), 2, 10)]
    assert live_weather.count_dropped_messages(workspace) == 3


def test_watermark_bounds_state_store_size(spark, topic, workspace):
    for hour in range(3):
        append_to_topic(topic, make_message(hour, {}, seconds=hour * 3600))
    throughput_df = monitors.track_throughput(
        {"air": topic}, workspace, lateness="10 minutes"
    )
    assert throughput_df.count() == 3
    assert (
        spark.read.load(workspace.checkpoint("throughput"), "statestore").count() == 1
    )


def test_watermarked_sessions_are_emitted_only_after_closing(topic, workspace):
    for seconds in (0, 300, 601, 700):
        append_to_topic(topic, make_message(seconds, None, seconds))
    sessions_df = track_sessions(topic, workspace, lateness="1 minute")
    assert values(sessions_df, "session_start", "session_end") == [
        (NOON, at(minutes=5))
    ]


def test_heavy_hitters_stay_within_error_bounds_with_limited_counters(topic, workspace):
    rng, exact_counts = Random(0), Counter()
    for injected_counts in ({"early": 150, "rare": 50}, {"hub": 4000}, {"late": 130}):
        keys = [*Counter(injected_counts | {"steady": 44}).elements()]
        keys += (f"key {rng.randrange(2500)}" for _ in range(2800))
        exact_counts.update(keys)
        append_to_topic(
            topic, *(make_message(0, None, key=key) for key in [*keys, None])
        )
    heavy_hitters_df = monitors.track_heavy_hitters({"air": topic}, workspace)
    actual = values(heavy_hitters_df, "msg_key", "estimate", "total")
    assert [key for key, *_ in actual] == ["early", "hub", "late", "steady"]
    for key, estimate, total in actual:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[key] - estimate <= total / 400
    assert workspace.snapshot_table("key_counters").read().count() == 400


def test_processing_time_windows_are_emitted_while_topic_is_idle(
    topic, workspace, capsys
):
    valid_messages = [
        make_message(1, make_weather_payload(280)),
        make_message(2, make_weather_payload(282), seconds=9999),
    ]
    append_to_topic(topic, *valid_messages, make_message(3, "{bad"))
    started_at = datetime.now(UTC).replace(tzinfo=None)
    options = {"every": "200 milliseconds", "max_windows": 2, "debug": True}
    summarize_by_processing_time(
        {"weather": topic}, workspace, Windows("1 second"), **options
    )
    [summary] = collect_rows(
        read_published_summaries(workspace, ("weather",)).where("city = 'A'")
    )
    assert (summary["readings"], summary["temperature"]) == (2, 7.85)
    assert summary["window_start"] > started_at - timedelta(seconds=1)
    dead_letters_df = workspace.append_table("weather_dead_letters").read()
    assert values(dead_letters_df, "message_id", "msg_time", "preview") == [
        (3, NOON, "{bad")
    ]
    stdout = capsys.readouterr().out
    assert "weather readings" in stdout and "weather summaries" in stdout


def test_processing_time_windows_count_every_message(spark, messy_dir):
    totals_df = wall_clock_windows(spark, messy_dir).groupBy("topic").sum("readings")
    assert values(totals_df, *totals_df.columns) == [("air", 700), ("weather", 700)]


def test_stream_failure_stops_all_streams(spark, topic, workspace):
    append_to_topic(topic, make_message(1, {}))
    healthy = Stream(topic.stream(), lambda *_: None, workspace.checkpoint("healthy"))
    failing = Stream(topic.stream(), lambda *_: 1 / 0, workspace.checkpoint("failing"))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_streams(healthy, failing, pace=RunPolicy(every="1 second"))
    assert not spark.streams.active
