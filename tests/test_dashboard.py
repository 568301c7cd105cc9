"""Tests for incremental refresh of the hourly table from summaries. The malformed message is synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from skytally.jobs.dashboard import dashboard_refresh_job, refresh_dashboard
from skytally.sinks.folders import PartitionOverwriteTable
from skytally.sources.tables import read_feed_tables
from tests.support import NOON, at, make_message, append_to_topic, values, write_tables

LOCATION = {"country": "X", "city": "A", "lat": 1, "lon": 1}


def summary(message_id: int, **measures: float) -> dict:
    return make_message(
        message_id, LOCATION | {"created_at": str(at(minutes=59))} | measures
    )


def test_batches_are_aggregated_exactly_once_after_crash(
    spark, workspace, tmp_path, monkeypatch
):
    yesterday = at(days=-1)
    history_rows = [
        LOCATION | {"created_at": ts, "temperature": 0.004} for ts in (yesterday, NOON)
    ]
    input_dir = write_tables(tmp_path / "data", weather_history=history_rows)
    history_df = read_feed_tables(spark, input_dir, "history", "feed")
    topics = replace(workspace, batch_limit=1).topics("summaries")
    append_to_topic(
        topics["weather"], summary(1, temperature=0.004), make_message(2, "{bad")
    )
    append_to_topic(
        topics["weather"],
        summary(3, temperature=0.0070001),
        summary(4, temperature=-260),
    )
    append_to_topic(
        topics["air"], summary(1, pm2_5=12.0900001), summary(2, pm2_5=-9999)
    )
    append_to_topic(topics["air"], summary(3, pm2_5=12.0999999))

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_merge = PartitionOverwriteTable.merge
        patch.setattr(
            PartitionOverwriteTable,
            "merge",
            lambda *args: original_merge(*args) or 1 / 0,
        )
        refresh_dashboard(history_df, topics, workspace)
    unreadable_df = history_df.where(
        "raise_error('The history was read again') IS NULL"
    )
    for _ in range(2):
        dashboard_df = refresh_dashboard(unreadable_df, topics, workspace)
        columns = (
            "hour_start",
            "weather_readings",
            "air_readings",
            "temperature",
            "pm2_5",
            "aqi",
        )
        assert values(dashboard_df, *columns) == [
            (yesterday, 1, 0, 0, None, None),
            (NOON, 4, 3, 0.01, 12.1, 51),
        ]
    assert any("commit=0/day=2024-04-09" in file for file in dashboard_df.inputFiles())
    dead_letter_df = workspace.append_table("weather_dashboard_unloadable").read()
    assert values(dead_letter_df, "msg_value") == [("{bad",)]


def test_empty_input_returns_empty_table(spark, tmp_path):
    assert dashboard_refresh_job(spark, write_tables(tmp_path / "data")).isEmpty()
