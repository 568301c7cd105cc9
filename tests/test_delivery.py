"""Tests for ordered, exactly-once delivery to topics and tables. Malformed messages are synthetic."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.jobs.ingest import (
    read_in_delivery_order,
    ingest_batch,
    poll_order_delivery,
)
from skytally.jobs.load import append_to_existing
from skytally.jobs.stages_sql import POLL_ORDER
from skytally.operators.ordered import with_row_number
from skytally.schemas import AIR_READING
from skytally.session import session_settings
from skytally.sinks.database import DatabaseConfig, DatabaseTable
from skytally.sources.tables import read_table, open_stored_topics
from skytally.streaming.live_sql import CITY_ACCOUNTS
from skytally.streaming.wall_clock import wall_clock_accounting
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    append_to_topic,
    run_duckdb_query,
    values,
    write_tables,
)


def test_messages_are_delivered_in_poll_order_per_key(spark, data_dir):
    received = sorted(
        collect_rows(poll_order_delivery(spark, data_dir)),
        key=lambda row: row["poll_id"],
    )
    positions_by_key = defaultdict(list)
    for row in received:
        positions_by_key[row["topic"], row["msg_key"]].append(row.pop("log_position"))
    assert all(
        a < b for positions in positions_by_key.values() for a, b in pairwise(positions)
    )
    assert_same_rows(received, run_duckdb_query(POLL_ORDER, data_dir))


def test_sorted_topics_preserve_order_across_files(spark, messy_dir, workspace):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    cities_df = read_table(spark, messy_dir, "cities")
    with session_settings(spark, small_files_conf):
        ingest_batch(
            cities_df,
            open_stored_topics(spark, messy_dir, "responses"),
            workspace,
            sort=True,
        )
    topic = workspace.topic("weather_messages")
    files = sorted(Path(topic.path).glob("commit=0/*.parquet"))
    poll_ids = [
        poll_id
        for file in files
        for poll_id in pq.read_table(file)["message_id"].to_pylist()
    ]
    assert len(files) > 8 and poll_ids == sorted(poll_ids)
    assert values(topic.read_with_positions(), "log_position", "message_id") == [
        *enumerate(poll_ids)
    ]


def test_delivery_order_follows_log_position_not_message_id(workspace):
    topics = workspace.topics("messages")
    append_to_topic(
        topics["air"],
        make_message(9, {}, key=None),
        make_message(8, {}),
        make_message(7, {}, key=None),
    )
    append_to_topic(topics["air"], make_message(1, {}))
    columns = ("log_position", "poll_id", "key_position", "previous_poll_id")
    expected = [(0, 9, 1, None), (1, 8, 1, None), (2, 7, 2, 9), (3, 1, 2, 8)]
    assert values(read_in_delivery_order(topics), *columns) == expected


def test_row_numbers_are_consecutive_across_blocks(spark):
    ids = [-(2**63), -1, 0, 1, 2**22, 2**22 + 1, 2**44, 2**63 - 1]
    df = make_df(
        spark, "key string, id bigint", [(key, n) for key in (None, "a") for n in ids]
    )
    numbered_rows = values(
        with_row_number(df, ["key"], "id", "number"), "key", "id", "number"
    )
    assert [row_number for *_, row_number in numbered_rows] == [*range(1, 9)] * 2


def test_wall_clock_accounting_counts_each_message_once_across_reruns(
    spark, messy_dir, workspace
):
    expected = {
        (row["topic"], row["city_key"]): row
        for row in run_duckdb_query(CITY_ACCOUNTS, messy_dir)
    }
    for _ in range(2):
        actual = collect_rows(wall_clock_accounting(spark, messy_dir, workspace.root))
        assert len(actual) == len(expected)
        for row in actual:
            assert 1 <= row.pop("windows") <= row["readings"]
            assert row == pytest.approx(
                expected[row["topic"], row["city_key"]], abs=0.01
            )


def test_wall_clock_accounting_returns_no_rows_for_empty_topics(spark, tmp_path):
    assert wall_clock_accounting(spark, write_tables(tmp_path / "data")).isEmpty()


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_append_preserves_existing_schema_and_rows(spark, workspace, in_database):
    table = workspace.append_table("air")
    if in_database:
        table = DatabaseTable(
            spark, DatabaseConfig("jdbc:derby:memory:taken_over;create=true"), "air"
        )
    existing_df = make_df(
        spark, "air_history", [{"city": "A", "pm2_5": 12, "source_aqi": 7}] * 2
    )
    table.write(existing_df.withColumnRenamed("source_aqi", "aqi").select(*AIR_READING))
    topic = workspace.topic("air_summaries")
    summary = {"city": "A", "pm2_5": 12}
    append_to_topic(
        topic,
        make_message(1, summary),
        make_message(2, summary),
        make_message(3, "{bad"),
    )
    for _ in range(2):
        result_df = append_to_existing({"air": topic}, {"air": table}, workspace)
        assert result_df.columns == ["target", *AIR_READING]
        assert values(result_df, "city", "aqi") == [
            ("A", 7),
            ("A", 7),
            ("A", 50),
            ("A", 50),
        ]
    assert values(workspace.append_table("air_unloadable").read(), "message_id") == [
        (3,)
    ]
