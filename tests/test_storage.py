from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from skytally.files import FileSystemClient
from skytally.schemas import MESSAGE_SCHEMA
from skytally.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    session_settings,
    get_shared_folder,
)
from skytally.sources.city_files import read_city_lines
from skytally.sources.topics import KafkaConfig, KafkaTopic, from_kafka, to_kafka
from skytally.workspace import Workspace
from tests.support import NOON, make_df, make_message, collect_rows, values

SCHEMA = "part int, key string, x int"
READINGS_SCHEMA = (
    "message_id bigint, city_key string, window_start timestamp_ntz, readings bigint"
)


def test_replayed_batch_is_written_once(spark, workspace):
    table = workspace.append_table("t")
    for x, batch_id in enumerate(["s/0", "s/0", "s/1", "other/1", None, None]):
        table.write(make_df(spark, SCHEMA, [(0, "a", x)]), batch_id)
    assert values(table.read(), "x") == [(0,), (2,), (3,), (4,), (5,)]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.snapshot_table("t")
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert values(table.read(), "id") == [(0,), (1,)]
    table.write(spark.range(1))
    assert values(table.read(), "id") == [(0,)]
    assert [Path(folder).name for folder in table.superseded()] == ["commit=0"]


def test_reading_loaded_table_scans_each_row_once(spark, workspace):
    table = workspace.loaded_table("air")
    table.write(make_df(spark, READINGS_SCHEMA, [(n, "A", NOON, n) for n in range(5)]))
    table.write(
        make_df(spark, READINGS_SCHEMA, [(n, "A", None, None) for n in range(5, 8)])
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        stored_df = table.read()
        assert len(stored_df.collect()) == 4
    scans = stored_df._jdf.queryExecution().executedPlan().collectLeaves()
    row_count_metrics = (
        scans.apply(n).metrics().apply("numOutputRows") for n in range(scans.size())
    )
    assert sum(metric.value() for metric in row_count_metrics) == 8


def test_loaded_table_reads_mixed_empty_and_unmarked_files(spark, workspace):
    table = workspace.loaded_table("air")
    null_window_rows = [(1, None, None, 1), (1, None, None, 1), (2, "A", None, None)]
    old_rows = [*null_window_rows, (3, None, NOON, 1), (4, "A", NOON, 2)]
    workspace.append_table("air_readings").write(
        make_df(spark, READINGS_SCHEMA, old_rows)
    )
    assert values(table.read(), "*") == old_rows

    new_rows = [
        (5, None, NOON, 2),
        (5, None, NOON, 2),
        (6, "A", NOON, None),
        (7, "A", None, 3),
    ]
    for rows in (new_rows, []):
        table.write(make_df(spark, READINGS_SCHEMA, rows).coalesce(1))
    assert values(table.read(), "*") == [
        *null_window_rows,
        old_rows[-1],
        new_rows[0],
        new_rows[-1],
    ]


def test_upsert_rewrites_only_affected_partitions(spark, workspace):
    table = workspace.partition_table("t", "part")
    initial_rows = [
        (1, "a", 0),
        (2, None, 0),
        (2, "b", 0),
        (None, "c", 0),
        (None, "d", 0),
    ]
    for rows in (initial_rows, [(2, None, 1), (None, "c", 1), (3, "e", 1)], []):
        table.upsert(make_df(spark, SCHEMA, rows), ["key"])
    assert values(table.read(), "key", "x") == list(
        zip([None, *"abcde"], [1, 0, 0, 1, 0, 1])
    )
    assert len(table.superseded()) == 2
    assert values(table.read([1]), "key") == [("a",)]
    table.write(make_df(spark, SCHEMA, [(1, "f", 2)]))
    assert [Path(folder).name for folder in table.superseded()] == [
        "commit=0",
        "commit=2",
    ]


def test_replace_clears_partition_with_no_new_rows(spark, workspace):
    table = workspace.partition_table("t", "part")
    table.write(make_df(spark, SCHEMA, [(1, "a", 0), (2, "b", 0), (3, "c", 0)]))
    table.replace([1, 2], make_df(spark, SCHEMA, [(2, "d", 0)]))
    assert values(table.read(), "part", "key") == [(2, "d"), (3, "c")]


def test_writes_and_upserts_do_not_list_earlier_commits(spark, workspace, monkeypatch):
    table = workspace.partition_table("t", "part")
    topic = workspace.topic("t")
    patterns = []
    original_glob = FileSystemClient.glob
    for partition in range(3):
        table.upsert(make_df(spark, SCHEMA, [(partition, "a", 0)]), ["key"])
        topic.publish(
            make_df(spark, MESSAGE_SCHEMA, [make_message(0, {})]).drop("message_id")
        )
        monkeypatch.setattr(
            FileSystemClient,
            "glob",
            lambda *args: patterns.append(args[1]) or original_glob(*args),
        )
    assert table.read().count() == topic.read().count() == 3
    assert patterns and not any("commit=*" in pattern for pattern in patterns)


@pytest.mark.parametrize("pointer", ["0", "", "99"])
def test_stale_or_corrupt_pointer_does_not_lose_commits(spark, workspace, pointer):
    table = workspace.append_table("t")
    for _ in range(3):
        table.write(spark.range(1))
        FileSystemClient(spark, table.path).create_text(
            f"{table.path}/_newest", pointer, may_exist=True
        )
    assert table.commits_made() == table.read().count() == 3


def test_to_kafka_orders_records_by_message_id_within_key(spark):
    rows = [make_message(n, str(n), key="AB"[n % 2]) for n in reversed(range(50))]
    records = collect_rows(
        to_kafka(make_df(spark, MESSAGE_SCHEMA, rows).repartition(4))
    )
    assert [int(row["value"]) for row in records if row["key"] == b"A"] == list(
        range(0, 50, 2)
    )


def test_folder_topic_assigns_message_ids_in_publish_order(spark, workspace):
    topic = workspace.topic("t")
    assert topic.read().count() == 0
    for keys in ("aaaaaaaaaa", "", "bbb"):
        messages_df = make_df(
            spark, MESSAGE_SCHEMA, [make_message(0, {}, key=key) for key in keys]
        )
        topic.publish(messages_df.drop("message_id"))
    keys_by_id = dict(values(topic.read(), "message_id", "msg_key"))
    assert "".join(keys_by_id.values()) == "aaaaaaaaaabbb"


def test_kafka_records_round_trip_as_utf8(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    sent_at = NOON.replace(tzinfo=UTC)
    records = [
        ("Oé".encode(), b"{}", 3, 7, sent_at),
        (None, None, 4, 7, sent_at),
        (b"", b"1", 3, 8, sent_at),
    ]
    messages_df = from_kafka(make_df(spark, schema, records))
    sorted_rows = values(messages_df, "message_id", "msg_key", "msg_time")
    assert [row[1:] for row in sorted_rows] == [("Oé", NOON), (None, NOON), ("", NOON)]
    assert [tuple(row.values()) for row in collect_rows(to_kafka(messages_df))] == [
        r[:2] for r in records
    ]


def test_kafka_read_and_write_options_use_same_topic_name(spark):
    kafka_config = KafkaConfig(
        "broker.test:9092", {"air_summaries": "air.means"}, {"kafka.client.id": "x"}
    )
    topic = Workspace(spark, "unused", kafka=kafka_config).topics("summaries")["air"]
    common_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.client.id": "x",
    }
    assert isinstance(topic, KafkaTopic)
    assert topic.write_options() == common_options | {"topic": "air.means"}
    read_options = {"subscribe": "air.means", "startingOffsets": "earliest"}
    assert topic.read_options() == common_options | read_options


def test_city_lines_are_numbered_by_file_and_position(spark, tmp_path):
    lines = [f"line {n}" for n in range(300)]
    (tmp_path / "b.csv").write_text("\n".join(lines[20:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:20]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual = values(read_city_lines(session, str(tmp_path)), "line_id", "csv_line")
    assert list(dict(actual).values()) == lines


def test_materialize_checkpoints_to_shared_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(folder.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(folder.glob("*/rdd-*")) > existing_checkpoints


def test_cluster_does_not_fall_back_to_local_folder():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
