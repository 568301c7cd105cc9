"""Helpers for building test data and comparing results."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from skytally.sources.topics import FolderTopic

NOON = datetime(2024, 4, 10, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = list[dict]


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `NOON`, e.g. `at(minutes=3)`."""
    return NOON + timedelta(**offset)


def make_message(
    message_id: int, payload: object, seconds: float = 0, key: str | None = "A"
) -> dict:
    """Build a message sent `seconds` after `NOON`. String and null payloads are used as is."""
    value = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    sent_at = at(seconds=seconds)
    return {
        "message_id": message_id,
        "msg_time": sent_at,
        "msg_key": key,
        "msg_value": value,
    }


def make_weather_payload(
    kelvin: object = 283.15, city: object = "A", **extra: object
) -> dict:
    return {"country": "X", "city": city, "main": {"temp": kelvin}, **extra}


def make_air_payload(city: object = "A", **components: object) -> dict:
    return {"country": "X", "city": city, "list": [{"components": components}]}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    columns = (
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    types = {name: _ARROW_TYPES[dtype] for name, dtype in columns}
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def append_to_topic(topic: FolderTopic, *rows: Mapping) -> None:
    """Append rows to a topic as a single file."""
    topic.publish(make_df(topic.spark, topic.schema, rows).coalesce(1))


def make_messages_df(spark: SparkSession, payloads: Iterable[object]) -> DataFrame:
    """Build a DataFrame with one message per payload and sequential IDs starting at 0."""
    return make_df(
        spark, MESSAGE_SCHEMA, (make_message(*args) for args in enumerate(payloads))
    )


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted ascending with nulls first."""
    tuples = (tuple(row.values()) for row in collect_rows(df.select(*columns)))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(query: str, data_dir: str) -> Rows:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""

    def sort_key(row: dict) -> list:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_columns
        ]
        return [exact_values, [round(row[name] or 0, 6) for name in float_columns]]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    float_columns = sorted(
        {name for row in expected for name in row if isinstance(row[name], float)}
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
