"""Synthetic documents and helpers for the text operator tests."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import Rows, make_df

LONG_TEXT = " ".join(f"word{n % 9973} and" for n in range(20_000))

# Null, empty and long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One small text"),
    (4, "One small text"),
    (4, "a different text under the same id"),
    (None, "no id at all"),
    (None, "one  small\ntext"),
    (-5, "Ünï 😀 ΟΔΟΣ 日本語\xa0it's \ufeff\x00 12"),
    (6, LONG_TEXT),
]

_CLASHING_COLUMNS = (
    "doc row key kept count score ids tokens node size words host segment text_hash a.b"
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CLASHING_COLUMNS.split(), lit("mine")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition (doc_id, text) DataFrame, plus columns that clash with operator internals."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.support.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(query: str, data_dir: str) -> Rows:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()
