"""Shared helpers for reading, keying and filtering document tables.

A `doc_id` may be null or duplicated, so documents are keyed by `doc`: a struct of the id and a
hash of the text. Structs compare equal on null fields, which makes joins on `doc` null-safe.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from skytally.files import FileSystemClient
from skytally.llm.staging import Stored, attach, materialize
from skytally.operators.tuning import repartition_across_cores

DOC_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SMALL_INPUT_BYTES = 32 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it across cores if it is too small to be split."""
    return repartition_if_small(
        spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, which would otherwise leave most cores idle."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) <= spark.sparkContext.defaultParallelism // 2:
        return df
    total_bytes = sum(FileSystemClient(spark, path).usage(path).size for path in files)
    return repartition_across_cores(df) if 0 < total_bytes <= _SMALL_INPUT_BYTES else df


def coalesce_to_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long"), coalesce_to_empty("text").alias("text")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the `doc` key and `text`, replacing null text with an empty string."""
    return docs_df.select(_build_doc_key(), coalesce_to_empty("text").alias("text"))


def exclude_docs(docs_df: DataFrame, excluded: Stored) -> DataFrame:
    """Anti-join `docs_df` against `excluded` on the `doc` key, preserving all input columns."""
    return attach(
        _wrap_in_struct(docs_df), excluded.select("doc"), ["doc"], "left_anti"
    ).select("row.*")


def keep_one_per_group(
    docs_df: DataFrame, decisions_df: DataFrame, group_column: str
) -> DataFrame:
    """Deduplicate `docs_df` to one row marked as `kept` for each group in `decisions_df`.

    `decisions_df` has a row with the `doc` key for every row of `docs_df`. A group has several
    `kept` rows only if they share an id. Such ties go to the lowest text hash, and one copy of a
    duplicated row is retained.
    """
    tie_break_window = Window.partitionBy(group_column, "doc.doc_id").orderBy(
        "doc.text_hash"
    )
    duplicates = materialize(
        decisions_df.groupBy(group_column, "doc", "kept")
        .count()
        .select(
            "doc",
            "count",
            (col("kept") & (row_number().over(tie_break_window) == 1)).alias("stays"),
        )
        .where("NOT stays OR count > 1"),
        "duplicates",
    )
    unique_df = exclude_docs(docs_df, duplicates)
    retained_duplicate_keys = duplicates.where("stays").select("doc")
    if retained_duplicate_keys.rows.isEmpty():
        return unique_df
    copies_df = attach(
        _wrap_in_struct(docs_df), retained_duplicate_keys, ["doc"], "left_semi"
    )
    deduplicated_df = copies_df.groupBy("doc").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _build_doc_key() -> Column:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(coalesce_to_empty("text")).alias("text_hash")).alias(
        "doc"
    )


def _wrap_in_struct(docs_df: DataFrame) -> DataFrame:
    """Add the `doc` key and nest the input columns in a `row` struct to avoid name collisions."""
    return docs_df.select(_build_doc_key(), struct("*").alias("row"))
