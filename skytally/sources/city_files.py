"""Read city CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftleft,
)

from skytally.operators.joins import lookup

_ROW_BITS = 33


def read_city_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as `line_id, csv_line`.

    Ids increase by file name and then by position in the file, so later corrections take
    precedence however Spark splits the files. Only the splits are numbered in a single partition.
    """
    split_keys = ["file_path", "file_block_start"]
    text = spark.read.text(path).select(
        "value", *(f"_metadata.{name}" for name in split_keys)
    )
    split_number = row_number().over(Window.orderBy(*split_keys)).cast("long")
    splits = (
        text.select(*split_keys).distinct().withColumn("split_number", split_number)
    )
    lines = text.withColumn(
        "row", monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    )
    return lookup(lines, splits, split_keys).select(
        (shiftleft("split_number", _ROW_BITS) + col("row")).alias("line_id"),
        col("value").alias("csv_line"),
    )
