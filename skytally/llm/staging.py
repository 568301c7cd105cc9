"""Staging tables in shared storage, and join strategy selection based on their measured size.

A staged table survives executor loss. It is left in shared storage because the DataFrames
returned by the operators read from it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    lit,
    nvl,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from skytally.operators.joins import lookup
from skytally.session import SKEW_JOIN_SETTINGS, new_scratch_path, session_settings

BROADCAST_SETTING = "spark.skytally.broadcastBytes"
_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Stored:
    """A staged table, with upper bounds on its row count and per-column size in bytes."""

    rows: DataFrame
    count: int
    sizes: Mapping[str, int]

    @property
    def is_small(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(_BROADCAST_BYTES)
        )
        return sum(self.sizes.values()) <= int(threshold)

    def select(self, *columns: str, **aliases: str) -> "Stored":
        """Select columns, optionally aliasing them with `new_name="old_name"`."""
        mapping = {name: name for name in columns} | aliases
        df = self.rows.select(*mapping.values()).toDF(*mapping)
        return Stored(
            df, self.count, {new: self.sizes[old] for new, old in mapping.items()}
        )

    def where(self, condition: Column | str) -> "Stored":
        return replace(self, rows=self.rows.where(condition))


def materialize(rows: DataFrame, purpose: str, path: str | None = None) -> Stored:
    """Write `rows` as Parquet to `path`, which must not exist. Defaults to a new scratch path."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, purpose)
    sizes = (
        F.sum(_estimate_size_bytes(col(f"`{field.name}`"), field.dataType)).alias(
            f"size_{i}"
        )
        for i, field in enumerate(rows.schema)
    )
    observation = Observation()
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        rows.observe(observation, F.count("*").alias("count"), *sizes).write.parquet(
            path
        )
    metrics = observation.get
    sizes = {name: metrics[f"size_{i}"] or 0 for i, name in enumerate(rows.columns)}
    return Stored(spark.read.schema(rows.schema).parquet(path), metrics["count"], sizes)


def attach(
    rows: DataFrame, facts: Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `facts`, broadcasting `facts` if small and splitting skewed keys otherwise."""
    if facts.is_small:
        return rows.join(broadcast(facts.rows), list(keys), how)
    return lookup(rows, facts.rows, keys, how)


def _estimate_size_bytes(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType | BinaryType):
        data_bytes = octet_length(column)
    elif isinstance(dtype, StructType):
        data_bytes = sum(
            _estimate_size_bytes(column[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = array_size(column).cast("long") * _BYTES_PER_FIELD
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            column,
            zero,
            lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
        )
    else:
        data_bytes = lit(0)
    return nvl(data_bytes, lit(0)).cast("long") + _BYTES_PER_FIELD
