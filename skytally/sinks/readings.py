"""The tables that weather and air summaries are loaded into."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from skytally.operators.windows import deduplicate_summaries
from skytally.sinks.folders import AppendTable, Table

_HAS_WINDOW = "has_window"


class ReadingsTable(AppendTable):
    """An append-only table, deduplicated on read to the most complete summary per window.

    Load cost is thus independent of how late corrections arrive. All unwindowed rows are kept.

    Unwindowed rows need no shuffle and are scanned separately. The stored `has_window` flag lets
    each scan skip row groups of the other kind, as Spark cannot skip them on a `timestamp_ntz`.
    """

    def write(self, rows: DataFrame, batch_id: str | None = None) -> None:
        super().write(rows.withColumn(_HAS_WINDOW, isnotnull("window_start")), batch_id)

    def read(self) -> DataFrame:
        rows = super().read()
        windowed = _filter_by_window_flag(rows, has_window=True).where(
            "window_start IS NOT NULL"
        )
        unwindowed = _filter_by_window_flag(rows, has_window=False).where(
            "window_start IS NULL"
        )
        return deduplicate_summaries(windowed).union(unwindowed)


@dataclass(frozen=True)
class FixedSchemaTable:
    """A table wrapper that writes only `columns`, keeping the schema stable for consumers."""

    table: Table
    columns: Sequence[str]

    def write(self, rows: DataFrame, batch_id: str | None = None) -> None:
        self.table.write(rows.select(*self.columns), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _filter_by_window_flag(rows: DataFrame, has_window: bool) -> DataFrame:
    """Return rows whose flag matches `has_window`, plus legacy rows written without the flag."""
    if _HAS_WINDOW not in rows.columns:
        return rows
    flag = col(_HAS_WINDOW)
    return rows.where(flag.isNull() | (flag == has_window)).drop(_HAS_WINDOW)
