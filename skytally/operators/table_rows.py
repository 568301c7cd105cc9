"""Convert summary messages into rows for the weather and air tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skytally.functions.air_index import air_index
from skytally.functions.clock import parse_time
from skytally.operators.parse import UNKNOWN, type_mismatch_exprs
from skytally.operators.payload import field, with_payload
from skytally.operators.tuning import with_values
from skytally.schemas import (
    AIR_READING,
    PLACE_KEYS,
    POLLUTANTS,
    WEATHER_DECIMALS,
    WEATHER_INTEGERS,
    WEATHER_ROW,
)

# Trailing columns of both tables. They are null unless the message includes window metadata.
WINDOW_COLUMNS = ("city_key", "window_start", "readings")
_TIME_COLUMNS = ("created_at", "window_start")


def weather_rows(summaries: DataFrame) -> DataFrame:
    """Parse and validate weather summaries for `get_loadable_rows` and `get_rejected_rows`."""
    exprs = {name: field(name).text for name in (*PLACE_KEYS, "neighbourhood")}
    exprs |= {name: field(name).number for name in (*WEATHER_DECIMALS, "lat", "lon")}
    exprs |= {
        name: f"try_cast({field(name).integer} AS int)" for name in WEATHER_INTEGERS
    }
    validated = _with_validated_values(
        summaries, exprs, required=("lat", "lon", "created_at")
    )
    table_df = validated.selectExpr(
        "*", "string(NULL) AS state", "neighbourhood AS neighborhood"
    )
    return _select_checked_columns(table_df, WEATHER_ROW)


def air_rows(summaries: DataFrame) -> DataFrame:
    """Parse and validate air summaries, replacing the source's `aqi` with the computed index."""
    exprs = {name: field(name).number for name in (*POLLUTANTS, "lat", "lon")}
    for name in PLACE_KEYS:
        exprs[name] = f"if({field(name).is_absent}, {UNKNOWN!r}, {field(name).text})"
    return _select_checked_columns(
        _with_validated_values(summaries, exprs).withColumn("aqi", air_index()),
        AIR_READING,
    )


def get_loadable_rows(validated: DataFrame) -> DataFrame:
    """Return the table rows for summaries that passed validation."""
    return validated.where("is_loadable").drop("is_loadable", "msg_time", "msg_value")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the summaries that failed validation, with their full raw payload."""
    return validated.where("NOT is_loadable").select(
        "message_id", "msg_time", "msg_value"
    )


def _with_validated_values(
    summaries: DataFrame, exprs: Mapping[str, str], required: Iterable[str] = ()
) -> DataFrame:
    """Add `exprs` as columns, plus `is_loadable`: all `required` keys exist and all types match."""
    metadata = {name: field(name).text for name in _TIME_COLUMNS} | {
        "readings": field("readings").integer
    }
    error_conditions = [
        "NOT is_object",
        *(field(name).is_absent for name in required),
        *type_mismatch_exprs({name: field(name) for name in (*exprs, "created_at")}),
    ]
    payloads = with_payload(summaries, "msg_value", [*exprs, *metadata])
    typed = with_values(payloads, {**exprs, **metadata}).withColumns(
        {name: parse_time(col(name), padded=True) for name in _TIME_COLUMNS}
    )
    return with_values(typed, {"is_loadable": f"NOT ({' OR '.join(error_conditions)})"})


def _select_checked_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumnRenamed("msg_key", "city_key").select(
        "message_id",
        *columns,
        *WINDOW_COLUMNS,
        "is_loadable",
        "msg_time",
        expr("if(is_loadable, NULL, msg_value) AS msg_value"),
    )
