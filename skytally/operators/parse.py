"""Parse raw weather and air messages into typed readings.

Parsing never drops a message or raises an error. An invalid message becomes a placeholder reading
with the reason in `problem`, so callers can count, filter or quarantine it.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import parse_time
from skytally.functions.numbers import round_double
from skytally.operators.payload import Field, field, is_broken_section, with_payload
from skytally.operators.tuning import with_values
from skytally.schemas import (
    PLACE_KEYS,
    POLLUTANTS,
    WEATHER_DECIMALS,
    WEATHER_MEASURES,
    WEATHER_NAMES,
)

UNKNOWN = "Unknown"
ZERO_CELSIUS = 273.15
PREVIEW_LENGTH = 100

# JSON paths of the numeric payload fields.
POSITION_PATHS = {"lat": "coord.lat", "lon": "coord.lon"}
KELVIN_PATHS = {"temperature": "main.temp", "feels_like_temp": "main.feels_like"}
WIND_PATHS = {"wind_speed": "wind.speed"}
INTEGER_PATHS = {
    "humidity": "main.humidity",
    "pressure": "main.pressure",
    "cloud_cover": "clouds.all",
    "visibility": "visibility",
}
WEATHER_PATHS = KELVIN_PATHS | WIND_PATHS | INTEGER_PATHS
POLLUTANT_PATHS = {name: f"list[0].components.{name}" for name in POLLUTANTS}
AIR_PATHS = POLLUTANT_PATHS | {"aqi": "list[0].main.aqi"}


def parse_weather(messages: DataFrame) -> DataFrame:
    """Parse each message into weather columns (temperatures in Celsius) and a `problem` column.

    Missing place names default to 'Unknown' and missing numbers to 0. Names and coordinates may
    be null; a null measurement or any type mismatch makes the message invalid.
    """
    paths = [*WEATHER_PATHS.values(), *POSITION_PATHS.values()]
    payloads = with_payload(
        messages, "msg_value", [*WEATHER_NAMES, "name", "created_at", *paths]
    )
    place_fields = {name: field(name) for name in WEATHER_NAMES}
    place_fields["city"] = field("city").or_else(field("name"))
    coord_fields = _fields_from_paths(POSITION_PATHS)

    exprs = {
        name: _default_if_absent(src, src.text, UNKNOWN)
        for name, src in place_fields.items()
    }
    for name, src in _fields_from_paths(KELVIN_PATHS).items():
        exprs[name] = _default_if_absent(src, f"{src.number} - {ZERO_CELSIUS}D", 0)
    for name, src in (_fields_from_paths(WIND_PATHS) | coord_fields).items():
        exprs[name] = _default_if_absent(src, src.number, 0)
    for name, src in _fields_from_paths(INTEGER_PATHS).items():
        exprs[name] = _default_if_absent(src, src.truncated, 0)

    error_conditions = [
        *(f"isnull({name})" for name in WEATHER_MEASURES),
        *type_mismatch_exprs(place_fields | coord_fields),
        *map(is_broken_section, ("main", "wind", "clouds", "coord")),
    ]
    placeholders = dict.fromkeys(exprs, "0") | dict.fromkeys(
        place_fields, repr(UNKNOWN)
    )
    readings = _readings(
        payloads, messages.columns, exprs, error_conditions, placeholders
    )
    return readings.withColumns({name: round_double(name) for name in WEATHER_DECIMALS})


def parse_air(messages: DataFrame) -> DataFrame:
    """Parse each message into current air quality columns and a `problem` column.

    Missing pollutants stay null. Missing place names default to 'Unknown' and coordinates to 0.
    """
    paths = [*AIR_PATHS.values(), *POSITION_PATHS.values()]
    payloads = with_payload(messages, "msg_value", [*PLACE_KEYS, "created_at", *paths])
    place_fields = {name: field(name) for name in PLACE_KEYS}
    air_fields = _fields_from_paths(AIR_PATHS)
    coord_fields = _fields_from_paths(POSITION_PATHS)

    exprs = {name: src.number for name, src in air_fields.items()}
    exprs |= {
        name: _default_if_absent(src, src.number, 0)
        for name, src in coord_fields.items()
    }
    exprs |= {
        name: _default_if_absent(src, src.text, UNKNOWN)
        for name, src in place_fields.items()
    }

    error_conditions = [
        *type_mismatch_exprs(air_fields | coord_fields | place_fields),
        *map(
            is_broken_section,
            ("list[0]", "list[0].components", "list[0].main", "coord"),
        ),
    ]
    placeholders = dict.fromkeys(exprs, "0") | dict.fromkeys(place_fields, "NULL")
    return _readings(payloads, messages.columns, exprs, error_conditions, placeholders)


def with_dead_letter(readings: DataFrame) -> DataFrame:
    """Replace `msg_value` and `problem` with a `dead_letter` struct, null for valid messages.

    The struct holds the message metadata, the failure reason and a preview of the payload.
    """
    dead_letter = (
        "struct(message_id, msg_time, msg_key, problem AS reason, "
        f"left(msg_value, {PREVIEW_LENGTH}) AS preview)"
    )
    annotated = readings.selectExpr(
        "*", f"if(isnull(problem), NULL, {dead_letter}) AS dead_letter"
    )
    return annotated.drop("msg_value", "problem")


def extract_dead_letters(df: DataFrame) -> DataFrame:
    """Return the non-null `dead_letter` structs, flattened into columns."""
    return df.where("dead_letter IS NOT NULL").select("dead_letter.*")


def placed_messages(
    messages: DataFrame,
    *,
    numbers: Mapping[str, str] | None = None,
    integers: Iterable[str] = (),
    texts: Iterable[str] = (),
) -> DataFrame:
    """Extract the given fields, without defaults, from messages that have a country and city.

    `numbers` maps column names to JSON paths; each column is null unless its path holds a number.
    The top-level keys in `integers` and `texts` are required; messages without them are dropped.
    """
    numbers = numbers or {}
    required = {name: field(name).text for name in (*PLACE_KEYS, *texts)}
    required |= {name: field(name).integer for name in integers}
    exprs = required | {name: field(path).number for name, path in numbers.items()}
    payloads = with_payload(messages, "msg_value", [*required, *numbers.values()])
    typed = with_values(payloads, exprs).select(*messages.columns, *exprs)
    return typed.dropna(subset=list(required))


def type_mismatch_exprs(fields: Mapping[str, Field]) -> list[str]:
    """Return a SQL predicate per column, true if it is null but its source field has a value."""
    return [f"(isnull(`{name}`) AND {src.has_value})" for name, src in fields.items()]


def _fields_from_paths(paths: Mapping[str, str]) -> dict[str, Field]:
    return {name: field(path) for name, path in paths.items()}


def _default_if_absent(src: Field, expr: str, default: str | int) -> str:
    return f"if({src.is_absent}, {default!r}, {expr})"


def _readings(
    payloads: DataFrame,
    passthrough_cols: list[str],
    exprs: Mapping[str, str],
    error_conditions: list[str],
    placeholders: Mapping[str, str],
) -> DataFrame:
    """Evaluate `exprs`, check `error_conditions` and fill invalid rows with `placeholders`."""
    problem = f"""
        CASE
            WHEN msg_value IS NULL OR msg_value = '' THEN 'empty'
            WHEN NOT is_json THEN 'malformed'
            WHEN NOT is_object THEN 'not_object'
            WHEN {" OR ".join(error_conditions)} THEN 'bad_field'
        END"""
    typed = with_values(payloads, {**exprs, "created_at": field("created_at").text})
    created_at = parse_time(
        F.expr("if(isnull(problem), created_at, NULL)"), padded=False
    )
    output_exprs = (
        f"if(isnull(problem), `{name}`, {placeholders[name]}) AS `{name}`"
        for name in exprs
    )
    return with_values(typed, {"problem": problem}).select(
        *passthrough_cols,
        *map(F.expr, output_exprs),
        created_at.alias("created_at"),
        "problem",
    )
