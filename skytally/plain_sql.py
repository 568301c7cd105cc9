"""SQL expression builders shared by the `*_sql` modules.

Those modules are DuckDB reference implementations of the Spark queries, run over views named
after the input tables. They favor clarity over scalability, share only the AQI bands with the
Spark code, and are used by the tests to cross-check its results.
"""

from collections.abc import Iterable

from skytally.functions.air_index import BREAKPOINTS, INDEX_RANGES

POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
INDEXED_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3")
WEATHER_DECIMALS = ("temperature", "feels_like_temp", "wind_speed")
WEATHER_INTEGERS = ("humidity", "pressure", "cloud_cover", "visibility")

HAS_PLACE_AND_TIME = (
    "country IS NOT NULL AND city IS NOT NULL AND created_at IS NOT NULL"
)
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"

_BAND_UNIT_CONVERSIONS = {"no2": "(no2 * 24.45 / 46)", "o3": "(o3 * 24.45 / 48)"}


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for `@` in the template and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def both(stage: str, label_column: str = "topic") -> str:
    return f"""(
        SELECT 'weather' AS {label_column}, * FROM weather_{stage}
        UNION ALL BY NAME
        SELECT 'air' AS {label_column}, * FROM air_{stage}
    )"""


def window(minutes: int, time_column: str = "msg_time") -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTES, {time_column}, TIMESTAMP '1970-01-01')"


def to_decimal(value: str) -> str:
    return f"({value})::DECIMAL(28, 9)"


def exact_mean(value: str) -> str:
    return f"({_sum_billionths(value)} / nullif(count({value}) * 1e9, 0))"


def rounded_mean(value: str) -> str:
    """Return SQL for the exact mean, rounded half to even to two decimal places."""
    total = f"abs({_sum_billionths(value)})"
    divisor = f"nullif(count({value}) * 10000000, 0)"
    rounds_up = f"2 * ({total} % {divisor}) + {total} // {divisor} % 2 > {divisor}"
    return f"(sign({_sum_billionths(value)}) * ({total} // {divisor} + ({rounds_up})::INT) / 100)"


def to_band_units(pollutant: str) -> str:
    return _BAND_UNIT_CONVERSIONS.get(pollutant, pollutant)


def sub_index(pollutant: str) -> str:
    concentration = to_band_units(pollutant)
    cases = []
    for (low, high), (index_low, index_high) in zip(
        BREAKPOINTS[pollutant], INDEX_RANGES
    ):
        interpolated = f"({index_high} - {index_low}) / ({high}::DOUBLE - {low}) * ({concentration} - {low}) + {index_low}"
        cases.append(
            f"WHEN {concentration} BETWEEN {low} AND {high} THEN {interpolated}"
        )
    return f"CASE {' '.join(cases)} END"


AIR_INDEX = f"nullif(greatest({', '.join(map(sub_index, INDEXED_POLLUTANTS))}), 0)"


def level(index: str) -> str:
    upper_bounds = (high for _, high in INDEX_RANGES)
    cases = (
        f"WHEN round({index}) <= {high} THEN {n}"
        for n, high in enumerate(upper_bounds, start=1)
    )
    return f"CASE {' '.join(cases)} END"


def with_parsed_json(table: str, column: str = "msg_value") -> str:
    """Return a subquery that adds `is_json` and, for strictly valid JSON objects, `doc`.

    DuckDB accepts NaN, trailing commas and duplicate keys, so these are rejected explicitly.
    """
    masked_json = rf"""regexp_replace({column}, '"(\\.|[^"\\])*"', '0', 'g')"""
    return rf"""(
        SELECT *, CASE WHEN is_json AND json_type(lenient) = 'OBJECT' THEN lenient END AS doc
        FROM (
            SELECT *,
                lenient IS NOT NULL
                AND NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[\]}}]')
                AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(lenient))
                AS is_json
            FROM (SELECT *, if(json_valid({column}), {column}, NULL)::JSON AS lenient FROM {table})
        )
    )"""


def kind(path: str) -> str:
    """Return SQL for the JSON type at `path` in `doc`, or 'ABSENT' if the path is missing."""
    return f"coalesce(json_type(doc, '$.{path}'), 'ABSENT')"


def text(path: str) -> str:
    return f"if({kind(path)} = 'VARCHAR', doc ->> '$.{path}', NULL)"


def number(path: str) -> str:
    value = f"try_cast(doc ->> '$.{path}' AS DOUBLE)"
    is_number = f"{kind(path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number} AND isfinite({value}), {value}, NULL)"


def integer(path: str, width: str = "BIGINT") -> str:
    value = f"try_cast(doc ->> '$.{path}' AS {width})"
    return f"if({kind(path)} IN ('BIGINT', 'UBIGINT'), {value}, NULL)"


def parse_timestamp(path: str, digit_pattern: str) -> str:
    """Return SQL to parse a timestamp with a four-digit year and other fields matching `digit_pattern`."""
    pattern = rf"'\d{{4}}-{digit_pattern}-{digit_pattern} {digit_pattern}:{digit_pattern}:{digit_pattern}'"
    timestamp = f"try_strptime({text(path)}, {TIME_FORMAT})"
    return f"if(regexp_full_match({text(path)}, {pattern}) AND year({timestamp}) > 0, {timestamp}, NULL)"


def with_place(table: str, *extra_columns: str) -> str:
    """Return a subquery of messages with a country and city, adding `extra_columns` from `doc`."""
    place_columns = f"{text('country')} AS country, {text('city')} AS city"
    return f"""(
        FROM (SELECT *, {", ".join((place_columns, *extra_columns))} FROM {with_parsed_json(table)})
        WHERE country IS NOT NULL AND city IS NOT NULL
    )"""


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two rows with `latitude` and `longitude`."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.latitude - {right}.latitude) / 2) ^ 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * sin(radians({left}.longitude - {right}.longitude) / 2) ^ 2
    ))))"""


LOCATED_CITIES = "(FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"


def _sum_billionths(value: str) -> str:
    return f"sum(({to_decimal(value)} * 1000000000)::HUGEINT)"
