"""Strict, typed access to the fields of JSON payloads.

`from_json` returns null for missing keys, explicit nulls and type mismatches alike, but the feeds
handle each differently. Payloads are parsed into variants to preserve the distinction.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skytally.operators.tuning import with_values

_FIRST_ELEMENT = "[0]"


def with_payload(df: DataFrame, json_col: str, paths: Iterable[str] = ()) -> DataFrame:
    """Parse the JSON in `json_col` once, and make `paths` accessible through `field`.

    Paths look like 'main.temp' or 'list[0].main.aqi'. The result also has the columns
    `is_json` and `is_object`. NaN, duplicate keys and trailing text make a payload invalid.
    """
    # Spark's parser stops at the end of the first value. To detect trailing text, parse
    # `[payload, sentinel]` and check that the sentinel is the second element.
    sentinel = f"string(xxhash64({json_col}))"
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', {sentinel}, ']'))"
    is_json = f"to_json(try_variant_get(sealed, '$[1]')) <=> {sentinel}"
    schema = _layout([path.split(".") for path in paths])
    fields = f"if({is_json}, try_variant_get(sealed, '$[0]', '{schema}'), NULL)"
    parsed = with_values(df, {"sealed": wrapped})
    parsed = with_values(parsed, {"is_json": is_json, "fields": fields})
    return parsed.selectExpr("*", "fields IS NOT NULL AS is_object")


def _layout(paths: list[list[str]]) -> str:
    """Build a DDL struct schema with a variant leaf for each path."""
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        child_paths = [
            path[1:] for path in paths if path[0] == segment and len(path) > 1
        ]
        field_type = _layout(child_paths) if child_paths else "variant"
        if segment.endswith(_FIRST_ELEMENT):
            field_type = f"array<{field_type}>"
        fields.append(f"`{segment.removesuffix(_FIRST_ELEMENT)}`: {field_type}")
    return f"struct<{', '.join(fields)}>"


@dataclass(frozen=True)
class Field:
    """A payload field, with accessors that return SQL expressions.

    Each typed accessor evaluates to null unless the value has the matching JSON type.
    """

    sql: str

    def or_else(self, other: "Field") -> "Field":
        """Return a field that falls back to `other` when this one is missing."""
        return Field(f"coalesce({self.sql}, {other.sql})")

    @property
    def is_absent(self) -> str:
        return f"isnull({self.sql})"

    @property
    def has_value(self) -> str:
        """Whether the field is present and not null."""
        return f"nvl(to_json({self.sql}) != 'null', false)"

    @property
    def text(self) -> str:
        return f"if(schema_of_variant({self.sql}) = 'STRING', string({self.sql}), NULL)"

    @property
    def number(self) -> str:
        """A JSON number that fits in a double. Numeric strings stay quoted, so they yield null."""
        return f"try_cast(replace(to_json({self.sql}), 'Infinity') AS double)"

    @property
    def integer(self) -> str:
        """A 64-bit JSON integer, written without a fraction or exponent."""
        return f"if(schema_of_variant({self.sql}) = 'BIGINT', bigint(to_json({self.sql})), NULL)"

    @property
    def truncated(self) -> str:
        """A 32-bit integer, from a number truncated toward zero or from an integer string."""
        digits = rf"""regexp_extract(to_json({self.sql}), r'\A"([+-]?\d+)"\z')"""
        return f"try_cast(coalesce({self.number}, try_cast({digits} AS double)) AS int)"


def field(path: str) -> Field:
    """Return the field at one of the paths passed to `with_payload`."""
    sql = "fields"
    for segment in path.split("."):
        sql = f"{sql}.`{segment.removesuffix(_FIRST_ELEMENT)}`"
        if segment.endswith(_FIRST_ELEMENT):
            sql = f"get({sql}, 0)"
    return Field(sql)


def is_broken_section(path: str) -> str:
    """Return a SQL predicate for a parent key that is present but does not resolve to an object."""
    key = path.removesuffix(_FIRST_ELEMENT)
    return f"({field(path).is_absent} AND isnotnull(try_variant_get(sealed, '$[0].{key}')))"
