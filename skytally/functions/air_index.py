"""Air quality index (AQI): the maximum of four piecewise linear pollutant sub-indices.

The expressions are built as SQL strings so that the DataFrame functions and the SQL functions
from `register_sql_functions` share one definition.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# US EPA breakpoints. A pollutant's nth inclusive range maps to the nth index range. Particulates
# are in micrograms per cubic metre and gases in parts per billion. There are gaps between ranges.
INDEX_RANGES = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))
BREAKPOINTS = {
    "pm2_5": (
        (0, 12),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 500.4),
    ),
    "pm10": ((0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)),
    "no2": ((0, 53), (54, 100), (101, 360), (361, 649), (650, 1249), (1250, 2049)),
    "o3": ((0, 54), (55, 70), (71, 85), (86, 105), (106, 200)),
}
# Molar volume of air at 25 degrees Celsius (L/mol) and molar mass of each gas (g/mol).
MOLAR_VOLUME = 24.45
MOLAR_MASS = {"no2": 46, "o3": 48}

INDEXED_POLLUTANTS = tuple(BREAKPOINTS)
UNHEALTHY_PM2_5 = BREAKPOINTS["pm2_5"][1][1]


def _breakpoint_units_sql(pollutant: str) -> str:
    if pollutant in MOLAR_MASS:
        return f"({pollutant} * {MOLAR_VOLUME}D / {MOLAR_MASS[pollutant]}D)"
    return pollutant


def _between_sql(expr: str, low: float, high: float) -> str:
    return f"{expr} >= {low}D AND {expr} <= {high}D"


def _sub_index_sql(pollutant: str) -> str:
    concentration = _breakpoint_units_sql(pollutant)
    when_clauses = (
        f"WHEN {_between_sql(concentration, low, high)} "
        f"THEN {(aqi_high - aqi_low) / (high - low)!r}D * ({concentration} - {low}D) + {aqi_low}D"
        for (low, high), (aqi_low, aqi_high) in zip(
            BREAKPOINTS[pollutant], INDEX_RANGES
        )
    )
    return f"CASE {' '.join(when_clauses)} END"


def _index_sql(keep_zero: bool) -> str:
    max_sub_index = f"greatest({', '.join(map(_sub_index_sql, INDEXED_POLLUTANTS))})"
    return max_sub_index if keep_zero else f"nullif({max_sub_index}, 0D)"


def to_breakpoint_units(pollutant: str) -> Column:
    """Convert the pollutant column from micrograms per cubic metre to its breakpoint units."""
    return F.expr(_breakpoint_units_sql(pollutant))


def is_in_breakpoint_range(pollutant: str) -> Column:
    """Return whether the pollutant concentration falls in one of its breakpoint ranges."""
    concentration = _breakpoint_units_sql(pollutant)
    return F.expr(
        " OR ".join(
            _between_sql(concentration, *bounds) for bounds in BREAKPOINTS[pollutant]
        )
    )


def sub_index(pollutant: str) -> Column:
    """Return the pollutant's unrounded sub-index, or null outside all breakpoint ranges."""
    return F.expr(_sub_index_sql(pollutant))


def air_index(*, keep_zero: bool = False) -> Column:
    """Return the maximum sub-index across the pm2_5, pm10, no2 and o3 columns.

    All-zero rows are placeholders for invalid messages rather than perfectly clean air, so an
    index of 0 becomes null unless `keep_zero` is set.
    """
    return F.expr(_index_sql(keep_zero))


def index_level(aqi: Column) -> Column:
    """Return the AQI category (1 to 6), or null if `aqi` is null.

    Thresholds sit midway between adjacent ranges so that rounding error cannot change the category.
    """
    return sum(
        ((aqi > high + 0.5).cast("int") for _, high in INDEX_RANGES[:-1]), lit(1)
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Define `air_index(pm2_5, pm10, no2, o3)` and `pm2_5_index(value)` and its kin for SQL."""
    functions = {
        f"{name}_index": ((name,), _sub_index_sql(name)) for name in INDEXED_POLLUTANTS
    }
    functions["air_index"] = (INDEXED_POLLUTANTS, _index_sql(keep_zero=False))
    for name, (parameters, body) in functions.items():
        signature = ", ".join(f"{parameter} DOUBLE" for parameter in parameters)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS DOUBLE RETURN {body}"
        )
