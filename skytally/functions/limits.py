"""Physically plausible ranges for validating stored measurements."""

from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from skytally.schemas import POLLUTANTS

# Inclusive (min, max) bounds for each column.
POSITION_LIMITS = {"lat": (-90, 90), "lon": (-180, 180)}
WEATHER_LIMITS = {
    "temperature": (-90, 60),
    "wind_speed": (0, 120),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "cloud_cover": (0, 100),
    "visibility": (0, inf),
    **POSITION_LIMITS,
}
AIR_LIMITS = {
    **dict.fromkeys(POLLUTANTS, (0, inf)),
    "source_aqi": (1, 5),
    **POSITION_LIMITS,
}

_LIMITS = WEATHER_LIMITS | AIR_LIMITS


def is_within_limits(col_name: str) -> Column:
    """Return whether the column is within its valid range, or null for null values."""
    low, high = _LIMITS[col_name]
    return col(col_name) >= low if high == inf else col(col_name).between(low, high)


def nullify_out_of_range(*col_names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces out-of-range values with null."""
    return {name: when(is_within_limits(name), col(name)) for name in col_names}
