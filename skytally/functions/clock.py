"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's built-in `date_trunc`, `date_format` and `unix_timestamp` convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These functions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    substring_index,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from skytally.functions.numbers import floor_divide, truncate_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Minimum and maximum Unix time, in seconds, with a four-digit year.
FOUR_DIGIT_YEAR_EPOCH_RANGE = (-30_610_224_000, 253_402_300_799)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: Column) -> Column:
    """Convert `timestamp` to microseconds since 1970-01-01 00:00:00."""
    return truncate_divide(timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def from_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to TIMESTAMP_NTZ, returning null on overflow."""
    return from_micros(try_multiply(seconds, lit(SECOND)))


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing `timestamp`."""
    return floor_divide(to_micros(timestamp), period_micros)


def period_start(period_index: Column, period_micros: int) -> Column:
    return from_micros(period_index * period_micros)


def floor_time(timestamp: Column, period_micros: int) -> Column:
    return period_start(period_number(timestamp, period_micros), period_micros)


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the time-zone-aware timestamp that watermarks require."""
    return timestamp_micros(to_micros(utc_time))


def from_instant(instant: Column) -> Column:
    return from_micros(unix_micros(instant))


def local_time(unix_seconds: Column, utc_offset: Column) -> Column:
    """Return local time at `utc_offset` seconds east of UTC, or null outside years 1000 to 9999."""
    local_seconds = try_add(unix_seconds, utc_offset)
    return when(
        local_seconds.between(*FOUR_DIGIT_YEAR_EPOCH_RANGE), from_seconds(local_seconds)
    )


def format_time(timestamp: Column) -> Column:
    """Format `timestamp` as 'yyyy-MM-dd HH:mm:ss'."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_time(text: Column, *, padded: bool) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss', returning null for other formats and invalid dates.

    If `padded` is false, every field after the year may also be a single digit.
    """
    field = r"\d\d" if padded else r"\d\d?"
    pattern = rf"\A(?!0000)\d{{4}}-{field}-{field} {field}:{field}:{field}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
