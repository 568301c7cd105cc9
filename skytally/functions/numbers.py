"""Rounding and means whose results do not depend on the order or partitioning of rows.

Readings are decimal numbers stored as doubles. Each is treated as the shortest decimal that
round-trips to its double, to 18 decimal places. Its digits are split into groups and summed as
integers, which is exact and much faster than summing Spark's decimal type.

String operands are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod, struct, try_sum

_DECIMAL = "decimal(37, 18)"
_DECIMAL_LIMIT = "1e19D"

# Veltkamp constant: splits a double into high and low parts whose products with 100 are exact.
_SPLITTER = 2**27 + 1
_MAX_ROUNDABLE_VALUE = 2**52 // 100


def truncate_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero, without casting to double."""
    return call_function("div", dividend, divisor)


def floor_divide(dividend: Column, divisor: int) -> Column:
    divisor_col = lit(divisor)
    return truncate_divide(dividend - pmod(dividend, divisor_col), divisor_col)


def round_double(value: str) -> Column:
    """Round the exact binary value of a double to two decimal places.

    For example, 2.675 is stored as a slightly smaller value and rounds to 2.67. Spark's `round`
    and `bround` use the shortest decimal representation instead and return 2.68.
    Scaling by 100 can turn a near tie into an exact tie, so the product's rounding error
    (Dekker, 1971) is used to determine the correct rounding direction.
    """
    value = f"({value})"
    scaled = f"{value} * 100"
    split_product = f"{value} * {_SPLITTER}"
    high_part = f"({split_product} - ({split_product} - {value}))"
    error = f"{high_part} * 100 - {scaled} + ({value} - {high_part}) * 100"
    tie_correction = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, sign({error}) * 0.5D, 0D)"
    )
    rounded = f"rint({scaled} + {tie_correction}) / 100"
    return expr(f"if(abs({value}) < {_MAX_ROUNDABLE_VALUE}, {rounded}, {value})")


def exact_difference(minuend: str, subtrahend: str) -> Column:
    """Subtract using decimal arithmetic, so that 20.1 - 10.1 is exactly 10."""
    exact = f"double({_to_decimal_sql(minuend)} - {_to_decimal_sql(subtrahend)})"
    return expr(f"coalesce({exact}, ({minuend}) - ({subtrahend}))")


def exact_midpoint(low: str, high: str) -> Column:
    return exact_difference(low, f"-({high})") / 2


def exact_mean(value: str, places: int | None = None) -> Column:
    """Aggregate: compute the mean of the non-null values using exact decimal summation.

    If `places` is given, the result is rounded half to even. The mean of two readings is a tie
    half of the time, and summing doubles would let floating-point error break those ties.

    Values of magnitude 1e19 or more overflow the decimal type and are summed separately as doubles.
    """
    return finalize_mean(_total(value), places)


def exact_mean_state(value: str) -> Column:
    """Aggregate: return the sum and count for `exact_mean` as a struct that can be persisted."""
    return expr(_total(value))


def merge_mean_states(states: str) -> Column:
    """Aggregate: merge a column of `exact_mean_state` structs into a single state."""
    fields = (*_digit_groups_sql(states), "huge", "n")
    return struct(*(try_sum(col(states)[field]).alias(field) for field in fields))


def finalize_mean(state: str, places: int | None = None) -> Column:
    """Compute the `exact_mean` from an `exact_mean_state` struct."""
    # Divide the billions first, so that the remainder of any sum fits in a decimal.
    fraction_terms = (
        f"cast(cast(s.to_place_{scale} AS decimal(19)) * 1e-{scale}BD AS decimal(19, {scale})) + "
        for scale in (18, 12, 6)
    )
    remainder = f"({''.join(fraction_terms)}try_cast(s.billions % s.n * 1e9BD + s.units AS decimal(19)))"
    if places is None:
        remainder_mean = f"{remainder} / s.n"
    else:
        steps = _round_half_even_sql(remainder, half_step=f"s.n * 5e-{places + 1}BD")
        remainder_mean = f"bigint({steps}) * 1e-{places}BD"
    quotient = "cast(s.billions div s.n * 1e9BD AS decimal(19))"
    mean = f"double({quotient} + cast({remainder_mean} AS decimal(28, 18)))"
    if places is not None and places < 6:
        # Fast path: skip slow decimal division if the sum is whole millionths and fits in a bigint.
        is_compact = "s.billions = 0 AND s.to_place_12 = 0 AND s.to_place_18 = 0"
        millionths = "s.units * 1000000 + s.to_place_6"
        steps = _round_half_even_sql(
            millionths, half_step=f"s.n * {5 * 10 ** (5 - places)}"
        )
        mean = (
            f"if({is_compact} AND abs(s.units) < 1e12D, {steps} / {10**places}, {mean})"
        )
    # Bind the state to a lambda variable so the query plan does not repeat the sums at each use.
    return expr(
        f"transform(array({state}), s -> if(s.n > 0, {mean} + s.huge / s.n, NULL))[0]"
    )


def deviation(value: str) -> Column:
    """Aggregate: compute the population standard deviation, exactly 0 if all values are equal."""
    return expr(f"if(min({value}) < max({value}), stddev_pop({value}), 0D)")


def _round_half_even_sql(value: str, half_step: str) -> str:
    """Build SQL that rounds `value / (2 * half_step)` to the nearest integer, half to even."""
    # The remainder after dividing by `half_step` only determines which side of a tie the value is on.
    return (
        f"rint(({value}) div ({half_step}) / 2 + sign(({value}) % ({half_step})) / 4)"
    )


def _total(value: str) -> str:
    sums = [
        f"try_sum({digits}) AS {name}"
        for name, digits in _digit_groups_sql(value).items()
    ]
    sums.append(f"sum(if(abs({value}) < {_DECIMAL_LIMIT}, 0D, {value})) AS huge")
    return f"struct({', '.join(sums)}, count({value}) AS n)"


def _to_decimal_sql(value: str) -> str:
    return f"try_cast(double({value}) AS {_DECIMAL})"


def _digit_groups_sql(value: str) -> dict[str, str]:
    """Build SQL expressions that split a value into digit groups, each with the value's sign.

    The groups are billions, units below one billion, and three groups of six decimal places.
    Casting a double to decimal goes through a string, so values that are whole millionths take a
    fast path that produces the same digits without the cast.
    """
    decimal = _to_decimal_sql(value)
    millionths = f"rint(({value}) * 1e6D)"
    is_compact = f"{millionths} % 1e15D / 1e6D = ({value})"
    group_exprs = {
        "billions": ("0L", "div 1e9BD"),
        "units": (f"bigint({value})", "% 1e9BD div 1BD"),
        "to_place_6": (f"bigint({millionths}) % 1000000L", "% 1BD div 1e-6BD"),
        "to_place_12": ("0L", "% 1e-6BD div 1e-12BD"),
        "to_place_18": ("0L", "% 1e-12BD div 1e-18BD"),
    }
    return {
        name: f"if({is_compact}, {fast_expr}, coalesce({decimal} {decimal_ops}, 0L))"
        for name, (fast_expr, decimal_ops) in group_exprs.items()
    }
