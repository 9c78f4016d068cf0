"""Column helpers for finiteness checks, durations, and number parsing and formatting."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    avg,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    sequence,
    try_divide,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60e6
# A plain cast would also accept NaN and Java literals such as 1d and 0x1p3.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"
INTEGER_PATTERN = r"^\s*([+-]?\d+)(\.0*)?\s*$"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. The result is never null."""
    return as_column(value).isNotNull() & (F.abs(value) < math.inf)


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def all_finite(values: Column | str) -> Column:
    """Check that every array element is finite. Unlike ``forall``, this supports codegen."""
    # array_contains returns null, not false, if there is no match and the array contains a null. NaN sorts highest.
    no_null_or_neg_inf = array_contains(values, -math.inf).eqNullSafe(False)
    return no_null_or_neg_inf & coalesce(array_max(values) < math.inf, lit(True))


def exact_mean(value: Column | str) -> Column:
    """Aggregate to the mean. Unlike ``avg``, this has no rounding error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def indices(length: Column | int) -> Column:
    """Return the array 0, 1, ..., length - 1, or an empty array if the length is not positive."""
    last_index = (lit(length) - 1).cast("int")
    return when(last_index >= 0, sequence(lit(0), last_index)).otherwise(
        array().cast("array<int>")
    )


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value so that ``low`` maps to 0 and ``high`` to 1. Return null if the bounds are equal."""
    return try_divide(value - low, high - low)


def linspace_point(low: Column, high: Column, index: Column, steps: int) -> Column:
    """Return point ``index`` of an evenly spaced grid starting at ``low``. The last point is exactly ``high``."""
    return when(index == steps, high).otherwise(low + (high - low) * index / steps)


def evaluate_polynomial(x: Column, coefficients: Iterable[Column | float]) -> Column:
    """Evaluate a polynomial using Horner's method, with coefficients ordered highest degree first."""
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, map(lit, coefficients)
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, with sub-second precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_MINUTE


def format_scientific(value: Column | str, decimals: int = 6) -> Column:
    """Format a value like ``1.234568e+04``, regardless of locale. Non-finite values become null."""
    # format_string rounds the shortest decimal representation; format_number uses the exact value, as C does.
    # However, format_number only rounds ties in whole numbers correctly if they have an integer type.
    number = finite(value)
    pattern = lit(f"0.{'0' * decimals}E00")
    integer = when((number % 1 == 0) & (number != 0), number.try_cast("bigint"))
    text = coalesce(
        *[
            call_function("format_number", candidate, pattern)
            for candidate in (integer, number)
        ]
    )
    return replace(replace(text, lit("E-"), lit("e-")), lit("E"), lit("e+"))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number or ``inf``, ignoring surrounding whitespace. Return null for anything else."""
    return when(
        as_column(text).rlike(NUMBER_PATTERN), as_column(text).try_cast("double")
    )


def parse_integer(text: Column | str, integer_type: str) -> Column:
    """Parse text like ``123``, ``123.0`` or ``1e3`` as an integer. Return null if it is fractional or overflows."""
    integer = regexp_extract(text, INTEGER_PATTERN, 1).try_cast(integer_type)
    number = parse_double(text)
    return coalesce(
        integer,
        when(
            (number % 1 == 0) & (F.abs(number) < 2.0**63), number.try_cast(integer_type)
        ),
    )
