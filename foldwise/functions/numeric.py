"""Scalar expressions for numeric and timestamp columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare computed values at this many decimals so that summation order cannot break ties.
TIE_DECIMALS = 9

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` so that floating-point error does not break ties."""
    return F.round(value, TIE_DECIMALS)


def recode(condition: Column, true_value, false_value) -> Column:
    """Map a boolean ``condition`` to ``true_value`` or ``false_value``, preserving nulls."""
    return F.when(condition, true_value).when(~condition, false_value)


def percent_caption(share: Column) -> Column:
    """Format a fraction as a percentage such as ``94.50 %``, rounding half to even."""
    percent = F.bround(share.cast(f"decimal(18,{TIE_DECIMALS})") * 100, 2)
    return F.concat(percent.cast("string"), F.lit(" %"))


def power_of_ten_floor(count: Column) -> Column:
    """Round a positive integer down to the nearest power of ten."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), "0").cast("bigint")


def epoch_seconds(instant: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for pre-1970 timestamps."""
    return _floor_divide(F.unix_micros(instant), _MICROS_PER_SECOND)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(_floor_divide(F.unix_micros(instant), _MICROS_PER_DAY))


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
