"""Exact decimal arithmetic for measures and averages.

Spark averages integers as doubles and rounds a decimal average at four extra places before any
later rounding, so ``round(avg(x), 1)`` can land on the wrong side of a half. These helpers keep
sums exact and round a quotient once, half away from zero, using only decimal arithmetic that
whole-stage code generation compiles.

Precisions are chosen so that no intermediate product needs more than 38 digits: Spark would
otherwise cut the scale of the result and round it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MAX_PRECISION = 38
# Digits kept for a sum before it is scaled for rounding; leaves room for a factor up to 10^7.
SUM_PRECISION = 30


def to_decimal(col: Column | str, scale: int, precision: int = MAX_PRECISION) -> Column:
    """Cast to a decimal, rounding half away from zero to ``scale`` places.

    A double is converted through its shortest decimal text, so 1.005 becomes 1.01. Under ANSI
    mode a value that does not fit raises an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, scale))


def _decimal_literal(value: int) -> Column:
    digits = len(str(abs(value)))
    return F.lit(Decimal(value)).cast(DecimalType(digits, 0))


def exact_sum(col: Column | str, scale: int) -> Column:
    """Sum as a decimal(38, scale): no double rounding, no lost cents."""
    return F.sum(to_decimal(col, scale)).cast(DecimalType(MAX_PRECISION, scale))


def rounded_ratio(numerator: Column, denominator: Column, places: int, scale: int, times: int = 1) -> Column:
    """``numerator * times / denominator`` rounded half away from zero to ``places``, exactly.

    ``numerator`` is a decimal with ``scale`` places (an integer has scale 0) and ``denominator``
    a non-negative integer count. The integer part of the scaled quotient comes from an exact
    remainder and the half test compares twice the remainder with the divisor, so no intermediate
    value is rounded. The result is NULL when either side is NULL or the count is 0.
    """
    factor = times * 10**places
    scaled = F.abs(numerator.cast(DecimalType(SUM_PRECISION, scale))) * _decimal_literal(factor)
    divisor = denominator.cast(DecimalType(20, 0))
    remainder = scaled % divisor
    whole = (scaled - remainder) / divisor
    step = F.when(remainder * 2 >= divisor, F.lit(1)).otherwise(F.lit(0))
    magnitude = (whole + step) / _decimal_literal(10**places)
    signed = F.when(numerator < 0, -magnitude).otherwise(magnitude)
    return F.when(denominator > 0, signed.cast(DecimalType(MAX_PRECISION, places)))


def exact_mean(col: Column | str, scale: int, places: int, times: int = 1) -> Column:
    """Mean of the non-NULL values times ``times``, rounded half away from zero to ``places``.

    ``scale`` is the number of decimal places the values carry (0 for integers); doubles are first
    cast to that many places. This is the warehouse's only averaging rule: an exact sum divided by
    the count of non-NULL values.
    """
    value = to_decimal(col, scale)
    return rounded_ratio(F.sum(value), F.count(value), places, scale, times)
