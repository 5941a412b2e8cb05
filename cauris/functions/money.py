"""Exact decimal arithmetic. Each result is rounded once to nine decimals, half away from zero.

By default, Spark reduces the product or quotient of two decimal(38,9) values to a scale of six.
Computing at a higher scale and casting back would cause double rounding. Instead, each operand's
precision is narrowed just enough for Spark's result type to be decimal(38,9), which has 29
integer digits. Amounts up to 10^15, totals up to 10^20 and rates up to 10^10 fit. An operand that
does not fit raises an overflow error in ANSI mode, which this library enables on any table read.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cauris.functions.columns import ColumnLike, as_column
from cauris.schemas import MONEY

Operand = ColumnLike | Decimal | int

_WHOLE_DIGITS = MONEY.precision - MONEY.scale
_RATE_WHOLE_DIGITS = 10
_COUNT_DIGITS = 13


def _narrow_precision(value: ColumnLike, integer_digits: int) -> Column:
    return as_column(value).cast(DecimalType(integer_digits + MONEY.scale, MONEY.scale))


def _count_digits(constant: Decimal | int) -> tuple[int, int]:
    """Return the number of digits before and after a constant's decimal point."""
    _, digits, exponent = Decimal(constant).as_tuple()
    return max(len(digits) + exponent, 0), max(-exponent, 0)


def total(left: ColumnLike, right: ColumnLike) -> Column:
    """Return `left + right`, preserving all nine decimal places."""
    return (
        _narrow_precision(left, _WHOLE_DIGITS - 1)
        + _narrow_precision(right, _WHOLE_DIGITS - 1)
    ).cast(MONEY)


def difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Return `left - right`, preserving all nine decimal places."""
    return (
        _narrow_precision(left, _WHOLE_DIGITS - 1)
        - _narrow_precision(right, _WHOLE_DIGITS - 1)
    ).cast(MONEY)


def multiply(amount: ColumnLike, factor: Operand) -> Column:
    """Return `amount * factor`, where the factor is a constant or a rate column."""
    if isinstance(factor, Decimal | int):
        integer_digits, scale = _count_digits(factor)
        factor = F.lit(Decimal(factor)).cast(DecimalType(integer_digits + scale, scale))
    else:
        integer_digits = _RATE_WHOLE_DIGITS
        factor = _narrow_precision(factor, integer_digits)
    return (
        _narrow_precision(amount, _WHOLE_DIGITS - 1 - integer_digits) * factor
    ).cast(MONEY)


def multiply_by_count(amount: ColumnLike, count: ColumnLike) -> Column:
    """Return `amount * count`, where `count` is a row count."""
    decimal_count = as_column(count).cast(DecimalType(_COUNT_DIGITS, 0))
    return (
        _narrow_precision(amount, _WHOLE_DIGITS - 1 - _COUNT_DIGITS) * decimal_count
    ).cast(MONEY)


def _divide(numerator: ColumnLike, divisor: Column, divisor_scale: int) -> Column:
    return F.try_divide(
        _narrow_precision(numerator, _WHOLE_DIGITS - divisor_scale),
        divisor.cast(DecimalType(MONEY.precision, divisor_scale)),
    ).cast(MONEY)


def divide(numerator: ColumnLike, divisor: Operand) -> Column:
    """Return `numerator / divisor`, or null if the divisor is zero."""
    if isinstance(divisor, Decimal | int):
        return _divide(numerator, F.lit(Decimal(divisor)), _count_digits(divisor)[1])
    return _divide(numerator, as_column(divisor), MONEY.scale)


def percentage(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Return `(numerator / divisor) * 100`, or null if the divisor is zero."""
    return multiply(divide(numerator, divisor), 100)


def mean(value: ColumnLike) -> Column:
    """Aggregate to the mean of the non-null values, or null if there are none."""
    return _divide(F.sum(value), F.count(value), 0)


def round_to(value: ColumnLike, scale: int) -> Column:
    """Round the value to decimal(38, `scale`) for presentation."""
    return as_column(value).cast(DecimalType(MONEY.precision, scale))


def zero_if_null(value: ColumnLike) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(as_column(value).cast(MONEY), F.lit(0).cast(MONEY))


def ratio(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Return `numerator / divisor` as an unrounded double, or null if the divisor is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(divisor).cast("double")
    )


def rate_ratio(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the ratio of two rates as a double, with identical results for equal fractions.

    Rates are first scaled to integers, which doubles represent exactly, so ties are preserved.
    """
    scale_factor = 10**MONEY.scale
    return ratio(multiply(numerator, scale_factor), multiply(divisor, scale_factor))
