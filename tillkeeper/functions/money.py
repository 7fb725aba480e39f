"""Exact decimal arithmetic. Every result is rounded once using HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"
PERCENT = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the aggregate sum of `amount`, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def average(total: Column, count: Column) -> Column:
    """Return `total / count` cast to `MONEY`, or null if `count` is null or 0."""
    return _safe_divide(total, count).cast(MONEY)


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` to two decimal places, or null if `total` is null or 0."""
    return (_safe_divide(part, total) * 100).cast(PERCENT)


def scale_money(amount: Column, factor: Decimal) -> Column:
    """Return `amount * factor` cast to `MONEY`."""
    return F.round(amount * F.lit(factor), 4).cast(MONEY)


def change_exceeds(old: Column, new: Column, threshold: Decimal) -> Column:
    """Return true if `old` is positive and the absolute relative change exceeds `threshold`."""
    return F.coalesce(
        (old > 0) & (F.abs(new - old) > old * F.lit(threshold)), F.lit(False)
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    # A decimal quotient is rounded to fit 38 digits, and double rounding can change the last digit.
    # Subtracting the remainder first makes the quotient exact at five decimal places.
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.00001")))
    return F.round(F.try_divide(dividend - remainder, divisor), 4)
