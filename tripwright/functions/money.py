"""Money conversion: double dollars to exact ``decimal(10,2)`` cents, and exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
SUM_TYPE = "decimal(38,2)"


def round_half_away(value: Column) -> Column:
    """Round a double to the nearest integer, halves away from zero, on its exact binary value.

    ``value - floor(value)`` is exact in double arithmetic, so ties are detected
    exactly: ``100.49999999999999`` (which is what ``1.005 * 100`` gives) rounds
    to 100.  This stays in codegen, unlike ``round`` on doubles, which builds a
    ``BigDecimal`` for every value.
    """
    low = F.floor(value).cast("double")
    frac = value - low
    up = low + F.lit(1.0)
    return (
        F.when(frac > 0.5, up)
        .when(frac < 0.5, low)
        .when(value > 0, up)
        .otherwise(low)
    )


def round_to(value: Column, places: int) -> Column:
    """``value`` rounded to ``places`` decimals: scaled, rounded half away from zero, scaled back."""
    scale = float(10**places)
    return round_half_away(value * F.lit(scale)) / F.lit(scale)


def to_money(amount: Column) -> Column:
    """Dollars as a double, times 100, rounded half away from zero to whole cents.

    ``1.005 * 100`` is ``100.49999999999999`` in double, so 1.005 becomes 1.00, as
    a double-precision pipeline gives.  Cents are scaled back with compact
    (long-backed) decimal arithmetic; overflow of ``decimal(10,2)`` raises under
    ANSI mode instead of turning into NULL.
    """
    cents = round_half_away(amount.cast("double") * F.lit(100.0)).cast("decimal(12,0)")
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def money_sum(amount: Column) -> Column:
    """Exact sum of a money column as ``decimal(38,2)``; NULLs skipped."""
    return F.sum(amount).cast(SUM_TYPE)


def money_mean(amount: Column) -> Column:
    """Mean of a money column as a double: exact sum divided by the count."""
    return F.sum(amount).cast("double") / F.count(amount)
