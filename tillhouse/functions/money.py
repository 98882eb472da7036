"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition. Reports sum integer cents
instead, which is exact, independent of partitioning, and much cheaper than decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Return null for NaN or 64-bit overflow.

    Only amounts close to a half cent need the decimal cast to round correctly.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    decimal_rounded = (amount.try_cast("decimal(18,2)") * 100).cast("long")
    return when(F.abs(scaled - rounded) < 0.25, rounded.try_cast("long")).otherwise(
        decimal_rounded
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a currency amount."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def exact_sum(amount: Column) -> Column:
    """Return an order-independent decimal sum that preserves fractional cents."""
    return F.sum(amount.try_cast("decimal(28,8)"))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
