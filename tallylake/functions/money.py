"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
_CENT = Decimal("0.01")


def to_money(amount: Column) -> Column:
    """Cast a double to ``MONEY``, rounding half away from zero (1.005 becomes 1.01). Return null on overflow."""
    return amount.try_cast(MONEY)


def total_or_zero(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with zero."""
    return F.coalesce(amount.cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL))


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, before discounts."""
    return (quantity * unit_price).cast(MONEY_TOTAL)


def average_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, half away from zero, or null if the count is zero.

    Decimal division first rounds to six places, so double rounding can push a quotient just under half a cent up to
    the next cent. Subtracting the remainder first makes the division exact for any count.
    """
    adjusted_total = F.abs(total) + count * F.lit(_CENT / 2)
    abs_average = F.try_divide(
        adjusted_total - F.try_mod(adjusted_total, count * F.lit(_CENT)), count
    )
    return F.when(total < 0, -abs_average).otherwise(abs_average).cast(MONEY_TOTAL)
