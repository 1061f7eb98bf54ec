"""Exact money measures of a sale line.

All arithmetic stays in decimals: ``quantity * price * (100 - d) * 0.01`` is
exact at decimal(37,9), and rounding is half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schema import MONEY, SOUL_PRICE_USD

_HUNDRED = Decimal("100")
_CENT = Decimal("0.01")


def discount_or_zero(discount: Column) -> Column:
    return F.coalesce(discount, F.lit(Decimal("0.00")).cast("decimal(5,2)"))


def fraction_or_zero(fraction: Column) -> Column:
    return F.coalesce(fraction, F.lit(Decimal("0.0000")).cast("decimal(5,4)"))


def gross_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Unrounded discounted line value."""
    return quantity * unit_price * (F.lit(_HUNDRED) - discount_or_zero(discount)) * F.lit(_CENT)


def gross_cost(quantity: Column, unit_cost: Column) -> Column:
    return quantity * unit_cost


def to_money(x: Column) -> Column:
    """Round to cents, half away from zero, as money; NULL for an amount too large to be money."""
    return F.round(x, 2).try_cast(MONEY)


def line_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    return to_money(gross_revenue(quantity, unit_price, discount))


def soul_equivalent(fraction: Column) -> Column:
    return to_money(fraction_or_zero(fraction) * F.lit(Decimal(SOUL_PRICE_USD)))
