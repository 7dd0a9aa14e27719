"""Sums and order-line amounts that treat null as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return null_to_zero(F.sum(value))


def net_amount(
    price: Column | str, quantity: Column | str, discount: Column | str
) -> Column:
    """Compute `price * quantity * (1 - discount)`, where `discount` is a fraction."""
    return null_to_zero(price) * null_to_zero(quantity) * (1 - null_to_zero(discount))


def exact_net_amount(price: str, quantity: str, discount: str) -> Column:
    """Compute `net_amount` as a decimal, so that ranking ties don't depend on summation order."""
    return net_amount(
        F.col(price).cast(MONEY_TYPE), quantity, F.col(discount).cast(MONEY_TYPE)
    )
