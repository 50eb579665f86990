"""Exact decimal arithmetic for monetary amounts. Results round half up to two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(5, 2)


def divide_by_count(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count``; return null if the count is zero."""
    return F.round(try_divide(total, count), 2).cast(TOTAL)


def apply_discount(amount: Column, percent: Column) -> Column:
    """Apply a percentage discount to ``amount``; return null on decimal overflow."""
    return F.round(amount * (100 - percent) / 100, 2).try_cast(AMOUNT)
