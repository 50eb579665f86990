"""Boolean helpers for combining conditions and handling SQL three-valued logic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_null(*column_names: str) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(col(name).isNull() for name in column_names)
