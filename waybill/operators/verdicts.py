"""Row validation helpers. A validated row has a rejection ``reason``, null if it was accepted."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from waybill.errors import RejectedRowsError


class Split(NamedTuple):
    """Accepted and rejected rows. Only the rejected rows keep the ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def is_accepted() -> Column:
    """Return whether a validated row passed every rule."""
    return col("reason").isNull()


def reject(df: DataFrame, **rules: Column) -> DataFrame:
    """Set each row's ``reason`` to the name of the first rule whose condition is true.

    An existing reason takes precedence, and a null condition does not reject the row.
    """
    existing_reason = (
        col("reason") if "reason" in df.columns else lit(None).cast("string")
    )
    reasons = [when(is_violated, reason) for reason, is_violated in rules.items()]
    return df.withColumn("reason", coalesce(existing_reason, *reasons))


def split(validated: DataFrame) -> Split:
    """Split validated rows into accepted and rejected DataFrames."""
    return Split(
        validated.filter(is_accepted()).drop("reason"), validated.filter(~is_accepted())
    )


def build_receipts(
    validated: DataFrame, header_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Select ``header_cols``, ``reason`` and ``value_cols``, nulling the values of rejected rows."""
    values = [when(is_accepted(), col(name)).alias(name) for name in value_cols]
    return validated.select(*header_cols, "reason", *values)


def require_accepted(validated: DataFrame, error_prefix: str) -> None:
    """Raise ``RejectedRowsError`` with a count per reason if any row was rejected."""
    reason_counts = split(validated).rejected.groupBy("reason").count().collect()
    if reason_counts:
        summary = ", ".join(
            f"{count} {reason}" for reason, count in sorted(reason_counts)
        )
        raise RejectedRowsError(f"{error_prefix}: {summary}")
