"""Filters and lookups. All except the tag search support Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col

from waybill.functions.logic import all_of
from waybill.functions.periods import timestamp_literal
from waybill.sources.catalog import ROUTE_COLUMNS

LIGHTWEIGHT_KG = Decimal(10)


def is_lightweight(weight_kg: Column, max_kg: Decimal = LIGHTWEIGHT_KG) -> Column:
    """Return whether a parcel's weight qualifies it for the lightweight view."""
    return weight_kg <= max_kg


def lightweight_parcels(
    parcels: DataFrame, max_kg: Decimal = LIGHTWEIGHT_KG
) -> DataFrame:
    """Return parcels weighing at most ``max_kg``, without the client and value columns."""
    return parcels.filter(is_lightweight(col("weight_kg"), max_kg)).select(
        "id", "tracking_number", *ROUTE_COLUMNS, "weight_kg", "created_at"
    )


def parcels_by_sender(parcels: DataFrame, client_id: int) -> DataFrame:
    """Return the parcels sent by the given client."""
    return parcels.filter(col("sender_client_id") == client_id)


def parcels_by_destination(parcels: DataFrame, department_id: int) -> DataFrame:
    """Return the parcels with the given arrival department."""
    return parcels.filter(col("arrival_department_id") == department_id)


def parcels_created_between(parcels: DataFrame, start: date, end: date) -> DataFrame:
    """Return parcels created from ``start`` to ``end`` inclusive. Dates are treated as midnight."""
    return parcels.filter(
        col("created_at").between(timestamp_literal(start), timestamp_literal(end))
    )


def delivery_overlap(parcels: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return parcels whose expected delivery period overlaps the date range. All bounds are inclusive."""
    if last_day < first_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    lo = col("expected_delivery_period.lo")
    hi = col("expected_delivery_period.hi")
    return parcels.filter((lo <= last_day) & (hi >= first_day) & (lo <= hi))


def parcels_with_tags(parcels: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return parcels that have all of ``tags``. A null tag array never matches."""
    return parcels.filter(
        col("tags").isNotNull() & all_of(array_contains("tags", tag) for tag in tags)
    )


def clients_by_phone_prefix(clients: DataFrame, prefix: str) -> DataFrame:
    """Return clients whose phone number starts with ``prefix``, without normalising it."""
    return clients.filter(col("phone").startswith(prefix))


def lookup_by_key(
    df: DataFrame, key_col: str, keys: DataFrame | Sequence[object]
) -> DataFrame:
    """Return rows whose ``key_col`` is in ``keys``, a list or single-column DataFrame of any size."""
    if not isinstance(keys, DataFrame):
        return df.filter(col(key_col).isin(list(keys)))
    lookup_keys = keys.toDF("_wanted").distinct()
    return df.join(lookup_keys, col(key_col) == col("_wanted"), "left_semi")


def with_delivery_bounds(parcels: DataFrame) -> DataFrame:
    """Flatten the delivery period struct into ``delivery_lo`` and ``delivery_hi`` date columns."""
    period_index = parcels.columns.index("expected_delivery_period")
    return parcels.select(
        *parcels.columns[:period_index],
        col("expected_delivery_period.lo").alias("delivery_lo"),
        col("expected_delivery_period.hi").alias("delivery_hi"),
        *parcels.columns[period_index + 1 :],
    )
