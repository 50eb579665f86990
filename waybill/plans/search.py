"""Lookup queries for parcels, clients, employees and scans."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import search
from waybill.operators.privacy import redact_columns
from waybill.plans.privacy import read_decrypted_clients
from waybill.sources.catalog import EMPLOYEES, PARCEL_CORE_COLUMNS
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def lightweight_parcels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_kg: Decimal = search.LIGHTWEIGHT_KG,
) -> DataFrame:
    """Return the operator view of lightweight parcels, without client or value columns."""
    parcels = Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    return search.lightweight_parcels(parcels, max_kg)


def parcels_by_sender(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    client_id: int = 500,
) -> DataFrame:
    """Return all parcels sent by the given client."""
    parcels = Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    return search.with_delivery_bounds(search.parcels_by_sender(parcels, client_id))


def parcels_by_destination(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    department_id: int = 5,
) -> DataFrame:
    """Return all parcels with the given destination department."""
    parcels = Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    return search.with_delivery_bounds(
        search.parcels_by_destination(parcels, department_id)
    )


def parcels_created_between(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 1, 5),
) -> DataFrame:
    """Return parcels created between ``start`` and ``end``, inclusive."""
    parcels = Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    return search.with_delivery_bounds(
        search.parcels_created_between(parcels, start, end)
    )


def delivery_overlap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 6, 2),
) -> DataFrame:
    """Return parcels whose expected delivery period overlaps a date range, and log the count."""
    parcels = Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    matches = search.delivery_overlap(parcels, first_day, last_day)
    result = matches.select("id", "tracking_number", "expected_delivery_period")
    return search.with_delivery_bounds(
        _materialize_and_log_count(result, f"are due from {first_day} to {last_day}")
    )


def _materialize_and_log_count(parcels: DataFrame, description: str) -> DataFrame:
    """Materialize the matches, log their count and store it in the ``id`` column's metadata.

    Materializing lets a single scan of the source produce both the rows and the count.
    """
    matches = materialize(parcels)
    count = matches.count()
    # The count is part of the result, so log it regardless of the configured log level.
    logger.log(
        max(logging.INFO, logger.getEffectiveLevel()),
        "%d parcels %s",
        count,
        description,
    )
    return matches.withMetadata("id", {"matches": count})


def match_count(result: DataFrame) -> int:
    """Return the match count stored in a search result's ``id`` column metadata."""
    return result.schema["id"].metadata["matches"]


def parcels_with_tags(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tags: Sequence[str] = ("fragile",),
) -> DataFrame:
    """Return parcels that have all of the given tags, and log the count."""
    matches = search.parcels_with_tags(
        Warehouse(spark, source_dir, warehouse_dir)["parcels"], tags
    )
    return _materialize_and_log_count(
        matches.select("id", "tracking_number", "tags"), f"carry the tags {list(tags)}"
    )


def clients_by_phone_prefix(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    prefix: str = "8916",
    key: bytes | None = None,
) -> DataFrame:
    """Return clients whose phone number starts with ``prefix``."""
    clients = read_decrypted_clients(
        Warehouse(spark, source_dir, warehouse_dir), key, compared=["phone"]
    )
    return search.clients_by_phone_prefix(clients, prefix)


def lookup_parcels_by_tracking(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return parcels whose tracking numbers appear in ``status_requests``."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    tracking_numbers = warehouse["status_requests"].select("tracking_number")
    return search.lookup_by_key(
        warehouse["parcels"].select(*PARCEL_CORE_COLUMNS),
        "tracking_number",
        tracking_numbers,
    )


def lookup_employees_by_login(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return employees whose logins appear in ``session_events``, without password hashes."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    logins = warehouse["session_events"].select("user_name")
    return search.lookup_by_key(
        redact_columns(warehouse["employees"], EMPLOYEES), "login", logins
    )


def movements_by_employee(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    employee_ids: Sequence[int] = (17,),
) -> DataFrame:
    """Return all scans recorded by the given employees."""
    movements = Warehouse(spark, source_dir, warehouse_dir)["parcel_movements"]
    return search.lookup_by_key(movements, "employee_id", employee_ids)
