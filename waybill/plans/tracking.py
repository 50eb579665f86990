"""Reports on parcel status, tracking history and delivery timeliness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import tracking
from waybill.sources.catalog import PARCEL_CORE_COLUMNS
from waybill.sources.warehouse import Warehouse


def latest_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest status of each parcel that has been scanned."""
    return tracking.latest_status(
        Warehouse(spark, source_dir, warehouse_dir)["parcel_movements"]
    )


def open_parcels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return parcels that have never reached a terminal status (delivered, returned or lost)."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.open_parcels(
        warehouse["parcels"].select(*PARCEL_CORE_COLUMNS), warehouse["parcel_movements"]
    )


def get_parcel_handlers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the employee who recorded each parcel scan."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.parcel_handlers(
        warehouse["parcel_movements"], warehouse["employees"]
    )


def get_parcel_tracking_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the tracking history of each parcel."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.parcel_tracking_history(
        warehouse["parcels"], warehouse["parcel_movements"]
    )


def audit_status_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return stored movements that violate the status rules, e.g. from loads or direct writes."""
    movements = Warehouse(spark, source_dir, warehouse_dir)["parcel_movements"]
    return tracking.status_history_audit(movements)


def summarize_delivery_timeliness(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize early, on-time, late and missing deliveries by destination and month."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.delivery_timeliness(
        warehouse["parcels"], warehouse["parcel_movements"]
    )


def approx_delivery_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time for each departure department."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.approx_delivery_percentiles(
        warehouse["parcels"], warehouse["parcel_movements"]
    )


def compute_daily_backlog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2026, 3, 3),
) -> DataFrame:
    """Compute the daily count and value of open parcels by departure department."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tracking.open_backlog_by_day(
        warehouse["parcels"], warehouse["parcel_movements"], first_day, last_day
    )


def compute_daily_delivery_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the expected parcel volume per destination and day for capacity planning."""
    return tracking.daily_delivery_load(
        Warehouse(spark, source_dir, warehouse_dir)["parcels"]
    )
