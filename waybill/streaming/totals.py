"""Summary tables updated by streaming aggregation. No watermark is set, so late rows are kept."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from waybill.operators import revenue, tracking
from waybill.operators.keys import last_per_key
from waybill.sources.catalog import MOVEMENTS, PARCELS
from waybill.sources.readers import read_stream
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import run_stream

CURRENT_STATUS = "current_status"
DEPARTMENT_TOTALS = "department_totals"
SITE_TOTALS = "site_totals"

# Number of micro-batches between compactions, which drop outdated status rows.
MAX_STATUS_FOLDERS = 32


def get_current_statuses(statuses: DataFrame) -> DataFrame:
    """Return each parcel's latest ``current_status`` row by scan count, which only increases."""
    return last_per_key(statuses, ["parcel_id"], ["scans"])


def stream_latest_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest scan and scan count for each parcel, regardless of arrival order.

    Each micro-batch appends rows only for updated parcels, so deduplicate the table on read with
    :func:`get_current_statuses`.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    latest_scan = F.max(struct(*tracking.SCAN_ORDER, "status_id")).alias("newest")
    statuses = (
        tracking.scans(read_stream(spark, source_dir, MOVEMENTS, files_per_batch))
        .groupBy("parcel_id")
        .agg(latest_scan, count("*").alias("scans"))
        .select(
            "parcel_id",
            "newest.movement_id",
            "newest.event_timestamp",
            "newest.status_id",
            "scans",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id and batch_id % MAX_STATUS_FOLDERS == 0:
                compacted = get_current_statuses(
                    warehouse[CURRENT_STATUS].union(batch_df)
                )
                transaction.replace(CURRENT_STATUS, compacted)
            else:
                transaction.append(CURRENT_STATUS, batch_df)

    return get_current_statuses(
        run_stream(warehouse, statuses, write_batch, CURRENT_STATUS, interval)
    )


def stream_department_financials(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Maintain the parcel count and total declared value for each departure site.

    Parcels are aggregated by department before joining site names to avoid skew from busy hubs.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    departments = warehouse["departments"]
    key_cols = ["departure_department_id"]

    def upsert_totals(batch_df: DataFrame, _batch_id: int) -> None:
        totals = batch_df
        if warehouse.is_published(DEPARTMENT_TOTALS):
            totals = (
                warehouse[DEPARTMENT_TOTALS]
                .join(batch_df, key_cols, "left_anti")
                .union(batch_df)
            )
        with warehouse.transaction() as transaction:
            transaction.replace(DEPARTMENT_TOTALS, totals)
            transaction.replace(
                SITE_TOTALS, revenue.totals_by_site(totals, departments)
            )

    parcels = read_stream(spark, source_dir, PARCELS, files_per_batch)
    department_totals = revenue.parcel_totals(parcels, key_cols)
    return run_stream(
        warehouse, department_totals, upsert_totals, SITE_TOTALS, interval
    )
