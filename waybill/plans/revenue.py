"""Revenue reports by client and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.periods import REPORTING_MONTH, Period
from waybill.operators import revenue
from waybill.plans.partitions import read_parcels_for_period
from waybill.sources.warehouse import Warehouse


def client_ltv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each sender's lifetime value (LTV), highest first."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return revenue.client_ltv(warehouse["parcels"], warehouse["postal_clients"])


def client_aov(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each sender's order count and average order value (AOV)."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return revenue.client_aov(warehouse["parcels"], warehouse["postal_clients"])


def top_clients_by_aov(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Return the top ``count`` senders by average order value."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return revenue.top_clients_by_aov(
        warehouse["parcels"], warehouse["postal_clients"], count
    )


def top_clients_by_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
    count: int = 20,
) -> DataFrame:
    """Return the top senders by revenue in a period (the discount campaign's candidates)."""
    parcels = read_parcels_for_period(
        Warehouse(spark, source_dir, warehouse_dir), period
    )
    return revenue.top_clients_by_revenue(parcels, period, count)


def active_senders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Return the clients who sent at least one parcel in a period."""
    parcels = read_parcels_for_period(
        Warehouse(spark, source_dir, warehouse_dir), period
    )
    return revenue.active_senders(parcels, period.start, period.end)


def churned_clients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Return the clients who sent parcels before a period but not during it."""
    return revenue.churned_clients(
        Warehouse(spark, source_dir, warehouse_dir)["parcels"], period
    )


def arpu(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Compute average revenue per user: period revenue divided by the all-time sender count."""
    return revenue.arpu(Warehouse(spark, source_dir, warehouse_dir)["parcels"], period)


def arppu(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Compute average revenue per paying user: a period's revenue divided by its sender count."""
    return revenue.arppu(
        read_parcels_for_period(Warehouse(spark, source_dir, warehouse_dir), period),
        period,
    )


def monthly_kpis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue, revenue per user and churn over the full history."""
    return revenue.monthly_kpis(Warehouse(spark, source_dir, warehouse_dir)["parcels"])


def approx_active_senders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct sender counts.

    Publishes ``monthly_sender_summaries``, which can be merged to count senders over any range of
    months without rescanning the parcels table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        summaries = revenue.monthly_sender_summaries(warehouse["parcels"])
        transaction.replace("monthly_sender_summaries", summaries)
    return revenue.estimate_senders(warehouse["monthly_sender_summaries"])


def department_financials(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the parcel count and total declared value by departure department."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return revenue.department_financials(warehouse["parcels"], warehouse["departments"])
