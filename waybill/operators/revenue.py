"""Revenue metrics. A parcel's declared value counts as revenue from its sender.

Parcels are always aggregated before any join, so a skewed sender or site key contributes only one
row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from waybill.functions.labels import client_name, site_name
from waybill.functions.money import AMOUNT, TOTAL, divide_by_count
from waybill.functions.periods import Period, timestamp_literal, truncate_to_month
from waybill.sources.catalog import PARTY_COLUMNS

# Each theta sketch retains 2**14 hashes: at most 128 KB, for a standard error below one percent.
_SKETCH_LG_K = 14


def _sender_id() -> Column:
    return col("sender_client_id").alias("id")


def _named(sender_metrics: DataFrame, clients: DataFrame) -> DataFrame:
    name = client_name(col("first_name"), col("last_name"))
    return clients.select("id", name.alias("client_name")).join(sender_metrics, "id")


def client_ltv(parcels: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each sender's lifetime value (LTV) and first and last order times, highest LTV first."""
    totals = parcels.groupBy(_sender_id()).agg(
        F.sum("declared_value").alias("ltv"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    return _named(totals, clients).orderBy(desc("ltv"), "id")


def with_parcel_stats(clients: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add each client's ``parcels_sent``, ``parcels_received`` and ``ltv``, defaulting to 0."""
    is_sender = col("role") == 0
    parties = parcels.select(
        posexplode(array(*PARTY_COLUMNS)).alias("role", "id"), "declared_value"
    )
    client_stats = parties.groupBy("id").agg(
        count_if(is_sender).alias("parcels_sent"),
        count_if(~is_sender).alias("parcels_received"),
        F.sum(when(is_sender, col("declared_value"))).alias("ltv"),
    )
    zero_filled_cols = {
        name: coalesce(name, lit(0)) for name in client_stats.columns[1:]
    }
    return clients.join(client_stats, "id", "left").withColumns(zero_filled_cols)


def client_aov(parcels: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each sender's order count and average order value (AOV)."""
    averages = parcels.groupBy(_sender_id()).agg(
        F.count("*").alias("orders_count"),
        divide_by_count(F.sum("declared_value"), F.count("*"))
        .cast(AMOUNT)
        .alias("average_order_value"),
    )
    return _named(averages, clients)


def top_clients_by_aov(parcels: DataFrame, clients: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` senders by average order value, breaking ties by lowest id."""
    ranked = client_aov(parcels, clients).orderBy(desc("average_order_value"), "id")
    return ranked.drop("orders_count").limit(count)


def period_revenue(parcels: DataFrame, period: Period) -> DataFrame:
    """Return the revenue per sender for parcels created in the period."""
    period_parcels = parcels.filter(period.contains(col("created_at")))
    return period_parcels.groupBy(_sender_id()).agg(
        F.sum("declared_value").alias("period_revenue")
    )


def top_clients_by_revenue(parcels: DataFrame, period: Period, count: int) -> DataFrame:
    """Return the top ``count`` senders by revenue in the period, breaking ties by lowest id."""
    return (
        period_revenue(parcels, period)
        .orderBy(desc("period_revenue"), "id")
        .limit(count)
    )


def active_senders(
    parcels: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the distinct ids of senders active in [start, end). A ``start`` of None is unbounded."""
    sent_parcels = parcels.filter(col("created_at") < timestamp_literal(end))
    if start is not None:
        sent_parcels = sent_parcels.filter(
            col("created_at") >= timestamp_literal(start)
        )
    return sent_parcels.select(_sender_id()).distinct()


def churned_clients(parcels: DataFrame, period: Period) -> DataFrame:
    """Return senders active before the period but not during it, with their last prior order time."""
    return (
        parcels.filter(col("created_at") < timestamp_literal(period.end))
        .groupBy(_sender_id())
        .agg(F.max("created_at").alias("last_order"))
        .filter(col("last_order") < timestamp_literal(period.start))
    )


def arpu(parcels: DataFrame, period: Period) -> DataFrame:
    """Compute average revenue per user: period revenue divided by the all-time sender count."""
    revenue = F.sum(when(period.contains(col("created_at")), col("declared_value")))
    return parcels.agg(
        revenue.alias("revenue"), count_distinct("sender_client_id").alias("senders")
    ).withColumn("arpu", divide_by_count(col("revenue"), col("senders")))


def arppu(parcels: DataFrame, period: Period) -> DataFrame:
    """Compute average revenue per paying user, counting only senders active in the period."""
    period_parcels = parcels.filter(period.contains(col("created_at")))
    return arpu(period_parcels, period).toDF("revenue", "paying_senders", "arppu")


def _cumulative_month_window() -> WindowSpec:
    """Return a cumulative window, safely unpartitioned because its input has one row per month."""
    return Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def monthly_kpis(parcels: DataFrame) -> DataFrame:
    """Compute revenue, ARPU, ARPPU and churn for each month with at least one parcel.

    Every sender seen by the end of a month is either active or churned in that month, so churn is
    derived from a running count of new senders, avoiding a cross join of senders and months.
    """
    sender_months = parcels.groupBy(
        _sender_id(), truncate_to_month(col("created_at")).alias("month")
    ).agg(F.count("*").alias("parcels_count"), F.sum("declared_value").alias("revenue"))
    first_month = F.min("month").over(Window.partitionBy("id"))
    monthly_totals = (
        sender_months.withColumn("is_first", col("month") == first_month)
        .groupBy("month")
        .agg(
            F.sum("parcels_count").alias("parcels_count"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.count("*").alias("active_senders"),
            count_if("is_first").alias("new_senders"),
        )
    )
    all_months = _cumulative_month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    senders_to_date = F.sum("new_senders").over(_cumulative_month_window())
    return monthly_totals.withColumns(
        {
            "arpu": divide_by_count(
                col("revenue"), F.sum("new_senders").over(all_months)
            ),
            "arppu": divide_by_count(col("revenue"), col("active_senders")),
            "churned_senders": senders_to_date - col("active_senders"),
        }
    ).drop("new_senders")


def monthly_sender_summaries(parcels: DataFrame) -> DataFrame:
    """Return each month's revenue and a mergeable theta sketch of its senders.

    Unlike HyperLogLog, this sketch does not depend on input row order.
    """
    return parcels.groupBy(truncate_to_month(col("created_at")).alias("month")).agg(
        F.sum("declared_value").alias("revenue"),
        theta_sketch_agg("sender_client_id", _SKETCH_LG_K).alias("senders"),
    )


def estimate_senders(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct sender counts from the monthly sketches."""
    cumulative_sketch = theta_union_agg("senders", _SKETCH_LG_K).over(
        _cumulative_month_window()
    )
    return summaries.select(
        "month",
        "revenue",
        theta_sketch_estimate("senders").alias("active_senders"),
        theta_sketch_estimate(cumulative_sketch).alias("senders_to_date"),
    )


def parcel_totals(parcels: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the parcel count and total declared value per group. Supports streaming DataFrames."""
    return parcels.groupBy(*group_cols).agg(
        F.count("*").alias("parcels_count"),
        F.sum("declared_value").alias("total_declared_value"),
    )


def departure_sites(departments: DataFrame) -> DataFrame:
    """Map each department to its site. Departments with the same city and address share a site."""
    return departments.select(
        col("id").alias("departure_department_id"), "city", "address"
    )


def totals_by_site(
    totals: DataFrame, departments: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up :func:`parcel_totals` from departure departments to sites, within ``group_cols``."""
    return (
        totals.join(departure_sites(departments), "departure_department_id")
        .groupBy(*group_cols, "city", "address")
        .agg(
            F.sum("parcels_count").alias("parcels_count"),
            F.sum("total_declared_value").cast(TOTAL).alias("total_declared_value"),
        )
    )


def department_financials(parcels: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the parcel count and total declared value per departure site."""
    site_totals = totals_by_site(
        parcel_totals(parcels, ["departure_department_id"]), departments
    )
    name = site_name(col("city"), col("address"))
    return site_totals.select(
        name.alias("department_name"), "parcels_count", "total_declared_value"
    )
