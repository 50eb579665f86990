"""Network usage. A route is a parcel's origin and destination; a leg directly links two departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from waybill.functions.labels import stop_name
from waybill.functions.periods import Period
from waybill.operators.keys import explode_distinct
from waybill.sources.catalog import ROUTE_COLUMNS


def route_usage(parcels: DataFrame, period: Period) -> DataFrame:
    """Count the parcels created in the period per route, omitting unused routes."""
    period_parcels = parcels.filter(period.contains(col("created_at")))
    return period_parcels.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("total_orders")
    )


def label_routes(routes: DataFrame, departments: DataFrame) -> DataFrame:
    """Add a readable ``service_route`` label, dropping routes with an unknown department."""
    stops = departments.select("id", stop_name(col("city"), col("address")))
    departure_col, arrival_col = ROUTE_COLUMNS
    label = concat("_from", lit(" -> "), "_to").alias("service_route")
    return (
        routes.join(stops.toDF(departure_col, "_from"), departure_col)
        .join(stops.toDF(arrival_col, "_to"), arrival_col)
        .select(
            *ROUTE_COLUMNS,
            label,
            *(name for name in routes.columns if name not in ROUTE_COLUMNS),
        )
    )


def least_used_routes(
    parcels: DataFrame, departments: DataFrame, period: Period, count: int
) -> DataFrame:
    """Return the period's least used routes with any parcels, breaking ties by lowest department ids."""
    labelled_routes = label_routes(route_usage(parcels, period), departments)
    return labelled_routes.orderBy("total_orders", *ROUTE_COLUMNS).limit(count)


def leg_usage(legs: DataFrame, parcels: DataFrame, period: Period) -> DataFrame:
    """Add ``orders_count``, the number of parcels in the period whose route exactly matches the leg."""
    usage = route_usage(parcels, period)
    orders_count = coalesce("total_orders", lit(0)).alias("orders_count")
    return legs.join(usage, ROUTE_COLUMNS, "left").select(*legs.columns, orders_count)


def least_used_legs(
    legs: DataFrame, parcels: DataFrame, period: Period, count: int
) -> DataFrame:
    """Return the period's least used legs, including unused ones, breaking ties by lowest id."""
    return leg_usage(legs, parcels, period).orderBy("orders_count", "id").limit(count)


def idle_departments(
    departments: DataFrame, parcels: DataFrame, period: Period
) -> DataFrame:
    """Return the departments with no inbound or outbound parcels created in the period."""
    period_parcels = parcels.filter(period.contains(col("created_at")))
    active_ids = period_parcels.select(
        explode_distinct(ROUTE_COLUMNS).alias("id")
    ).distinct()
    return departments.join(active_ids, "id", "left_anti")
