"""Usage and transit time reports for routes and legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.periods import REPORTING_MONTH, Period
from waybill.operators import leg_times, routes, transit
from waybill.plans.partitions import read_parcels_for_period
from waybill.sources.warehouse import Warehouse


def route_usage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Return the parcel count and display label for each route used in a period."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parcels = read_parcels_for_period(warehouse, period)
    return routes.label_routes(
        routes.route_usage(parcels, period), warehouse["departments"]
    )


def least_used_routes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
    count: int = 3,
) -> DataFrame:
    """Return the routes with the fewest parcels in a period, excluding unused routes."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parcels = read_parcels_for_period(warehouse, period)
    return routes.least_used_routes(parcels, warehouse["departments"], period, count)


def leg_usage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """For each leg, count the period's parcels whose origin and destination match its endpoints."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parcels = read_parcels_for_period(warehouse, period)
    return routes.leg_usage(warehouse["route_segments"], parcels, period)


def least_used_legs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
    count: int = 3,
) -> DataFrame:
    """Return the legs with the fewest parcels in a period (the discount campaign's candidates)."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    parcels = read_parcels_for_period(warehouse, period)
    return routes.least_used_legs(warehouse["route_segments"], parcels, period, count)


def fastest_route_times(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the shortest expected transit time over the leg network for each route in use."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return transit.fastest_route_times(
        warehouse["parcels"], warehouse["route_segments"]
    )


def leg_transit_times(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each leg's actual transit time, derived from scans, with its expected time."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return leg_times.leg_transit_times(
        warehouse["parcel_movements"], warehouse["route_segments"]
    )
