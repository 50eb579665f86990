"""Jobs that write a range-partitioned copy of the parcels and build the monthly report from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from waybill.functions.money import TOTAL
from waybill.functions.periods import REPORTING_MONTH, Period
from waybill.operators import revenue, routes
from waybill.operators.keys import assign_ids
from waybill.operators.verdicts import reject, split
from waybill.sources.catalog import PARCEL_CORE_COLUMNS, ROUTE_COLUMNS
from waybill.sources.ranges import PARTITION, TimeRanges
from waybill.sources.warehouse import Warehouse

PARTITIONED_PARCELS = "parcels_partitioned"
REJECTED_PARCELS = "parcels_refused"


def _partition_run_name(warehouse: Warehouse, period: Period) -> str:
    return f"partition version {warehouse.version_of('parcels')} of parcels around {period}"


def write_partitions(warehouse: Warehouse, period: Period) -> None:
    """Publish the partitioned parcels table, with ``period`` as its latest range.

    Parcels created after ``period`` have no partition and are written to ``parcels_refused``.
    """
    partition = TimeRanges.around(period).name_of(col("created_at")).alias(PARTITION)
    parcels = warehouse["parcels"].select(*PARCEL_CORE_COLUMNS, partition)
    accepted, rejected = split(reject(parcels, no_partition=col(PARTITION).isNull()))
    with warehouse.transaction(_partition_run_name(warehouse, period)) as transaction:
        transaction.replace(PARTITIONED_PARCELS, accepted, partition_by=[PARTITION])
        transaction.replace(REJECTED_PARCELS, rejected.drop(PARTITION))


def _get_up_to_date_copy(warehouse: Warehouse, period: Period) -> DataFrame | None:
    run_name = _partition_run_name(warehouse, period)
    return (
        warehouse.written_by(run_name, PARTITIONED_PARCELS)
        if warehouse.has_run(run_name)
        else None
    )


def read_parcels_for_period(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read a period's parcels, using partition pruning if the partitioned copy is up to date."""
    partitioned_parcels = _get_up_to_date_copy(warehouse, period)
    if partitioned_parcels is None:
        return warehouse["parcels"].filter(period.contains(col("created_at")))
    return TimeRanges.around(period).read(partitioned_parcels, period)


def partitioned_month_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Publish a period's client and route metrics to ``month_report``.

    Reads from the partitioned copy, rebuilding it first if it is missing or stale. Parcels created
    after the period are excluded from all metrics.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    if _get_up_to_date_copy(warehouse, period) is None:
        write_partitions(warehouse, period)
    parcels_to_date = _get_up_to_date_copy(warehouse, period)
    period_parcels = read_parcels_for_period(warehouse, period)
    clients = warehouse["postal_clients"]
    departments = warehouse["departments"]

    with warehouse.transaction() as transaction:
        client_ltv = revenue.client_ltv(parcels_to_date, clients).withColumn(
            "order", -col("ltv")
        )
        client_ltv = assign_ids(client_ltv, ["order", "id"], 0, "position")
        top_clients = revenue.top_clients_by_aov(parcels_to_date, clients, count=5)
        aov_rank = _rank(desc("value"), "id")
        least_used_routes = routes.least_used_routes(
            period_parcels, departments, period, count=3
        )
        sections = [
            _report_section("client_ltv", client_ltv, "ltv", col("position")),
            _report_section(
                "top_clients_by_aov", top_clients, "average_order_value", aov_rank
            ),
            _report_section(
                "least_used_routes",
                least_used_routes,
                "total_orders",
                _rank("value", *ROUTE_COLUMNS),
            ),
            _report_section(
                "arpu", revenue.arpu(parcels_to_date, period), "arpu", lit(1)
            ),
            _report_section(
                "arppu", revenue.arppu(period_parcels, period), "arppu", lit(1)
            ),
        ]
        report = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
        )
        transaction.replace(
            "month_report",
            report.select(
                "report",
                "position",
                col("id").alias("client_id"),
                *ROUTE_COLUMNS,
                coalesce("client_name", "service_route").alias("label"),
                "value",
            ),
        )
    return warehouse["month_report"]


def _rank(*order_by: Column | str) -> Column:
    """Return the row number over an unpartitioned window. Use only on small top-N results."""
    return row_number().over(Window.orderBy(*order_by))


def _report_section(
    name: str, df: DataFrame, metric_column: str, position: Column
) -> DataFrame:
    section = df.withColumns(
        {"report": lit(name), "value": col(metric_column).cast(TOTAL)}
    )
    return section.withColumn("position", position)
