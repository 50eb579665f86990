"""Warehouse bootstrap jobs: publishing the stored tables and seeding them with synthetic data."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waybill.errors import RejectedRowsError
from waybill.functions.periods import REPORTING_MONTH, Period
from waybill.operators import generators, quality, tenancy
from waybill.operators.loading import admit
from waybill.operators.search import with_delivery_bounds
from waybill.operators.verdicts import split
from waybill.plans.partitions import (
    PARTITIONED_PARCELS,
    REJECTED_PARCELS,
    write_partitions,
)
from waybill.plans.trail import AUDIT_SCHEMAS
from waybill.sources.catalog import CLIENTS, ROUTE_SEGMENTS, STORED_TABLES
from waybill.sources.ranges import PARTITION, TimeRanges
from waybill.sources.readers import create_empty_table
from waybill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

INTEGRITY_REPORT = "integrity_report"


def bootstrap_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    current: Period = REPORTING_MONTH,
    strict: bool = False,
) -> DataFrame:
    """Publish the stored tables, the partitioned copy of parcels and the empty audit tables.

    Constraint violations are logged and published as ``integrity_report``; with ``strict`` they
    fail the job. Parent tables are published before the tables that reference them, and a restart
    resumes from the first missing table. Returns each table's row count.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    _report_violations(warehouse, strict)
    for table_names in _tables_in_dependency_order():
        with warehouse.transaction() as transaction:
            transaction.adopt(*table_names)

    if not warehouse.is_published(PARTITIONED_PARCELS):
        write_partitions(warehouse, current)
    with warehouse.transaction() as transaction:
        for name, schema in AUDIT_SCHEMAS.items():
            if not warehouse.is_published(name):
                transaction.replace(name, create_empty_table(spark, schema))
    return _row_counts(warehouse, TimeRanges.around(current))


def _publish_integrity_report(warehouse: Warehouse) -> DataFrame:
    reports = (
        quality.count_violations(warehouse, spec) for spec in STORED_TABLES.values()
    )
    with warehouse.transaction() as transaction:
        transaction.replace(INTEGRITY_REPORT, next(reports))
        for report in reports:
            transaction.append(INTEGRITY_REPORT, report)
    return warehouse[INTEGRITY_REPORT]


def _report_violations(warehouse: Warehouse, strict: bool) -> None:
    messages = [
        f"{row.breaches} rows of {row.table_name} break the {row.rule} rule on {row.subject}"
        for row in _publish_integrity_report(warehouse)
        .filter(col("breaches") > 0)
        .collect()
    ]
    if messages and strict:
        raise RejectedRowsError("; ".join(messages))
    for message in messages:
        logger.warning(message)


def _tables_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield batches of table names in topological order; each depends only on earlier batches."""
    sorter = TopologicalSorter(
        {name: spec.parents for name, spec in STORED_TABLES.items()}
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        yield ready_tables
        sorter.done(*ready_tables)


def _row_counts(warehouse: Warehouse, ranges: TimeRanges) -> DataFrame:
    tables = {
        name: warehouse[name]
        for name in (*STORED_TABLES, REJECTED_PARCELS, *AUDIT_SCHEMAS)
    }
    for name, _ in ranges.ends:
        tables[f"parcels_{name}"] = warehouse[PARTITIONED_PARCELS].filter(
            col(PARTITION) == name
        )
    counts = [
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def integrity_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count stored rows violating each not-null, length, unique, check and foreign key constraint."""
    return _publish_integrity_report(Warehouse(spark, source_dir, warehouse_dir))


def partition_parcels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    current: Period = REPORTING_MONTH,
) -> DataFrame:
    """Copy parcels into ``archive`` and ``current`` partitions, quarantining any later parcels.

    Until the parcels change, reports on the ``current`` period read only that partition.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    write_partitions(warehouse, current)
    rejected = warehouse[REJECTED_PARCELS]
    return warehouse[PARTITIONED_PARCELS].unionByName(
        rejected, allowMissingColumns=True
    )


def derive_tenants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create a tenant, named after the site, for each department that has none."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        transaction.adopt("tenants")
        validated = tenancy.derive_tenants(
            warehouse["departments"],
            warehouse["tenants"],
            warehouse.highest_id("tenants"),
        )
        transaction.append("tenants", split(validated).accepted)
        transaction.replace(
            "derived_tenants", validated.withColumnRenamed("id", "tenant_id")
        )
    return warehouse["derived_tenants"]


def generate_clients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Append synthetic clients and return them. Idempotent for a given ``count`` and ``seed``."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_name = f"generate_clients count={count} seed={seed}"
    if not warehouse.has_run(run_name):
        with warehouse.transaction(run_name) as transaction:
            transaction.adopt(CLIENTS.name)
            max_id = warehouse.highest_id(CLIENTS.name)
            clients = generators.generate_clients(spark, count, seed, max_id)
            transaction.append(CLIENTS.name, clients)
    return warehouse.written_by(run_name, CLIENTS.name).drop(*CLIENTS.defaults)


def generate_parcels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Append synthetic parcels and return them. Idempotent for a given ``count`` and ``seed``."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_name = f"generate_parcels count={count} seed={seed}"
    if not warehouse.has_run(run_name):
        with warehouse.transaction(run_name) as transaction:
            transaction.adopt("parcels")
            clients = warehouse["postal_clients"]
            departments = warehouse["departments"]
            max_id = warehouse.highest_id("parcels")
            parcels = generators.generate_parcels(
                clients, departments, count, seed, max_id
            )
            transaction.append("parcels", parcels)
    return with_delivery_bounds(warehouse.written_by(run_name, "parcels"))


def generate_and_load_legs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 10_000,
    invalid: int = 3_334,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic legs, the first ``invalid`` as self-loops, and append the valid ones."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_name = f"generate_and_load_legs count={count} invalid={invalid} seed={seed}"
    if not warehouse.has_run(run_name):
        with warehouse.transaction(run_name) as transaction:
            transaction.adopt(ROUTE_SEGMENTS.name)
            candidates = generators.generate_legs(spark, count, invalid, seed)
            validated = admit(
                quality.validate_rows(candidates, ROUTE_SEGMENTS),
                ROUTE_SEGMENTS,
                warehouse[ROUTE_SEGMENTS.name],
                warehouse.highest_id(ROUTE_SEGMENTS.name),
                position="candidate_no",
            )
            transaction.append(ROUTE_SEGMENTS.name, split(validated).accepted)
            transaction.append("generated_legs", validated)
    return warehouse.written_by(run_name, "generated_legs")
