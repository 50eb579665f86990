"""Tenant-scoped reads and writes with row-level security.

Read jobs take the caller's ``tenant`` and ``user``. A missing or malformed tenant gets no rows,
while the auditor and the owner can read all rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from waybill.operators import tenancy, write_guards
from waybill.operators.feeds import (
    INSERT,
    UPDATE,
    get_table_changes,
    deduplicate_feed,
    filter_events_by_type,
)
from waybill.operators.search import LIGHTWEIGHT_KG, is_lightweight
from waybill.operators.tenancy import Context
from waybill.operators.verdicts import split
from waybill.plans.privacy import get_client_encryption
from waybill.sources.catalog import PARCEL_CORE_COLUMNS
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Warehouse


def visible_movements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tenant: str | int | None = 1,
    user: str | None = None,
) -> DataFrame:
    """Return the parcel movements visible to a tenant."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tenancy.visible_movements(warehouse, Context(tenant, user))


def visible_parcels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tenant: str | int | None = 1,
    user: str | None = None,
) -> DataFrame:
    """Return the parcels visible to a tenant."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return tenancy.visible_parcels(warehouse, Context(tenant, user)).select(
        *PARCEL_CORE_COLUMNS
    )


def visible_clients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tenant: str | int | None = 1,
    user: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Return the clients visible to a tenant."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    stored_clients = tenancy.visible_clients(warehouse, Context(tenant, user))
    clients = get_client_encryption(warehouse, key).open(stored_clients)
    return clients.select(
        "id", "last_name", "first_name", "middle_name", "phone", "address"
    )


def visible_employees(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tenant: str | int | None = 1,
    user: str | None = None,
) -> DataFrame:
    """Return a tenant's own employees and any other employees who handled its parcels."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    employees = tenancy.visible_employees(warehouse, Context(tenant, user))
    return employees.select(
        "id", "last_name", "first_name", "login", "department_id", "segment_id"
    )


def visibility_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report tenant isolation as visible and total parcel and employee counts per context."""
    return tenancy.visibility_counts(Warehouse(spark, source_dir, warehouse_dir))


def tenant_financials(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each tenant's financial summary from only the parcels visible to it."""
    return tenancy.tenant_financials(Warehouse(spark, source_dir, warehouse_dir))


def tenant_extracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write per-tenant extracts of movements, parcels, clients and employees.

    Publishes ``<table>_by_tenant``, partitioned by tenant, and returns a manifest of the extracts.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    extracts = tenancy.tenant_extracts(warehouse)
    with warehouse.transaction() as transaction:
        for name, df in extracts.items():
            # Rebalancing gives a small tenant one file and spreads a large one over many tasks.
            rebalanced = df.hint("rebalance", "tenant_id")
            transaction.replace(
                f"{name}_by_tenant", rebalanced, partition_by=["tenant_id"]
            )

    # Add a null-id row per tenant so that empty extracts appear in the manifest with a count of 0.
    placeholders = warehouse["tenants"].select(
        col("id").alias("tenant_id"), lit(None).alias("id")
    )
    manifest_inputs = [
        warehouse[f"{name}_by_tenant"]
        .select("tenant_id", "id")
        .unionByName(placeholders)
        .withColumn("table_name", lit(name))
        for name in extracts
    ]
    id_sum = coalesce(F.sum(col("id").cast("decimal(38,0)")), lit(0))
    return (
        reduce(DataFrame.unionByName, manifest_inputs)
        .groupBy("tenant_id", "table_name")
        .agg(count("id").alias("row_count"), id_sum.alias("id_sum"))
    )


def authorize_contexts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each user's ``set_context`` requests to act as a given employee of a tenant."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    claims = filter_events_by_type(warehouse["session_events"], "set_context").drop(
        "event_time", "session_id"
    )
    return tenancy.authorize_contexts(claims, warehouse["employees"])


def check_tenant_writes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each attempted write against its session's tenant policy.

    Publishes ``accepted_tenant_writes`` and ``rejected_tenant_writes``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    changes = deduplicate_feed(warehouse["row_changes"])
    validated = write_guards.check_tenant_writes(changes, warehouse["tenants"])
    return _publish_validated_writes(warehouse, "tenant_writes", validated).select(
        "change_id", "tenant_id", "reason"
    )


def check_view_write(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_kg: Decimal = LIGHTWEIGHT_KG,
) -> DataFrame:
    """Validate parcel writes against the lightweight view's predicate, like ``WITH CHECK OPTION``.

    Publishes ``accepted_view_writes`` and ``rejected_view_writes``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    validated = write_guards.check_view_write(
        get_table_changes(warehouse["row_changes"], "parcels", INSERT, UPDATE),
        in_view=lambda parcel: is_lightweight(parcel["weight_kg"], max_kg),
    )
    return _publish_validated_writes(warehouse, "view_writes", validated).select(
        "change_id",
        col("old.weight_kg").alias("old_weight_kg"),
        col("new.weight_kg").alias("new_weight_kg"),
        "reason",
    )


def guard_password_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reject employee updates that change the password hash without the permission flag.

    Publishes ``accepted_employee_updates`` and ``rejected_employee_updates``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    updates = get_table_changes(warehouse["row_changes"], "employees", UPDATE)
    validated = write_guards.guard_password_changes(updates)
    return _publish_validated_writes(warehouse, "employee_updates", validated).select(
        "change_id",
        col("id").alias("employee_id"),
        write_guards.differs_in(["password_hash"]).alias("password_changed"),
        "reason",
    )


def _publish_validated_writes(
    warehouse: Warehouse, table_suffix: str, validated: DataFrame
) -> DataFrame:
    """Publish accepted and rejected writes as separate tables, and return their union."""
    accepted_table = f"accepted_{table_suffix}"
    rejected_table = f"rejected_{table_suffix}"
    with warehouse.transaction() as transaction:
        for name, df in zip(
            (accepted_table, rejected_table), split(materialize(validated))
        ):
            transaction.replace(name, df)
    return warehouse[accepted_table].unionByName(
        warehouse[rejected_table], allowMissingColumns=True
    )
