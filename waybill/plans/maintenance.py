"""Jobs for audited table maintenance and for restoring tables from an unvalidated dump."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from waybill.errors import ConfigurationError
from waybill.operators import components, deletion, mutation, restoring, revenue
from waybill.operators.verdicts import require_accepted, split
from waybill.plans import deletes, trail, updates
from waybill.plans.privacy import read_decrypted_clients, get_client_encryption
from waybill.plans.trail import OWNER, BulkRun
from waybill.sources.catalog import CLIENTS, PARCELS, PARTY_COLUMNS, STORED_TABLES
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Transaction, Warehouse

CLIENT_MERGES = "client_merges"


def audited_maintenance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Run the feed's bulk deletes, client merge and parcel merge, in that order.

    Returns the audit entries from all three stages, one per row actually updated or deleted.
    Encrypted client data requires ``key``, which is validated before anything is deleted.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    get_client_encryption(warehouse, key, compared=["phone"])
    root = warehouse.root
    stages = {
        deletes.BULK_DELETES.table: deletes.delete_with_references,
        updates.CLIENT_CHANGES.table: partial(updates.merge_client_changes, key=key),
        updates.PARCEL_UPDATES.table: updates.merge_parcel_updates,
    }
    for job in stages.values():
        job(spark, source_dir, root)
    change_log = trail.read_full_change_log(Warehouse(spark, source_dir, root)).filter(
        col("origin").isin(*stages)
    )
    metadata_columns = [
        "change_id",
        "log_id",
        "table_name",
        "record_id",
        "operation",
        "changed_by",
    ]
    return change_log.select(*metadata_columns, "change_time", "old_data", "new_data")


def merge_duplicate_clients(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
    user: str = OWNER,
    as_of: datetime | None = None,
) -> DataFrame:
    """Deduplicate clients, keeping the lowest id in each cluster and reassigning parcels to it.

    ``client_merges`` maps each deleted id to its ``survivor_id``, and every change is logged.
    Returns each remaining client with its merged duplicate count, parcel count and revenue.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        clusters = components.duplicate_client_clusters(
            read_decrypted_clients(warehouse, key)
        )
        duplicates = clusters.filter("id != cluster_id").select("id", "cluster_id")
        id_mapping = materialize(duplicates.toDF("id", "survivor_id"))
        if not warehouse.is_published(CLIENT_MERGES) or not id_mapping.isEmpty():
            _merge_clients(transaction, id_mapping, BulkRun(CLIENT_MERGES, user, as_of))

    merge_counts = (
        warehouse[CLIENT_MERGES].groupBy(col("survivor_id").alias("id")).count()
    )
    clients = warehouse[CLIENTS.name].join(merge_counts, "id", "left")
    client_stats = clients.select(
        "id", coalesce("count", lit(0)).alias("merged_clients")
    )
    return revenue.with_parcel_stats(client_stats, warehouse[PARCELS.name])


def _merge_clients(
    transaction: Transaction, id_mapping: DataFrame, run: BulkRun
) -> None:
    warehouse = transaction.warehouse
    clients = warehouse[CLIENTS.name]
    parcel_remap = mutation.remap_ids(
        warehouse[PARCELS.name], PARTY_COLUMNS, id_mapping
    )
    transaction.amend(PARCELS.name, *parcel_remap)
    remaining_clients = clients.join(id_mapping, "id", "left_anti")
    deletes.publish_remainders(transaction, {CLIENTS.name: remaining_clients})
    if warehouse.is_published(CLIENT_MERGES):
        history_remap = mutation.remap_ids(
            warehouse[CLIENT_MERGES], ["survivor_id"], id_mapping
        )
        transaction.replace(CLIENT_MERGES, history_remap.table)
    transaction.append(CLIENT_MERGES, id_mapping)
    delete_entries = run.entries(CLIENTS, deletion.deleted_images(clients, id_mapping))
    trail.append_changes(
        transaction,
        run.name,
        run.entries(PARCELS, parcel_remap.changes),
        delete_entries,
    )


def restore_from_dump(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the ``dump_`` tables into a new warehouse, preserving ids and enforcing all constraints.

    Rejected rows go to ``<table>_rejected_dump_rows``, and rejection cascades to the rows that
    reference them. With ``strict``, any rejection fails the job before anything is written.
    Returns the validation result for each row in the dump.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    run_name = "restore_from_dump"
    if not warehouse.has_run(run_name):
        if any(map(warehouse.is_published, STORED_TABLES)):
            raise ConfigurationError("a dump is restored only into a new warehouse")
        with warehouse.transaction(run_name) as transaction:
            validated_tables = restoring.validate_dump(warehouse)
            validation_results = reduce(
                DataFrame.union,
                (
                    df.select(lit(name).alias("table_name"), "row_no", "id", "reason")
                    for name, df in validated_tables.items()
                ),
            )
            if strict:
                require_accepted(validation_results, "dumped rows")
            transaction.replace("restored_rows", validation_results)
            for name, spec in STORED_TABLES.items():
                accepted, rejected = split(validated_tables[name])
                conformed = mutation.evolve_schema(accepted, add=spec.fields)
                transaction.replace(name, conformed.select(*spec.columns))
                transaction.replace(f"{name}_rejected_dump_rows", rejected)
    return warehouse["restored_rows"]
