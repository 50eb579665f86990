"""Maintenance of published tables: schema evolution, storage layout and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.operators.mutation import evolve_schema
from waybill.sources.catalog import CLIENTS, MOVEMENTS, PARCELS
from waybill.sources.layouts import TableLayout
from waybill.sources.warehouse import Warehouse


def upgrade_parcel_layout(
    warehouse: Warehouse,
    table_name: str,
    new_parcels_df: DataFrame,
    obsolete_columns: Sequence[str] = (),
) -> DataFrame:
    """Add delivery period, tag and discount columns to a parcel table, then append new parcels.

    Existing rows are backfilled with no period, no tags and a discount of 0. New parcels get their
    sender's discount. Returns the full table with its new schema.
    """
    run_name = f"upgrade_parcel_layout {table_name}"
    if not warehouse.has_run(run_name):
        new_fields = [
            PARCELS["expected_delivery_period"],
            PARCELS["tags"],
            CLIENTS["personal_discount"],
        ]
        discounts_df = warehouse[CLIENTS.name].select(
            col("id").alias("sender_client_id"), "personal_discount"
        )
        with warehouse.transaction(run_name) as transaction:
            transaction.replace(
                table_name,
                evolve_schema(warehouse[table_name], new_fields, obsolete_columns),
            )
            transaction.append(
                table_name,
                new_parcels_df.join(discounts_df, "sender_client_id", "left"),
            )
    return warehouse[table_name]


def cluster_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: str = PARCELS.name,
    by: Sequence[str] = ("sender_client_id",),
) -> DataFrame:
    """Rewrite a stored table sorted by the given columns, so that filters on them can skip files.

    Clustering serves as a substitute for an index. Returns the rewritten table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    # Use the id as a tiebreaker so that a skewed key can be spread across multiple files.
    sort_columns = [*by, "id"]
    with warehouse.transaction() as transaction:
        repartitioned_df = warehouse[table].repartitionByRange(*sort_columns)
        transaction.replace(table, repartitioned_df.sortWithinPartitions(*sort_columns))
    return warehouse[table]


def partition_by_id(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: str = PARCELS.name,
    range_ids: int = 10_000_000,
) -> DataFrame:
    """Rewrite a table into partitions of ``range_ids`` consecutive ids each, and return it.

    Subsequent updates, merges and deletes rewrite only the affected partitions.
    """
    return _rewrite_with_layout(
        Warehouse(spark, source_dir, warehouse_dir), table, TableLayout(range_ids)
    )


def bucket_movements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket and sort the movements by parcel id, with one bucket per shuffle partition by default.

    Queries for current statuses, open parcels and status changes then avoid shuffling the
    movements, even after further appends. Returns the rewritten table.
    """
    num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = TableLayout(bucket_by="parcel_id", buckets=num_buckets)
    return _rewrite_with_layout(
        Warehouse(spark, source_dir, warehouse_dir), MOVEMENTS.name, layout
    )


def _rewrite_with_layout(
    warehouse: Warehouse, table: str, layout: TableLayout
) -> DataFrame:
    with warehouse.transaction() as transaction:
        transaction.rearrange(table, layout)
    return warehouse[table]


def compact_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str, *, max_folders: int = 64
) -> DataFrame:
    """Compact each table that spans more than ``max_folders`` directories into one directory.

    Returns the directory count of every published table before and after compaction.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    counts_before = {
        name: len(warehouse.locations(name)) for name in warehouse.published()
    }
    with warehouse.transaction() as transaction:
        for name, dir_count in counts_before.items():
            if dir_count > max_folders:
                transaction.replace(name, warehouse[name])
    report = [
        (name, dir_count, len(warehouse.locations(name)))
        for name, dir_count in counts_before.items()
    ]
    return spark.createDataFrame(
        report, "table_name string, folders_before int, folders_after int"
    )
