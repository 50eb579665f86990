"""Bulk deletes that enforce the declared foreign keys so that no orphan rows remain."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from waybill.functions.logic import any_of
from waybill.operators.feeds import DELETE
from waybill.operators.keys import explode_distinct, flag_matches, join_aggregate
from waybill.sources.catalog import STORED_TABLES
from waybill.sources.readers import TableProvider
from waybill.sources.scratch import materialize
from waybill.sources.spec import OnDelete

DELETED = "deleted"
BLOCKED = "blocked"
NOT_FOUND = "not_found"

# In a pre-aggregated table, the number of source rows that each row represents.
_ROW_COUNT_COLUMN = "_tallied_rows"


class DeleteResult(NamedTuple):
    """The tables modified by a delete and the outcome for each id.

    ``outcomes`` has ``id``, ``outcome`` and one column named after each referencing table, holding
    the number of rows in that table that referenced the id.
    """

    tables: dict[str, DataFrame]
    outcomes: DataFrame


class _ReferencingTable(NamedTuple):
    table_name: str
    columns: list[str]
    on_delete: OnDelete


def _get_referencing_tables(table_name: str) -> list[_ReferencingTable]:
    return [
        _ReferencingTable(
            spec.name, [fk.name for fk in foreign_keys], foreign_keys[0].on_delete
        )
        for spec in STORED_TABLES.values()
        if (foreign_keys := spec.links_to(table_name))
    ]


def _count_references(tables: TableProvider, ref: _ReferencingTable) -> DataFrame:
    df = tables[ref.table_name]
    weight = col(_ROW_COUNT_COLUMN) if _ROW_COUNT_COLUMN in df.columns else lit(1)
    references = df.select(
        explode_distinct(ref.columns).alias("id"), weight.alias(_ROW_COUNT_COLUMN)
    )
    return references.groupBy("id").agg(F.sum(_ROW_COUNT_COLUMN).alias(ref.table_name))


def aggregate_movements(movements: DataFrame, parcel_ids: DataFrame) -> DataFrame:
    """Pre-aggregate movements for reference checks when deleting employees or the given parcels.

    Returns the row count and maximum ``id`` per employee and parcel. Parcels not in
    ``parcel_ids`` are grouped together under a null ``parcel_id``.
    """
    target_ids = (
        parcel_ids.toDF("parcel_id").distinct().withColumn("_is_named", lit(True))
    )
    parcel_id = when(col("_is_named"), col("parcel_id")).alias("parcel_id")
    grouped = join_aggregate(movements, target_ids, "parcel_id").groupBy(
        parcel_id, "employee_id"
    )
    return grouped.agg(F.max("id").alias("id"), count("*").alias(_ROW_COUNT_COLUMN))


def count_restricting_references(
    tables: TableProvider, table_name: str
) -> list[DataFrame]:
    """Count referencing rows per ``id`` in each table with a RESTRICT foreign key to this one."""
    restricting = [
        ref
        for ref in _get_referencing_tables(table_name)
        if ref.on_delete is OnDelete.RESTRICT
    ]
    return [_count_references(tables, ref) for ref in restricting]


def delete_with_references(
    tables: TableProvider, table_name: str, ids: DataFrame
) -> DeleteResult:
    """Delete the rows of a table whose ``id`` is in ``ids``.

    A RESTRICT foreign key blocks the delete of the referenced row, a CASCADE foreign key also
    deletes the referencing rows, and any other foreign key is set to null.
    """
    outcomes = _judge(tables, table_name, materialize(ids.select("id").distinct()))
    deleted_ids = outcomes.filter(col("outcome") == DELETED).select("id")
    return DeleteResult(remove_rows(tables, table_name, deleted_ids), outcomes)


def remove_rows(
    tables: TableProvider, table_name: str, ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables modified by deleting ``ids``, which must have no RESTRICT references."""
    updated_tables = {table_name: tables[table_name].join(ids, "id", "left_anti")}
    for name, columns, on_delete in _get_referencing_tables(table_name):
        if on_delete is not OnDelete.RESTRICT:
            updated_tables[name] = _apply_on_delete(
                tables[name], columns, on_delete, ids
            )
    return updated_tables


def deleted_images(table: DataFrame, deletes: DataFrame) -> DataFrame:
    """Build change records with before images for ``deletes`` (at most one per ``id``)."""
    images = table.select(
        "id",
        lit(DELETE).alias("operation"),
        struct("*").alias("old"),
        lit(None).cast(table.schema).alias("new"),
    )
    return deletes.join(images, "id")


def _judge(tables: TableProvider, table_name: str, ids: DataFrame) -> DataFrame:
    refs = _get_referencing_tables(table_name)
    existing_ids = tables[table_name].select("id").join(ids, "id", "left_semi")
    checked = flag_matches(ids, "id", existing_ids, "_is_stored")
    for ref in refs:
        # Aggregate first so that a hot id does not skew the shuffle. If the ids are small enough
        # to broadcast, the optimizer pushes the semi-join below the aggregation.
        counts = _count_references(tables, ref).join(ids, "id", "left_semi")
        checked = checked.join(counts, "id", "left").fillna({ref.table_name: 0})
    is_blocked = any_of(
        col(name) > 0 for name, _, on_delete in refs if on_delete is OnDelete.RESTRICT
    )
    outcome = (
        when(~col("_is_stored"), NOT_FOUND).when(is_blocked, BLOCKED).otherwise(DELETED)
    )
    return materialize(checked.withColumn("outcome", outcome).drop("_is_stored"))


def _apply_on_delete(
    df: DataFrame, columns: list[str], on_delete: OnDelete, deleted_ids: DataFrame
) -> DataFrame:
    for column in columns:
        if on_delete is OnDelete.CASCADE:
            is_child = col(column) == col("_deleted")
            df = df.join(deleted_ids.toDF("_deleted"), is_child, "left_anti")
        else:
            flagged = flag_matches(df, column, deleted_ids.distinct(), "_is_orphan")
            foreign_key = when(~col("_is_orphan"), col(column))
            df = flagged.withColumn(column, foreign_key).drop("_is_orphan")
    return df
