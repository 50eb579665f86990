"""Bulk changes to stored tables: change feed merges and conditional updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from waybill.operators import audit, merges, mutation
from waybill.operators.feeds import CHANGE_ORDER, INSERT, UPDATE, get_table_changes
from waybill.operators.keys import flag_matches
from waybill.operators.mutation import Statement
from waybill.operators.privacy import ColumnEncryption
from waybill.operators.tenancy import Context
from waybill.operators.verdicts import is_accepted, reject, require_accepted, split
from waybill.operators.write_guards import update_under_policy
from waybill.plans import trail
from waybill.plans.ledger import Ledger
from waybill.plans.privacy import get_client_encryption
from waybill.plans.trail import OWNER, BulkRun
from waybill.sources.catalog import (
    CLIENTS,
    DEPARTMENTS,
    MOVEMENTS,
    PARCEL_CORE_COLUMNS,
    PARCELS,
    ROUTE_COLUMNS,
)
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Transaction, Warehouse

CLIENT_CHANGES = Ledger("merged_client_changes", "change_id")
PARCEL_UPDATES = Ledger("merged_parcel_updates", "change_id")
MOVEMENT_WRITES = Ledger("stamped_movement_writes", "change_id")
STATEMENT_OUTCOMES = "tenant_update_outcomes"

# The default update reverses the route of parcels due at the central hub from June 2025 on.
RETURN_TO_SENDER_CONDITION = (
    "arrival_department_id = 5 AND expected_delivery_period.hi >= '2025-06-01'"
)
RETURN_TO_SENDER_ASSIGNMENTS = MappingProxyType(
    {
        "departure_department_id": "arrival_department_id",
        "arrival_department_id": "departure_department_id",
    }
)

# The default tenant statements move recent parcels to another department and set a minimum weight.
TENANT_STATEMENTS = (
    Statement(
        "created_at >= TIMESTAMP_NTZ '2026-02-01'", {"departure_department_id": "3"}
    ),
    Statement("weight_kg < 1.5", {"weight_kg": "1.5"}),
)


def merge_client_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Merge the feed's client inserts, updates and deletes, and return the resulting table.

    Changes that would violate a constraint or orphan a parcel go to ``rejected_client_changes``.
    Each existing client that is updated or deleted is logged once, under the change that determined
    its final state. An encrypted table requires its ``key``, which is also used to encrypt the
    merged and rejected row images.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    encryption = get_client_encryption(warehouse, key, compared=["phone"])

    def process_batch(transaction: Transaction, changes_df: DataFrame) -> DataFrame:
        checked_df = merges.check_images(changes_df, CLIENTS, warehouse)
        checked_df = merges.block_referenced_deletes(checked_df, CLIENTS, warehouse)
        validated_df = _finalize_merge_outcomes(warehouse, CLIENT_CHANGES, checked_df)
        accepted_df, rejected_df = split(validated_df)
        # Quarantined row images always include the ciphertext columns to keep their schema stable.
        quarantine_df = ColumnEncryption(columns=CLIENTS.masked).seal_images(
            rejected_df
        )
        transaction.append(
            "rejected_client_changes", encryption.seal_images(quarantine_df)
        )
        merged_df = mutation.apply_changes(
            warehouse[CLIENTS.name], encryption.seal_images(accepted_df)
        )
        transaction.amend(CLIENTS.name, merged_df, changed=accepted_df)
        transaction.retire_ids(CLIENTS.name, warehouse.highest_id(CLIENTS.name))
        images_df = mutation.merge_images(warehouse[CLIENTS.name], accepted_df)
        trail.append_changes(
            transaction,
            CLIENT_CHANGES.table,
            audit.build_log_entries(images_df, CLIENTS),
        )
        return _select_ledger_entries(validated_df)

    CLIENT_CHANGES.apply(
        warehouse,
        get_table_changes(warehouse["row_changes"], CLIENTS.name),
        process_batch,
    )
    return encryption.open(warehouse[CLIENTS.name])


def merge_parcel_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge route, weight, value and tag corrections into the parcels table and log them.

    Rejected updates go to ``rejected_parcel_updates``. Returns every parcel with the number of
    valid updates it has received.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> DataFrame:
        parcels_df = warehouse[PARCELS.name]
        updates_df = materialize(
            updates_df.select(*CHANGE_ORDER, "user_name", "id", "new")
        )
        # Validation and audit logging only need the parcels referenced by an update.
        matched_df = parcels_df.join(
            updates_df.select("id").distinct(), "id", "left_semi"
        )
        affected_df = materialize(matched_df.select(*parcels_df.columns))
        tables = {
            PARCELS.name: affected_df,
            DEPARTMENTS.name: warehouse[DEPARTMENTS.name],
        }
        validated_df = _finalize_merge_outcomes(
            warehouse, PARCEL_UPDATES, merges.judge_parcel_updates(updates_df, tables)
        )
        accepted_df, rejected_df = split(validated_df)
        transaction.amend(
            PARCELS.name, merges.correct_parcels(parcels_df, accepted_df), accepted_df
        )
        transaction.append("rejected_parcel_updates", rejected_df)
        images_df = merges.correction_images(affected_df, accepted_df)
        trail.append_changes(
            transaction,
            PARCEL_UPDATES.table,
            audit.build_log_entries(images_df, PARCELS),
        )
        return _select_ledger_entries(validated_df)

    updates_df = get_table_changes(warehouse["row_changes"], PARCELS.name, UPDATE)
    PARCEL_UPDATES.apply(warehouse, updates_df, process_batch)
    is_valid = is_accepted() | (col("reason") == "superseded")
    counts_df = warehouse[PARCEL_UPDATES.table].filter(is_valid).groupBy("id").count()
    updates_accepted = coalesce("count", lit(0)).alias("updates_accepted")
    parcels_df = warehouse[PARCELS.name].join(counts_df, "id", "left")
    return parcels_df.select(
        "id", "tracking_number", *merges.CORRECTABLE, updates_accepted
    )


def stamp_event_time(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the feed's movement inserts and updates, using the write time as the event time.

    Returns the resulting movement history, with ``touched`` flagging the written rows.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def process_batch(transaction: Transaction, writes_df: DataFrame) -> DataFrame:
        validated_df = _finalize_merge_outcomes(
            warehouse,
            MOVEMENT_WRITES,
            reject(writes_df, missing_id=writes_df.id.isNull()),
        )
        timestamped_df = merges.stamp_event_time(split(validated_df).accepted)
        history_df = mutation.apply_changes(warehouse[MOVEMENTS.name], timestamped_df)
        transaction.amend(MOVEMENTS.name, history_df, changed=timestamped_df)
        return _select_ledger_entries(validated_df)

    writes_df = get_table_changes(
        warehouse["row_changes"], MOVEMENTS.name, INSERT, UPDATE
    )
    MOVEMENT_WRITES.apply(warehouse, writes_df, process_batch)
    written_ids_df = warehouse[MOVEMENT_WRITES.table].select("id").distinct()
    return flag_matches(warehouse[MOVEMENTS.name], "id", written_ids_df, "touched")


def _finalize_merge_outcomes(
    warehouse: Warehouse, ledger: Ledger, validated_df: DataFrame
) -> DataFrame:
    """Reject late changes that would overwrite a newer merged one, then materialize the result."""
    if warehouse.is_published(ledger.table):
        validated_df = merges.reject_superseded(
            validated_df, split(warehouse[ledger.table]).accepted
        )
    return materialize(validated_df)


def _select_ledger_entries(validated_df: DataFrame) -> DataFrame:
    return validated_df.select(*CHANGE_ORDER, "id", "reason")


def update_parcels_where(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    condition: str = RETURN_TO_SENDER_CONDITION,
    assignments: Mapping[str, str] = RETURN_TO_SENDER_ASSIGNMENTS,
    run_name: str | None = None,
    tenant: str | int | None = None,
    user: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Update the parcels matching a SQL condition, evaluating assignments against the old row.

    If ``tenant`` is set, only parcels visible to it are affected. The whole update fails if it
    would violate that tenant's policy or a table constraint. It is applied once per ``run_name``,
    which defaults to the statement text. Returns every parcel with a ``touched`` flag.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    statement = Statement(condition, assignments)
    context = Context(user=OWNER) if tenant is None else Context(tenant, user)
    run = BulkRun(
        run_name or _format_statement_name(statement, context),
        user or _resolve_user_name(context),
        as_of,
    )
    if not warehouse.has_run(run.name):
        with warehouse.transaction(run.name) as transaction:
            outcomes_df = _execute_statement(transaction, statement, context, run)
            require_accepted(
                reject(outcomes_df, check_failed=col("fails")), "updated parcels"
            )
    updated_ids_df = trail.read_changes_by_origin(warehouse, run.name).select(
        col("record_id").cast("bigint")
    )
    return flag_matches(
        warehouse[PARCELS.name].select(*PARCEL_CORE_COLUMNS),
        "id",
        updated_ids_df,
        "touched",
    )


def update_parcels_as_tenant(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    statements: Sequence[Statement] = TENANT_STATEMENTS,
    run_name: str | None = None,
    tenant: str | int | None = 1,
    user: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run conditional updates in order under a tenant's row-level security policy.

    The auditor and owner bypass the policy. Otherwise, a statement matches only parcels visible to
    the tenant. Any parcel that would not depart from the tenant's department after the update is
    marked ``check_failed``; the other matches are then ``rolled_back``, and nothing is changed or
    logged. The statements are applied once per ``run_name``, which defaults to their text. Returns
    the ``outcome`` for each statement and matched parcel, with the parcel's current values.
    """
    if not statements:
        raise ValueError("there must be a statement to run")
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    context = Context(tenant, user)
    script_name = run_name or "; ".join(
        _format_statement_name(statement, context) for statement in statements
    )
    outcome_dfs = []
    for statement_no, statement in enumerate(statements, 1):
        run = BulkRun(
            f"statement {statement_no} of {script_name}",
            _resolve_user_name(context),
            as_of,
        )
        if not warehouse.has_run(run.name):
            with warehouse.transaction(run.name) as transaction:
                outcomes_df = _execute_statement(transaction, statement, context, run)
                numbered_df = outcomes_df.select(
                    lit(statement_no).alias("statement_no"), "id", "outcome"
                )
                transaction.append(STATEMENT_OUTCOMES, numbered_df)
        outcome_dfs.append(warehouse.written_by(run.name, STATEMENT_OUTCOMES))
    joined_df = reduce(DataFrame.union, outcome_dfs).join(
        warehouse[PARCELS.name], "id", "left"
    )
    return joined_df.select(
        "statement_no", "id", "outcome", *ROUTE_COLUMNS, "weight_kg"
    )


def _format_statement_name(statement: Statement, context: Context) -> str:
    scope = "" if context.sees_everything else f" AS TENANT {context.tenant}"
    return f"UPDATE parcels {statement}{scope}"


def _resolve_user_name(context: Context) -> str:
    return context.user or f"tenant {context.tenant}"


def _execute_statement(
    transaction: Transaction, statement: Statement, context: Context, run: BulkRun
) -> DataFrame:
    """Apply and log a statement unless it violates the policy; return matched rows' outcomes."""
    warehouse = transaction.warehouse
    update = update_under_policy(warehouse, context, *statement.expressions())
    update = update._replace(changes=materialize(update.changes))
    violates_policy = not update.changes.filter("fails").isEmpty()
    if not violates_policy:
        mutation.require_valid_update(
            update, list(statement.assignments), PARCELS, warehouse
        )
        transaction.amend(PARCELS.name, *update)
        run.log(transaction, PARCELS, update.changes)
    default_outcome = "rolled_back" if violates_policy else "updated"
    outcome = when(col("fails"), "check_failed").otherwise(default_outcome)
    return update.changes.withColumn("outcome", outcome)
