"""Audit trail jobs: writing the change log, archiving expired entries and building audit reports."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, struct, xxhash64

from waybill.functions.payloads import to_json_image
from waybill.functions.periods import utc_now
from waybill.operators import audit
from waybill.operators.feeds import DELETE, INSERT, UPDATE, get_table_changes
from waybill.operators.field_changes import field_changes
from waybill.plans import trail
from waybill.plans.trail import CHANGE_ARCHIVE, CHANGE_LOG, OWNER, BulkRun
from waybill.sources.catalog import CLIENTS, IMAGE_COLUMNS, ROW_CHANGES, STORED_TABLES
from waybill.sources.readers import read_table
from waybill.sources.spec import TableSpec
from waybill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def audit_change_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log redacted updates and deletes of parcels, clients and employees from the change feed."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    log_row_changes(warehouse, warehouse[ROW_CHANGES.name])
    return trail.read_changes_by_origin(warehouse, ROW_CHANGES.name)


def log_row_changes(warehouse: Warehouse, row_changes: DataFrame) -> None:
    """Append change feed rows to the change log, skipping those already logged or archived."""
    with warehouse.transaction() as transaction:
        trail.append_feed_changes(transaction, audit.build_change_log(row_changes))


def capture_snapshot_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    later_dir: str,
    table: str = CLIENTS.name,
    run_name: str | None = None,
    user: str = OWNER,
    as_of: datetime | None = None,
) -> DataFrame:
    """Log the diff between a table in the source directory and a later snapshot of it.

    The job is idempotent per ``run_name``. The default name includes both directories and a
    checksum of the diff, so the same directories are logged again when their content changes.
    """
    spec = STORED_TABLES[table]
    before, after = (
        read_table(spark, directory, spec) for directory in (source_dir, later_dir)
    )
    if run_name is None:
        changes = audit.capture_changes(before, after)
        checksum = changes.agg(bit_xor(xxhash64(to_json_image(struct("*"))))).first()[0]
        run_name = f"{table} from {source_dir} to {later_dir}, checksum {checksum}"
    run = BulkRun(run_name, user, as_of)
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return log_snapshot_changes(warehouse, spec, before, after, run)


def log_snapshot_changes(
    warehouse: Warehouse,
    spec: TableSpec,
    before: DataFrame,
    after: DataFrame,
    run: BulkRun,
) -> DataFrame:
    """Log the diff between two table snapshots once per run, and return the run's log entries."""
    if not warehouse.has_run(run.name):
        with warehouse.transaction(run.name) as transaction:
            run.log(transaction, spec, audit.capture_changes(before, after))
    return trail.read_changes_by_origin(warehouse, run.name)


def archive_change_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    *,
    days: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Move change log rows older than ``days`` days to the archive.

    Both tables are published atomically, so rows are never duplicated or lost. Logs the number of
    archived rows, and returns every row's header columns with its ``location``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cutoff = (as_of or utc_now()) - timedelta(days=days)
    retained, expired = audit.expire_log(warehouse[CHANGE_LOG], cutoff)
    expired_count = expired.count()
    if expired_count or not warehouse.is_published(CHANGE_ARCHIVE):
        with warehouse.transaction() as transaction:
            transaction.append(CHANGE_ARCHIVE, expired)
            transaction.replace(CHANGE_LOG, retained)
    logger.info(
        "moved %d log rows older than %d days to the archive", expired_count, days
    )
    return audit.build_log_index(warehouse[CHANGE_LOG], warehouse[CHANGE_ARCHIVE])


def audit_field_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return field-level changes (user, old and new value) from the change log and its archive."""
    return field_changes(
        trail.read_full_change_log(Warehouse(spark, source_dir, warehouse_dir))
    )


def parcel_version_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each changed parcel's versions and validity intervals, for point-in-time audits."""
    row_changes = Warehouse(spark, source_dir, warehouse_dir)[ROW_CHANGES.name]
    return audit.parcel_version_history(
        get_table_changes(row_changes, "parcels", INSERT, UPDATE, DELETE)
    )


def reconcile_change_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect lost updates and missing writes by comparing each change with the expected row state."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def reconcile_table(name: str) -> DataFrame:
        changes = get_table_changes(
            warehouse[ROW_CHANGES.name], name, INSERT, UPDATE, DELETE
        )
        mismatches = audit.reconcile_changes(changes, warehouse[name])
        return mismatches.select(
            "change_id", lit(name).alias("table_name"), *mismatches.columns[1:]
        )

    return reduce(DataFrame.union, map(reconcile_table, IMAGE_COLUMNS))


def user_activity_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report daily logins, claims, privilege requests, deletes, writes and business calls per user."""
    return audit.user_activity_report(Warehouse(spark, source_dir, warehouse_dir))
