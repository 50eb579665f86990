"""Audit tables shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from waybill.functions.periods import utc_now
from waybill.operators import audit
from waybill.operators.feeds import CHANGE_ORDER
from waybill.operators.keys import assign_ids, unseen
from waybill.plans.ledger import Ledger
from waybill.sources.catalog import ROW_CHANGES
from waybill.sources.scratch import materialize
from waybill.sources.spec import TableSpec
from waybill.sources.warehouse import Transaction, Warehouse

CHANGE_LOG = "row_change_log"
CHANGE_ARCHIVE = "row_change_log_archive"
CALL_LOG = "function_calls"
GRANT_LOG = "temp_access_log"
LOGIN_LOG = Ledger("login_log", "log_id")

# ``origin`` identifies the source feed or run; ``change_id`` identifies the feed row, if any.
_CHANGE_LOG_COLUMNS = (
    "log_id bigint, change_id bigint, table_schema string, table_name string, record_id string, "
    "operation string, changed_by string, change_time timestamp_ntz, old_data string, "
    "new_data string, origin string"
)

# Change feed entries reuse their change id as ``log_id``; all other entries get ids above this.
_MAX_FEED_ID = 9 * 10**18

AUDIT_SCHEMAS = {
    CHANGE_LOG: _CHANGE_LOG_COLUMNS,
    CHANGE_ARCHIVE: _CHANGE_LOG_COLUMNS,
    LOGIN_LOG.table: (
        "log_id bigint, login_time timestamp_ntz, session_user_name string, "
        "current_user_name string, client_ip string"
    ),
    GRANT_LOG: (
        "request_id bigint, request_time timestamp_ntz, caller_role string, operation string, "
        "expires_at timestamp_ntz, session_id bigint"
    ),
}

# Name of the run that logs requests without applying them.
CALL_PRELOG_JOB = "log_calls"

# Default audit user for bulk jobs.
OWNER = "app_owner"


def append_changes(transaction: Transaction, origin: str, *entries: DataFrame) -> None:
    """Append a job's entries to the change log, assigning new ids in chronological order."""
    last_id = transaction.retired_id(CHANGE_LOG) or _MAX_FEED_ID
    entries_df = materialize(reduce(DataFrame.union, entries))
    sort_columns = [*CHANGE_ORDER, "table_name", "record_id", "new_data"]
    row_count = entries_df.count()
    numbered_df = assign_ids(
        entries_df, sort_columns, last_id, "log_id", size=row_count
    )
    log_df = numbered_df.select(
        "log_id", *entries_df.columns, lit(origin).alias("origin")
    )
    transaction.append(CHANGE_LOG, log_df)
    transaction.retire_ids(CHANGE_LOG, last_id + row_count)


def add_feed_log_metadata(entries_df: DataFrame) -> DataFrame:
    """Add the ``log_id`` and ``origin`` columns to change feed entries."""
    change_id = col("change_id")
    overflow_error = raise_error(f"change ids above {_MAX_FEED_ID} are reserved")
    log_id = (
        when(change_id <= _MAX_FEED_ID, change_id)
        .otherwise(overflow_error)
        .alias("log_id")
    )
    return entries_df.select(log_id, "*", lit(ROW_CHANGES.name).alias("origin"))


def append_feed_changes(transaction: Transaction, entries_df: DataFrame) -> None:
    """Append change feed entries that are not already in the change log or its archive."""
    entries_df = add_feed_log_metadata(entries_df)
    if transaction.warehouse.is_published(CHANGE_LOG):
        entries_df = unseen(
            entries_df,
            read_changes_by_origin(transaction.warehouse, ROW_CHANGES.name),
            "log_id",
        )
    transaction.append(CHANGE_LOG, entries_df)


def read_full_change_log(warehouse: Warehouse) -> DataFrame:
    """Return all change log entries, including archived ones."""
    log_df = warehouse[CHANGE_LOG]
    if warehouse.is_published(CHANGE_ARCHIVE):
        log_df = log_df.unionByName(warehouse[CHANGE_ARCHIVE])
    return log_df


def read_changes_by_origin(warehouse: Warehouse, origin: str) -> DataFrame:
    """Return the live and archived change log entries for ``origin``."""
    return (
        read_full_change_log(warehouse)
        .filter(col("origin") == origin)
        .drop("origin", "change_id")
    )


def append_calls(
    transaction: Transaction,
    validated_df: DataFrame,
    feed: TableSpec,
    function_name: str,
    prelog: bool = False,
) -> None:
    """Append validated requests to the call log, skipping any that are already logged.

    Each request is applied only once, so deduplication is needed only when calls are logged before
    being applied: when ``prelog`` is set or the prelog job has already run.
    """
    warehouse = transaction.warehouse
    calls_df = audit.build_call_log(validated_df, feed, function_name)
    if warehouse.is_published(CALL_LOG) and (
        prelog or warehouse.has_run(CALL_PRELOG_JOB)
    ):
        logged_df = warehouse[CALL_LOG].filter(col("function_name") == function_name)
        calls_df = unseen(calls_df, logged_df, "request_id")
    transaction.append(CALL_LOG, calls_df)


@dataclass(frozen=True)
class BulkRun:
    """Audit metadata for one run of a bulk statement: run name, user and timestamp."""

    name: str
    user: str = OWNER
    as_of: datetime | None = None
    _started: datetime = field(default_factory=utc_now, init=False, repr=False)

    def entries(self, spec: TableSpec, changes_df: DataFrame) -> DataFrame:
        """Build change log entries for this run's changes to one table."""
        attributed_df = audit.attribute_changes(
            changes_df, self.user, self.as_of or self._started
        )
        return audit.build_log_entries(attributed_df, spec)

    def log(
        self, transaction: Transaction, spec: TableSpec, changes_df: DataFrame
    ) -> None:
        """Log this run's changes to one table."""
        append_changes(transaction, self.name, self.entries(spec, changes_df))
