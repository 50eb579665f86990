"""Filtered, deduplicated views of the raw feeds, which may deliver a row more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from waybill.sources.catalog import IMAGE_COLUMNS

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# The order in which each feed's rows are applied.
CHANGE_ORDER = ["change_time", "change_id"]
REQUEST_ORDER = ["request_time", "request_id"]

_EVENT_HEADER = ["event_id", "event_time", "session_id", "user_name"]
_EVENT_DETAILS = {
    "login": ["current_user_name", "client_ip"],
    "set_context": ["actor_id", "segment_id"],
    "request_privilege": ["operation", "duration_min"],
    "delete_parcel": ["parcel_id", "statement_id", "segment_id"],
}


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed on its first column, which is its record key."""
    return feed.dropDuplicates(feed.columns[:1])


def filter_events_by_type(session_events: DataFrame, event_type: str) -> DataFrame:
    """Return the deduplicated session events of one type, with the columns that type uses."""
    events = session_events.filter(col("event_type") == event_type)
    return deduplicate_feed(events.select(*_EVENT_HEADER, *_EVENT_DETAILS[event_type]))


def get_staged_rows(staged_rows: DataFrame, table_name: str) -> DataFrame:
    """Return the deduplicated staged rows for one target table."""
    table_rows = staged_rows.filter(col("target_table") == table_name)
    return deduplicate_feed(table_rows.select("line_id", "staged_at", "payload"))


def get_table_changes(
    row_changes: DataFrame, table_name: str, *operations: str
) -> DataFrame:
    """Return one table's deduplicated changes, filtered to ``operations`` if any are given.

    The table's before and after images are renamed to ``old`` and ``new``. ``id`` identifies the
    affected row and comes from ``old`` for a delete and from ``new`` otherwise.
    """
    old_column, new_column = IMAGE_COLUMNS[table_name]
    changes = row_changes.filter(col("table_name") == table_name)
    if operations:
        changes = changes.filter(col("operation").isin(*operations))
    row_id = when(col("operation") == DELETE, col("old.id")).otherwise(col("new.id"))
    return (
        changes.withColumnsRenamed({old_column: "old", new_column: "new"})
        .drop("table_name", *(name for pair in IMAGE_COLUMNS.values() for name in pair))
        .dropDuplicates(["change_id"])
        .withColumn("id", row_id)
    )
