"""Audit records: masked change logs, call and login logs, and audit reports."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    when,
)

from waybill.functions.payloads import to_json_image
from waybill.functions.periods import timestamp_literal
from waybill.operators.feeds import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    UPDATE,
    get_table_changes,
)
from waybill.operators.ordered import (
    count_before,
    last_before,
    next_row,
    with_running_aggregates,
)
from waybill.operators.privacy import redact_image
from waybill.operators.verdicts import is_accepted
from waybill.sources.catalog import CLIENTS, EMPLOYEES, PARCELS
from waybill.sources.readers import TableProvider
from waybill.sources.scratch import materialize
from waybill.sources.spec import TableSpec

# Updates and deletes of these tables are logged; inserts and movements are not.
AUDITED_TABLES = (PARCELS, CLIENTS, EMPLOYEES)
AUDITED_SCHEMA = "app"

# Roles belong to a login rather than to the employee's row.
_UNLOGGED_COLUMNS = ("db_roles",)

_EVENT_COUNTERS = {
    "logins": "login",
    "context_claims": "set_context",
    "privilege_requests": "request_privilege",
    "delete_attempts": "delete_parcel",
}


def build_log_entries(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build redacted change-log rows for one table's updates and deletes."""
    operation = col("operation")
    old, new = (
        redact_image(col(side), spec).dropFields(*_UNLOGGED_COLUMNS)
        for side in ("old", "new")
    )
    return changes.filter(operation.isin(UPDATE, DELETE)).select(
        "change_id",
        lit(AUDITED_SCHEMA).alias("table_schema"),
        lit(spec.name).alias("table_name"),
        col("id").cast("string").alias("record_id"),
        operation,
        col("user_name").alias("changed_by"),
        "change_time",
        to_json_image(old).alias("old_data"),
        to_json_image(when(operation == UPDATE, new)).alias("new_data"),
    )


def build_change_log(row_changes: DataFrame) -> DataFrame:
    """Build the change log for all audited tables from a multi-table change feed."""
    logs = [
        build_log_entries(
            get_table_changes(row_changes, spec.name, UPDATE, DELETE), spec
        )
        for spec in AUDITED_TABLES
    ]
    return reduce(DataFrame.unionByName, logs)


def attribute_changes(changes: DataFrame, user: str, as_of: datetime) -> DataFrame:
    """Add a user and timestamp to a bulk statement's changes, which have no source feed row."""
    audit_columns = {
        "change_id": lit(None).cast("bigint"),
        "change_time": timestamp_literal(as_of),
    }
    return changes.withColumns(audit_columns | {"user_name": lit(user)})


def capture_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of a table and return the updates and deletes."""
    old = before.select("id", struct(*before.columns).alias("old"))
    new = after.select("id", struct(*before.columns).alias("new"))
    operation = when(col("new").isNull(), DELETE).otherwise(UPDATE)
    return (
        old.join(new, "id", "left")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("id", operation.alias("operation"), "old", "new")
    )


class RetentionSplit(NamedTuple):
    """A change log split at a retention cutoff."""

    live: DataFrame
    expired: DataFrame


def expire_log(log: DataFrame, cutoff: datetime) -> RetentionSplit:
    """Split a change log into live rows and expired rows (strictly older than ``cutoff``)."""
    is_expired = col("change_time") < timestamp_literal(cutoff)
    return RetentionSplit(log.filter(~is_expired), log.filter(is_expired))


def build_log_index(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the metadata of every change-log row with its ``location`` (live or archive)."""
    index_columns = ["log_id", "table_name", "operation", "changed_by", "change_time"]
    return live.select(*index_columns, lit("live").alias("location")).unionByName(
        archive.select(*index_columns, lit("archive").alias("location"))
    )


def build_call_log(
    validated_requests: DataFrame, feed: TableSpec, function_name: str
) -> DataFrame:
    """Build one log row per validated request in a feed, with its masked arguments and outcome."""
    param_names = [
        field.name
        for field in feed.fields_except("request_id", "request_time", "user_name")
    ]
    masked_args = redact_image(struct(*param_names), feed)
    input_params = struct(
        *(masked_args[name].alias(f"p_{name}") for name in param_names)
    )
    return validated_requests.select(
        lit(function_name).alias("function_name"),
        "request_id",
        col("request_time").alias("call_time"),
        col("user_name").alias("caller_role"),
        to_json_image(input_params).alias("input_params"),
        is_accepted().alias("success"),
    )


def login_log(logins: DataFrame) -> DataFrame:
    """Map login events to the login log schema."""
    return logins.select(
        col("event_id").alias("log_id"),
        col("event_time").alias("login_time"),
        col("user_name").alias("session_user_name"),
        "current_user_name",
        "client_ip",
    )


def parcel_version_history(parcel_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of changed parcels; a version is valid until the next change."""
    creates_version = col("operation") != DELETE
    changes = parcel_changes.filter(col("id").isNotNull()).select(
        "id",
        *CHANGE_ORDER,
        "operation",
        "user_name",
        "new.weight_kg",
        "new.declared_value",
    )
    history = with_running_aggregates(
        materialize(changes),
        ["id"],
        CHANGE_ORDER,
        earlier_versions=count_before(creates_version),
        successor=next_row("change_time", "operation"),
    )
    return history.filter(creates_version).select(
        col("id").alias("parcel_id"),
        (col("earlier_versions") + 1).alias("version"),
        "change_id",
        col("change_time").alias("valid_from"),
        col("successor.change_time").alias("valid_to"),
        col("successor.operation").alias("ended_by"),
        col("user_name").alias("changed_by"),
        "weight_kg",
        "declared_value",
    )


def reconcile_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Check each of a table's changes against its expected before image, assuming all were applied.

    The expected image is the result of the previous change, or the stored row if there is none.
    The ``finding`` is ``already_exists``, ``missing_row``, ``stale_image`` with its
    ``differing_columns``, or null.
    """
    fields = changes.schema["new"].dataType.names
    operation = col("operation")
    previous = col("previous")
    expected = col("expected")
    after_image = struct(
        "change_id", when(operation != DELETE, col("new")).alias("row")
    )
    keyed_changes = changes.filter("id IS NOT NULL").select(
        "id", *CHANGE_ORDER, "operation", "old", "new"
    )
    with_previous = with_running_aggregates(
        materialize(keyed_changes),
        ["id"],
        CHANGE_ORDER,
        previous=last_before(after_image),
    )
    # Only a row's first change needs the stored row. Join the rest on change_id to avoid skew
    # from hot keys.
    join_key = when(previous.isNull(), col("id")).otherwise(col("change_id"))
    snapshot = stored.select(
        col("id").alias("stored_id"), struct(*fields).alias("stored")
    )
    with_expected = with_previous.join(
        snapshot, join_key == col("stored_id"), "left"
    ).withColumn(
        "expected", when(previous.isNull(), col("stored")).otherwise(previous["row"])
    )

    should_compare = (operation != INSERT) & expected.isNotNull()
    mismatches = {
        name: ~expected[name].eqNullSafe(col("old")[name]) for name in sorted(fields)
    }
    differing_columns = array_compact(
        array(*(when(should_compare & mismatches[n], n) for n in mismatches))
    )
    finding = (
        when(operation == INSERT, when(expected.isNotNull(), "already_exists"))
        .when(expected.isNull(), "missing_row")
        .when(size("differing_columns") > 0, "stale_image")
    )
    return with_expected.withColumn("differing_columns", differing_columns).select(
        "change_id",
        col("id").alias("record_id"),
        previous["change_id"].alias("previous_change_id"),
        finding.alias("finding"),
        "differing_columns",
    )


def user_activity_report(feeds: TableProvider) -> DataFrame:
    """Count attempted actions per user and day across sessions, row writes and business calls."""
    events = _select_daily_activity(
        feeds["session_events"], "event_id", "event_time", "event_type", "client_ip"
    )
    event_type = col("event_type")
    session_counts = events.groupBy("user_name", "day").agg(
        count_distinct(when(event_type == "login", col("client_ip"))).alias(
            "distinct_ips"
        ),
        *(
            count_if(event_type == kind).alias(name)
            for name, kind in _EVENT_COUNTERS.items()
        ),
    )
    feed_counts = [
        _select_daily_activity(feeds[feed], key, time_column)
        .groupBy("user_name", "day")
        .agg(count("*").alias(name))
        for feed, key, time_column, name in (
            ("row_changes", "change_id", "change_time", "row_writes"),
            ("registration_requests", "request_id", "request_time", "business_calls"),
            ("status_requests", "request_id", "request_time", "business_calls"),
        )
    ]
    activity = session_counts
    for counts in feed_counts:
        activity = activity.unionByName(counts, allowMissingColumns=True)
    logins, *other_events = _EVENT_COUNTERS
    counters = [logins, "distinct_ips", *other_events, "row_writes", "business_calls"]
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in counters]
    return activity.groupBy("user_name", "day").agg(*totals)


def _select_daily_activity(
    feed: DataFrame, key: str, time_column: str, *extra_columns: str
) -> DataFrame:
    return feed.select(
        key, "user_name", col(time_column).cast("date").alias("day"), *extra_columns
    ).distinct()
