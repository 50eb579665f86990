"""Streaming rate limit and temporary grant checks for parcel deletes. Outcomes are final."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import grants, rate_limit
from waybill.operators.feeds import REQUEST_ORDER, filter_events_by_type
from waybill.operators.quota import DELETE_LIMIT, DELETE_WINDOW, Quota
from waybill.operators.verdicts import split
from waybill.plans.deletes import GRANT_REQUESTS, record_grants
from waybill.plans.ledger import Ledger
from waybill.plans.trail import AUDIT_SCHEMAS, GRANT_LOG
from waybill.sources.catalog import SESSION_EVENTS
from waybill.sources.readers import read_stream
from waybill.sources.scratch import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.judging import ValidatedStream, LatestByKey
from waybill.streaming.recent_deletes import RecentDeletes

RATE_LIMIT_OUTCOMES = Ledger("delete_rate_verdicts", "event_id")
GRANT_OUTCOMES = Ledger("delete_grant_verdicts", "event_id")

# How long, in event time, an accepted delete is retained in the rate limiter's state.
STATE_TTL = timedelta(hours=1)


def stream_delete_guard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    limit: int = DELETE_LIMIT,
    window: timedelta = DELETE_WINDOW,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Rate-limit a stream of delete attempts to prevent mass deletion.

    The state holds each user's accepted deletes for one hour of event time (or ``window``, if
    longer), so users idle for that long are evicted. An attempt that arrives after its state has
    expired is checked only against its own micro-batch.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    quota = Quota(limit, window)

    def validate(
        transaction: Transaction, attempts: DataFrame, state: DataFrame
    ) -> DataFrame:
        validated = rate_limit.limit_delete_rate(attempts, quota, state)
        outcomes = materialize(
            validated.select("event_id", "user_name", "event_time", "reason")
        )
        transaction.append(RATE_LIMIT_OUTCOMES.table, outcomes)
        return split(outcomes).accepted

    stream = ValidatedStream(
        warehouse, [RATE_LIMIT_OUTCOMES], RecentDeletes(max(STATE_TTL, window))
    )
    events = read_stream(spark, source_dir, SESSION_EVENTS, files_per_batch)
    return stream.run(
        events.filter(events.event_type == "delete_parcel"), validate, interval
    )


def stream_temporary_grants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Issue temporary grants and check deletes against them, keeping each session's latest grant.

    A delete that arrives after its grant has been superseded by a newer one is rejected.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def validate(
        transaction: Transaction, events: DataFrame, state: DataFrame
    ) -> DataFrame:
        requests = grants.requested_grants(
            filter_events_by_type(events, "request_privilege")
        )
        decisions = materialize(
            grants.issue_temporary_grants(requests, warehouse["employees"])
        )
        unrecorded = stream.pending(GRANT_REQUESTS, decisions)
        transaction.append(GRANT_REQUESTS.table, record_grants(transaction, unrecorded))
        issued = split(decisions).accepted
        deletes = filter_events_by_type(events, "delete_parcel")
        validated = grants.check_temporary_grants(deletes, issued.unionByName(state))
        outcomes = validated.select(
            "event_id", "grant_event_id", "expires_at", "reason"
        )
        transaction.append(GRANT_OUTCOMES.table, outcomes)
        return issued

    operator = LatestByKey(AUDIT_SCHEMAS[GRANT_LOG], "session_id", REQUEST_ORDER)
    stream = ValidatedStream(warehouse, [GRANT_OUTCOMES, GRANT_REQUESTS], operator)
    events = read_stream(spark, source_dir, SESSION_EVENTS, files_per_batch)
    relevant_events = events.filter(
        events.event_type.isin("request_privilege", "delete_parcel")
    )
    return stream.run(relevant_events, validate, interval)
