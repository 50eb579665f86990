"""Streaming validation of parcel registrations and status changes. Outcomes are final."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from waybill.operators import registration, tracking
from waybill.operators.feeds import REQUEST_ORDER
from waybill.operators.keys import last_per_key
from waybill.operators.verdicts import split
from waybill.plans import shipping
from waybill.plans.privacy import get_client_encryption
from waybill.plans.shipping import REGISTRATIONS, STATUS_CHANGES
from waybill.sources.catalog import (
    CLIENTS,
    MOVEMENTS,
    PARCELS,
    PARTY_COLUMNS,
    REGISTRATION_REQUESTS,
    STATUS_REQUESTS,
)
from waybill.sources.readers import read_stream
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.judging import ValidatedStream, LatestByKey

_CLIENT_STATE_SCHEMA = "person string, client_id bigint, version bigint"
_STATUS_COLUMNS = ["tracking_number", "parcel_id", "status_id", "event_timestamp"]
_STATUS_STATE_SCHEMA = (
    "tracking_number string, parcel_id bigint, status_id int, event_timestamp timestamp_ntz, "
    "version bigint"
)


def stream_register_parcels(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Register shipments from a stream, reusing clients created by earlier micro-batches.

    The state maps each person to a client id. If phone numbers are encrypted, people are identified
    in the state only by keyed digests.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    encryption = get_client_encryption(warehouse, key, compared=["phone"])
    used_numbers, person_key = (
        shipping.taken_numbers(warehouse),
        registration.person_key(),
    )
    if "phone" in encryption.columns:
        person_key = encryption.cipher.digest(person_key).alias("person")

    def load_client_state() -> DataFrame:
        clients = encryption.open(warehouse[CLIENTS.name])
        return clients.groupBy(person_key).agg(F.min("id").alias("client_id"))

    def extract_parties(requests: DataFrame) -> DataFrame:
        return registration.mentions_in(requests).select("*", person_key)

    def validate(
        transaction: Transaction, requests: DataFrame, state: DataFrame
    ) -> DataFrame:
        requests = registration.with_references(
            stream.pending(REGISTRATIONS, requests), warehouse
        )
        people = (
            extract_parties(requests).select("person", *registration.PERSON).distinct()
        )
        existing_clients = people.join(state.dropna(subset=["client_id"]), "person")
        outcomes = shipping.write_registrations(
            transaction, requests, existing_clients, used_numbers, encryption
        )
        transaction.append(REGISTRATIONS.table, outcomes)
        accepted = extract_parties(requests).join(
            split(outcomes).accepted, "request_id"
        )
        client_ids = accepted.select(
            "person", array(*PARTY_COLUMNS)[col("party_no")].alias("client_id")
        )
        return client_ids.filter(
            col("client_id") > warehouse.highest_id(CLIENTS.name)
        ).distinct()

    operator = LatestByKey(
        _CLIENT_STATE_SCHEMA, "person", ["version"], asked=extract_parties
    )
    stream = ValidatedStream(warehouse, [REGISTRATIONS], operator, load_client_state)
    requests = read_stream(spark, source_dir, REGISTRATION_REQUESTS, files_per_batch)
    return stream.run(requests, validate, interval).drop("request_time")


def stream_status_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Apply status changes from a stream, keeping each parcel's current status as state.

    The state is seeded from the stored history and never expires. A request older than its parcel's
    last accepted request is rejected as ``late``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def load_status_state() -> DataFrame:
        by_tracking_number = warehouse[PARCELS.name].groupBy("tracking_number")
        parcels = by_tracking_number.agg(F.min("id").alias("parcel_id"))
        current_statuses = tracking.latest_status(warehouse[MOVEMENTS.name])
        return parcels.join(current_statuses, "parcel_id", "left").select(
            *_STATUS_COLUMNS
        )

    def validate(
        transaction: Transaction, requests: DataFrame, state: DataFrame
    ) -> DataFrame:
        requests = stream.pending(STATUS_CHANGES, requests)
        parcels = state.withColumnRenamed("parcel_id", "id")
        outcomes = shipping.write_status_changes(transaction, requests, parcels, state)
        transaction.append(STATUS_CHANGES.table, outcomes)
        latest_accepted = last_per_key(
            split(outcomes).accepted, ["parcel_id"], REQUEST_ORDER
        )
        updates = latest_accepted.join(
            state.select("parcel_id", "tracking_number"), "parcel_id"
        )
        return updates.withColumnRenamed("request_time", "event_timestamp").select(
            *_STATUS_COLUMNS
        )

    operator = LatestByKey(_STATUS_STATE_SCHEMA, "tracking_number", ["version"])
    stream = ValidatedStream(warehouse, [STATUS_CHANGES], operator, load_status_state)
    requests = read_stream(spark, source_dir, STATUS_REQUESTS, files_per_batch)
    outcomes = stream.run(requests, validate, interval)
    return outcomes.select("request_id", "reason", "parcel_id", "status_id")
