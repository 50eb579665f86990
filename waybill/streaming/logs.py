"""Streaming jobs that append events to audit logs.

Spark's streaming deduplication drops redelivered events, and its Parquet sink writes each batch
exactly once. There is no watermark, so late rows are always logged. The sink directory is part of
the log table. If another job, such as archiving, rewrites that table, the stream starts a new sink
and rereads the feed to backfill any missing entries.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import audit
from waybill.operators.feeds import filter_events_by_type
from waybill.plans import trail
from waybill.plans.trail import CHANGE_ARCHIVE, CHANGE_LOG, LOGIN_LOG
from waybill.sources.catalog import ROW_CHANGES, SESSION_EVENTS
from waybill.sources.layouts import SINK_PREFIX
from waybill.sources.readers import read_stream
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import get_checkpoint_location, run_query


def _append_stream(
    warehouse: Warehouse,
    entries: DataFrame,
    interval: timedelta | None,
    log: str,
    *archives: str,
) -> None:
    """Append deduplicated entries, skipping any another job wrote to the log or its archives."""
    tables = filter(warehouse.is_published, (log, *archives))
    paths = [path for name in tables for path in warehouse.locations(name)]
    dir_names = (path.rpartition("/")[2] for path in paths)
    sink = next(
        (n for n in dir_names if n.startswith(SINK_PREFIX)),
        SINK_PREFIX + uuid.uuid4().hex,
    )
    if other_paths := [path for path in paths if not path.endswith(sink)]:
        existing_ids = warehouse.spark.read.schema("log_id bigint").parquet(
            *other_paths
        )
        entries = entries.join(existing_ids, "log_id", "left_anti")

    with warehouse.transaction() as transaction:
        transaction.attach(log, sink, entries.schema)
    writer = entries.writeStream.format("parquet").option(
        "path", f"{warehouse.root}/{log}/{sink}"
    )
    run_query(writer, get_checkpoint_location(warehouse, sink), interval)


def stream_change_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Write each change in the row change feed to the redacted change log exactly once."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    changes = read_stream(spark, source_dir, ROW_CHANGES, files_per_batch)
    entries = trail.add_feed_log_metadata(audit.build_change_log(changes))
    _append_stream(warehouse, entries, interval, CHANGE_LOG, CHANGE_ARCHIVE)
    return trail.read_changes_by_origin(warehouse, ROW_CHANGES.name)


def stream_login_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: timedelta | None = None,
) -> DataFrame:
    """Append each login to the login log exactly once, even if it is late or duplicated."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    logins = filter_events_by_type(
        read_stream(spark, source_dir, SESSION_EVENTS, files_per_batch), "login"
    )
    _append_stream(warehouse, audit.login_log(logins), interval, LOGIN_LOG.table)
    return warehouse[LOGIN_LOG.table]
