"""Keyed state for each user's recently accepted deletes, with an event-time TTL."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_millis,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from waybill.functions.periods import EPOCH, epoch_micros, timestamp_literal
from waybill.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_DELETE_EVENT_COLUMNS = ["millis", "micros", "event_id"]


@dataclass(frozen=True)
class RecentDeletes:
    """Retains accepted deletes until they are ``lifetime`` older than the stream's latest event.

    Users with no remaining deletes are evicted. An attempt behind the watermark gets no state, but
    is still validated because the attempts themselves bypass this operator.
    """

    lifetime: timedelta
    columns = "user_name string, event_id bigint, event_time timestamp_ntz"

    def recall(self, attempts: DataFrame, changelog: DataFrame) -> DataFrame:
        """Return ``user_name`` and ``event_time`` of the retained deletes for a batch's users."""
        micros = epoch_micros(col("event_time"))
        # Clamp the time: future values must not advance the watermark, and Spark requires a
        # timestamp after the Unix epoch.
        clamped_ts = least(
            timestamp_micros(greatest(micros, lit(1000))), current_timestamp()
        )
        lookups = attempts.select(*changelog.columns).mapInArrow(
            _preaggregate_by_user, self.columns
        )
        df = lookups.withColumn("is_accepted", lit(False)).union(
            changelog.select("*", lit(True))
        )
        timestamped = df.withColumns(
            {"micros": micros, "clock": clamped_ts, "millis": unix_millis(clamped_ts)}
        )
        recent_deletes = (
            timestamped.drop("event_time")
            .withWatermark("clock", f"{self.lifetime.total_seconds()} seconds")
            .groupBy("user_name")
            .applyInPandasWithState(
                _remember,
                "user_name string, micros bigint",
                "deletes array<array<bigint>>",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        event_time = timestamp_add("MICROSECOND", "micros", timestamp_literal(EPOCH))
        return recent_deletes.select("user_name", event_time.alias("event_time"))


def _preaggregate_by_user(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate attempts before the shuffle to avoid skew from high-volume users."""
    for batch in batches:
        by_user = pa.table(batch).group_by("user_name", use_threads=False)
        latest = by_user.aggregate([("event_id", "max"), ("event_time", "max")])
        yield from latest.rename_columns(batch.column_names).to_batches()


def _remember(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add a user's accepted deletes to the state, emit all if requested, and evict expired ones."""
    deletes = set(map(tuple, state.get[0])) if state.exists else set()
    is_requested = False
    for pdf in () if state.hasTimedOut else chunks:
        is_requested |= not pdf["is_accepted"].all()
        deletes.update(
            map(
                tuple,
                pdf.loc[pdf["is_accepted"], _DELETE_EVENT_COLUMNS].to_numpy().tolist(),
            )
        )

    if unexpired := sorted(
        entry for entry in deletes if entry[0] >= state.getCurrentWatermarkMs()
    ):
        state.update((unexpired,))
        state.setTimeoutTimestamp(unexpired[-1][0])
    else:
        state.remove()
    if is_requested and deletes:
        yield pd.DataFrame(
            {"user_name": key[0], "micros": [micros for _, micros, _ in deletes]}
        )
