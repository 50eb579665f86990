"""Actual transit times per leg, derived from parcel scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from waybill.functions import codes
from waybill.functions.periods import epoch_micros
from waybill.operators.keys import join_aggregate
from waybill.operators.ordered import (
    count_before,
    last_before,
    next_row,
    with_running_aggregates,
    sum_before,
)
from waybill.sources.scratch import materialize

_MICROS_PER_MINUTE = 60_000_000
_SCAN_ORDER = ["event_timestamp", "id"]


def leg_traversals(movements: DataFrame) -> DataFrame:
    """Return the ``segment_id`` and duration in ``micros`` of each completed leg traversal.

    A traversal is a run of a parcel's consecutive scans on one leg, and ends at its first scan on
    another. Scans after the parcel's first terminal status are ignored.
    """
    history = with_running_aggregates(
        movements.select("parcel_id", *_SCAN_ORDER, "segment_id", "status_id"),
        ["parcel_id"],
        _SCAN_ORDER,
        previous_leg=last_before(col("segment_id")),
        earlier_endings=count_before(codes.is_terminal(col("status_id"))),
    )
    entry_scans = history.filter(
        "earlier_endings = 0 AND previous_leg IS DISTINCT FROM segment_id"
    )
    entry_scans = materialize(
        entry_scans.select("parcel_id", *_SCAN_ORDER, "segment_id")
    )
    traversals = with_running_aggregates(
        entry_scans, ["parcel_id"], _SCAN_ORDER, next=next_row("event_timestamp")
    )
    micros = epoch_micros(col("next.event_timestamp")) - epoch_micros(
        col("event_timestamp")
    )
    return traversals.filter("next IS NOT NULL").select(
        "segment_id", micros.alias("micros")
    )


def leg_transit_times(movements: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute every leg's total and late traversal counts and its mean and p90 transit times.

    The percentile is exact and uses a running count that splits a skewed leg across tasks.
    """
    micros, count = col("micros"), col("count")
    durations = materialize(
        leg_traversals(movements).groupBy("segment_id", micros).count()
    )
    ranked = with_running_aggregates(
        durations, ["segment_id"], ["micros"], quicker=sum_before(count)
    )
    expected = legs.select(col("id").alias("segment_id"), "expected_minutes")
    totals = durations.groupBy("segment_id").agg(F.sum(count).alias("passages"))

    is_late = micros > col("expected_minutes").cast("bigint") * _MICROS_PER_MINUTE
    reaches_p90 = 10 * (col("quicker") + count) >= 9 * col("passages")
    minutes = micros / _MICROS_PER_MINUTE
    leg_stats = (
        join_aggregate(ranked, totals.join(expected, "segment_id"), "segment_id")
        .groupBy("segment_id", "passages")
        .agg(
            F.sum(when(is_late, count)).alias("late"),
            F.sum(micros.cast("decimal(19)") * count)
            .cast("double")
            .alias("total_micros"),
            F.min(when(reaches_p90, minutes)).alias("p90_minutes"),
        )
    )
    late_count = when(col("expected_minutes").isNotNull(), coalesce("late", lit(0)))
    return expected.join(leg_stats, "segment_id", "left").select(
        *expected.columns,
        coalesce("passages", lit(0)).alias("passages"),
        late_count.alias("late_passages"),
        (col("total_micros") / col("passages") / _MICROS_PER_MINUTE).alias(
            "mean_minutes"
        ),
        "p90_minutes",
    )
