"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task, so one hot parcel, user or session would stall
the whole job. This module splits an oversized group into consecutive slices. The window runs within
each slice, and state from the other slices is carried over through one summary row per slice.
Normal-sized groups stay in a single slice and cost the same as a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from waybill.sources.scratch import materialize

SLICE = "_slice"
LAST_SLICE = "_last_slice"

# Groups with fewer rows than this are never worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.waybill.minSliceRows"
_MIN_SLICE_ROWS = 25_000

# Up to this many minimum-size slices, sorting a skewed group is cheaper than materializing and
# splitting it.
_MIN_SLICES_TO_MATERIALIZE = 32

# Caps the split points and slice summaries regardless of input size, since both are broadcast.
_MAX_SPLIT_POINTS = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


class SlicedRows(NamedTuple):
    """Rows with their ``SLICE`` index and their group's ``LAST_SLICE`` index, both zero-based."""

    rows: DataFrame
    any_cut: bool

    def cut_groups(self) -> DataFrame:
        """Return the rows of groups that have more than one slice."""
        return self.rows.filter(col(LAST_SLICE) > 0)


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int | None = None
) -> SlicedRows:
    """Split each oversized group into consecutive slices by ``order_by``, keeping every row.

    ``df`` is scanned more than once, so it should be a stored or materialized table. If its
    approximate ``size`` is given, it may be any plan and is materialized when large enough to split.
    The keys must not be null.
    """
    if size is not None:
        if fits_one_task(df.sparkSession, size):
            return _as_single_slice(df.coalesce(1))
        if not should_slice(df.sparkSession, size):
            return _as_single_slice(df)
        df = materialize(df)
    split_points = _estimate_split_points(df, keys, order_by)
    max_splits = (
        split_points.agg(F.max(F.size("_cuts"))).first()[0]
        if split_points is not None
        else None
    )
    if not max_splits:
        return _as_single_slice(df)

    sliced = df.join(broadcast(split_points), list(keys), "left").withColumns(
        {SLICE: lit(0), LAST_SLICE: coalesce(array_size("_cuts"), lit(0))}
    )
    # Binary search for the number of split points at or before the row, one bit at a time.
    for bit in reversed(range(max_splits.bit_length())):
        reaches_split = get("_cuts", col(SLICE) + (2**bit - 1)) <= struct(*order_by)
        sliced = sliced.withColumn(
            SLICE, col(SLICE) + when(reaches_split, 2**bit).otherwise(0)
        )
    return SlicedRows(sliced.drop("_cuts"), any_cut=True)


def _as_single_slice(df: DataFrame) -> SlicedRows:
    return SlicedRows(
        df.withColumns({SLICE: lit(0), LAST_SLICE: lit(0)}), any_cut=False
    )


def fits_one_task(spark: SparkSession, size: int) -> bool:
    """Check whether ``size`` rows are few enough to process in a single task."""
    return size <= 2 * _min_slice_rows(spark)


def should_slice(spark: SparkSession, size: int) -> bool:
    """Check whether ``size`` rows justify materializing and searching for oversized groups."""
    return size > _MIN_SLICES_TO_MATERIALIZE * _min_slice_rows(spark)


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))


def _estimate_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return sorted split points for each oversized group, or None if no group can be oversized.

    Split points are estimated from a sample. They affect only how balanced the slices are, not
    the results.
    """
    conf = df.sparkSession.conf
    target_slices = (
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
    )
    row_count = df.count()
    min_rows = max(_min_slice_rows(df.sparkSession), _SAMPLES_PER_SLICE)
    rows_per_slice = max(
        row_count / min(target_slices, _MAX_SPLIT_POINTS // 2), min_rows
    )
    if row_count <= 2 * rows_per_slice:
        return None
    sample_rank = row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    return materialize(
        df.select(*keys, struct(*order_by).alias("_position"))
        .sample(fraction=_SAMPLES_PER_SLICE / rows_per_slice, seed=0)
        .withColumn("_starts_slice", sample_rank % _SAMPLES_PER_SLICE == 0)
        .filter("_starts_slice")
        .limit(_MAX_SPLIT_POINTS)
        .groupBy(*keys)
        .agg(sort_array(collect_set("_position")).alias("_cuts"))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice and then merged.

    ``window`` computes it over both rows and slice summaries. ``summary`` aggregates a slice,
    given each row's value and position. ``merge`` combines the result from a row's own slice
    with the carryover from the other slices.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(column: Column) -> RunningAggregate:
    """Sum ``column`` over the group's preceding rows; 0 if there are none."""
    return RunningAggregate(
        column,
        window=lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows(window)), lit(0)
        ),
        summary=lambda value, _: F.sum(value),
        merge=lambda local_sum, carryover: local_sum + coalesce(carryover, lit(0)),
    )


def count_before(condition: Column) -> RunningAggregate:
    """Count the group's preceding rows that satisfy ``condition``."""
    return sum_before(condition.cast("int"))


def last_before(column: Column) -> RunningAggregate:
    """Get the last non-null value of ``column`` among the group's preceding rows."""
    return RunningAggregate(
        column,
        window=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        merge=coalesce,
    )


def max_before(column: Column) -> RunningAggregate:
    """Get the maximum non-null value of ``column`` among the group's preceding rows."""
    return _extreme_before(column, F.max, greatest)


def min_before(column: Column) -> RunningAggregate:
    """Get the minimum non-null value of ``column`` among the group's preceding rows."""
    return _extreme_before(column, F.min, least)


def _extreme_before(
    column: Column, agg_func: Callable, merge_func: Callable
) -> RunningAggregate:
    return RunningAggregate(
        column,
        window=lambda value, window: agg_func(value).over(_preceding_rows(window)),
        summary=lambda value, _: agg_func(value),
        merge=merge_func,
    )


def next_row(*columns: str) -> RunningAggregate:
    """Get ``columns`` from the group's next row as a struct; null for the last row."""
    return RunningAggregate(
        struct(*columns),
        window=lambda value, window: lead(value).over(window),
        summary=min_by,
        merge=coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order_by``.

    See :func:`slice_groups` for the input requirements.
    """
    sliced = slice_groups(df, keys, order_by, size)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    result = sliced.rows.withColumns(
        {
            name: spec.window(spec.value, slice_window)
            for name, spec in aggregates.items()
        }
    )
    if sliced.any_cut:
        carryovers = _slice_carryovers(sliced.cut_groups(), keys, order_by, aggregates)
        merged = {
            name: spec.merge(col(name), col("_carried")[name])
            for name, spec in aggregates.items()
        }
        result = result.join(broadcast(carryovers), [*keys, SLICE], "left").withColumns(
            merged
        )
    return result.select(*df.columns, *aggregates)


def _slice_carryovers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of its group."""
    summaries = df.groupBy(*keys, SLICE).agg(
        *(
            spec.summary(spec.value, struct(*order_by)).alias(name)
            for name, spec in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    carryovers = [
        spec.window(col(name), group_window).alias(name)
        for name, spec in aggregates.items()
    ]
    return materialize(
        summaries.select(*keys, SLICE, struct(*carryovers).alias("_carried"))
    )
