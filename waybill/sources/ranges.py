"""Range partitioning by creation time, with one directory per partition."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from waybill.functions.periods import Period, timestamp_literal

PARTITION = "partition_name"


@dataclass(frozen=True)
class TimeRanges:
    """Named, contiguous time ranges in ascending order, each defined by its exclusive upper bound.

    The first range has no lower bound. Rows at or after the last upper bound belong to no range.
    """

    ends: tuple[tuple[str, datetime], ...]

    @classmethod
    def around(cls, current_period: Period) -> TimeRanges:
        """Create a ``current`` range for the period and an ``archive`` range for earlier times."""
        return cls((("archive", current_period.start), ("current", current_period.end)))

    def name_of(self, timestamp: Column) -> Column:
        """Return the name of the range containing ``timestamp``, or null if there is none."""
        return coalesce(
            *(when(timestamp < timestamp_literal(end), name) for name, end in self.ends)
        )

    def overlapping(self, period: Period) -> list[str]:
        """Return the names of the ranges that overlap ``period``."""
        starts = [datetime.min, *(end for _, end in self.ends)]
        return [
            name
            for (name, end), start in zip(self.ends, starts)
            if start < period.end and period.start < end
        ]

    def read(self, df: DataFrame, period: Period) -> DataFrame:
        """Return the rows created in ``period``, pruning partitions that do not overlap it."""
        partition_filter = col(PARTITION).isin(self.overlapping(period))
        return df.filter(partition_filter & period.contains(col("created_at")))
