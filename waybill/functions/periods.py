"""Timestamp and period helpers. Timestamps are naive UTC, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain date is interpreted as midnight."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (seconds_between(timestamp_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its calendar month."""
    return trunc(timestamp.cast("date"), "month")


def month_start(base_date: date, month_offset: int = 0) -> datetime:
    """Return the start of the calendar month ``month_offset`` months after ``base_date``."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"a period must end after it starts: {self}")

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period covering one calendar month."""
        start = datetime(year, month, 1)
        return cls(start, month_start(start, 1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a month such as ``2026-02`` or an interval such as ``2026-02-01/2026-02-15``."""
        if "/" in text:
            start, end = text.split("/")
            return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))
        year, month = text.split("-")
        return cls.month(int(year), int(month))

    def contains(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` falls within the period."""
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )


# Default period for reports and campaigns.
REPORTING_MONTH = Period.month(2026, 2)
