"""Wall-clock time arithmetic.

Trip timestamps have no time zone. Many Spark functions first convert them to the session time zone,
which shifts them around daylight saving transitions. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_OFFSET_SECONDS = int((datetime(1970, 1, 1) - datetime.min).total_seconds())


def as_datetime(value: date | datetime | str) -> datetime:
    """Convert a value to a naive datetime. Dates map to the start of the day; strings are parsed as ISO 8601."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"Expected a wall-clock time without a zone, got {value}")
    return value


def timestamp_literal(value: date | datetime | str) -> str:
    return f"TIMESTAMP_NTZ '{as_datetime(value).isoformat(' ')}'"


def time_literal(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would interpret a datetime in the system time zone."""
    return F.expr(timestamp_literal(value))


def next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (
        date(day.year + 1, 1, 1)
        if day.month == 12
        else date(day.year, day.month + 1, 1)
    )


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through the month of ``end``."""
    months, month = [], start.replace(day=1)
    while month <= end:
        months.append(month)
        month = next_month(month)
    return months


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A window must end after it starts, got {self.start} to {self.end}"
            )

    @classmethod
    def between(
        cls, start: date | datetime | str, end: date | datetime | str
    ) -> TimeWindow:
        return cls(as_datetime(start), as_datetime(end))

    @classmethod
    def of_day(cls, day: date) -> TimeWindow:
        return cls.between(day, day + timedelta(days=1))

    @classmethod
    def of_month(cls, month: date) -> TimeWindow:
        return cls.between(month.replace(day=1), next_month(month))

    def contains_sql(self, column: str) -> str:
        return f"{column} >= {timestamp_literal(self.start)} AND {column} < {timestamp_literal(self.end)}"

    def contains(self, column: str) -> Column:
        """Build a range predicate on a date or timestamp column that can be pushed down to the file scan."""
        return F.expr(self.contains_sql(column))

    @property
    def is_whole_days(self) -> bool:
        return self.start.time() == self.end.time() == time.min

    def months(self) -> list[date]:
        """Return the months that begin within the window."""
        candidates = month_range(self.start.date(), self.end.date())
        return [
            month for month in candidates if self.start <= as_datetime(month) < self.end
        ]

    def from_month_start(self) -> TimeWindow:
        """Return the window extended back to the start of its first month."""
        return TimeWindow.between(self.start.date().replace(day=1), self.end)


def date_of(column: str) -> Column:
    return F.col(column).cast("date")


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(date_of(column), "month")


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Return whole seconds since year 1. This origin makes fractional seconds round down before 1970 too."""
    return (timestamp - time_literal(datetime.min)).cast("bigint")


def count_minute_boundaries(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed between two timestamps, e.g. 1 for 00:00:59 to 00:01:01."""
    return F.floor(to_wall_clock_seconds(end) / 60) - F.floor(
        to_wall_clock_seconds(start) / 60
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two timestamps, each truncated to whole seconds."""
    return (to_wall_clock_seconds(end) - to_wall_clock_seconds(start)) / 3600


def to_instant(timestamp: Column) -> Column:
    """Interpret a wall-clock timestamp as UTC, truncated to seconds. Watermarks do not accept ``timestamp_ntz``."""
    return F.timestamp_seconds(to_wall_clock_seconds(timestamp) - _EPOCH_OFFSET_SECONDS)


def to_wall_clock(instant: Column) -> Column:
    """Convert an instant back to a wall-clock timestamp; the inverse of :func:`to_instant`."""
    return time_literal("1970-01-01") + F.unix_seconds(instant).cast("interval second")
