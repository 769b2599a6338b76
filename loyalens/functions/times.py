"""Timestamp and lookback window helpers. All timestamps are naive UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | Column


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def end_of_day(day: date) -> datetime:
    """Return the reporting cutoff for a day, 23:59:59."""
    return datetime.combine(day, time(23, 59, 59))


def to_utc_ntz(timestamp: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC. Columns are returned as is."""
    if isinstance(timestamp, Column):
        return timestamp
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def start_of_day(as_of: TimestampLike, days_back: int = 0) -> Column:
    """Return the start of the day ``days_back`` days before the ``as_of`` date."""
    return F.date_sub(to_utc_ntz(as_of).cast("date"), days_back).cast("timestamp_ntz")


def in_lookback(time_column: str, as_of: TimestampLike, days: int) -> Column:
    """Return true for timestamps from midnight ``days`` days before ``as_of`` through ``as_of``.

    Both bounds are inclusive, so the window spans ``days + 1`` calendar dates.
    """
    return F.col(time_column).between(start_of_day(as_of, days), to_utc_ntz(as_of))


def days_since(timestamp: Column, as_of: TimestampLike) -> Column:
    """Count calendar days from a date or timestamp to the ``as_of`` date. Later dates give a negative result."""
    return F.datediff(to_utc_ntz(as_of).cast("date"), timestamp.cast("date"))
