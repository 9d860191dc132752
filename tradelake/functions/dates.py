"""Calendar helpers. Sessions run in UTC (see ``tradelake.session``), so a
timestamp's date is its UTC calendar date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date or an ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime; naive values and texts without offset are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of a UTC calendar day as aware datetimes.

    Filtering on this range instead of on ``to_date(ts)`` lets the predicate
    reach the Parquet scan as a min/max-prunable timestamp range.
    """
    day = as_date(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def between_instants(ts: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= ts < end."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= F.lit(start)) & (ts < F.lit(end))
