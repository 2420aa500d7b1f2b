"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestamp_diff`` and Python datetime literals all convert through
the session time zone, which shifts timestamps that fall in a daylight saving gap. These helpers
avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Default watermark for a table that has no latest date or load time yet.
MIN_TIMESTAMP = datetime(1900, 1, 1)

_ORIGIN = datetime(1, 1, 1)
_SECOND = timedelta(seconds=1)


def as_datetime(value: date | datetime) -> datetime:
    """Convert a date to midnight of that day, or return a naive datetime unchanged."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return value


def timestamp_literal(value: date | datetime) -> Column:
    return F.lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    return F.lit(value.isoformat() if value else None).cast("date")


def minute_boundaries_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed, e.g. 1 from 10:00:59 to 10:01:00. May be negative."""
    return _units_since_origin("minute", end) - _units_since_origin("minute", start)


def hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def window_start(
    timestamp: Column, duration: timedelta, origin: date | datetime = _ORIGIN
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, aligned to ``origin``."""
    offset = as_datetime(origin) - _ORIGIN
    if duration < _SECOND or duration % _SECOND or offset % _SECOND:
        raise ValueError(
            f"windows must start and end on whole seconds: {origin}, {duration}"
        )
    seconds = _units_since_origin("second", timestamp)
    remainder = F.pmod(seconds - offset // _SECOND, F.lit(duration // _SECOND))
    return timestamp_literal(_ORIGIN) + (seconds - remainder) * F.lit(_SECOND)


def format_iso_utc(timestamp: Column) -> Column:
    """A UTC time like ``2026-05-01T00:00:00+00:00``, with six fraction digits unless all zero."""
    text = F.translate(timestamp.cast("string"), " ", "T")
    padded = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))


def _units_since_origin(unit: str, timestamp: Column) -> Column:
    """Count whole units since year 1. The interval is never negative, so the cast rounds down."""
    return (
        (timestamp - timestamp_literal(_ORIGIN)).cast(f"interval {unit}").cast("long")
    )
