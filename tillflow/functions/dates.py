"""Date, timestamp and time zone helpers.

Timestamps are stored without a time zone: each column holds either UTC or London local time (the business time zone).
These functions are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    expr,
    lit,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from tillflow.functions import ColumnOrName, as_column

BUSINESS_TIMEZONE = "Europe/London"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def date_literal(day: dt.date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000 and the October 1582 calendar gap."""
    return lit(day.isoformat()).cast("date")


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def strict_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz`` in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def london_time(utc: ColumnOrName) -> Column:
    """Convert a UTC timestamp to London local time, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(BUSINESS_TIMEZONE), utc)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def from_utc_ntz(utc: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timezone-aware timestamp, as required for watermarks."""
    return timestamp_seconds(epoch_seconds(utc))


def london_now() -> Column:
    return london_time(to_utc_ntz(current_timestamp()))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds for two ``timestamp_ntz`` columns."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch for a ``timestamp_ntz``, or for a date at midnight."""
    return seconds_between(expr(_EPOCH), as_column(timestamp).cast("timestamp_ntz"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")
