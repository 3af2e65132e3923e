"""Date and time functions for UTC timestamps stored as ``timestamp_ntz``.

This module avoids ``date_trunc``, ``date_format`` and ``unix_micros`` because they convert through
the session time zone, which shifts timestamps that fall in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_sub,
    hour,
    lit,
    substring,
    translate,
    unix_date,
    weekday,
    when,
)

NIGHT_END_HOUR = 8

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return lit(dt and as_utc(dt).isoformat(" ")).cast("timestamp_ntz")


def interval_literal(**kwargs: int) -> Column:
    """Create an interval literal from ``timedelta`` keyword arguments."""
    return lit(timedelta(**kwargs))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values return null instead of raising."""
    return when(
        millis.between(*_MILLIS_RANGE),
        timestamp_literal(_EPOCH) + interval_literal(milliseconds=1) * millis,
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function(
        "div",
        _to_column(timestamp) - timestamp_literal(_EPOCH),
        interval_literal(microseconds=1),
    )


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(timestamp).cast("date")


def epoch_days(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch as an integer, for use in arithmetic and ``sequence``."""
    return unix_date(date_of(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return date_sub(date_of(timestamp), weekday(date_of(timestamp)))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp).cast("long")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return epoch_days(timestamp).cast("long") * 24 + hour(timestamp)


def from_epoch_hours(hours: Column | str) -> Column:
    """Convert an ``epoch_hours`` value to the timestamp at the start of that hour."""
    return timestamp_literal(_EPOCH) + interval_literal(hours=1) * _to_column(hours)


def is_night(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls between midnight and 08:00."""
    return hour(timestamp) < NIGHT_END_HOUR


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``, truncating fractional seconds."""
    return translate(substring(_to_column(timestamp).cast("string"), 1, 19), "- :", "")
