"""Helpers for timestamps, UTC periods and local time.

Spark's calendar functions and timestamp arithmetic depend on the session time zone. These helpers
use epoch time instead, so reports are identical across sessions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

LOCAL_ZONE = "Europe/Madrid"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 with seconds and an explicit offset. A timestamp without an offset is ambiguous.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset; null for other formats or invalid values."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add exactly ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / _to_whole_seconds(interval))


def start_of_period(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return timestamp_seconds(index * _to_whole_seconds(interval))


def truncate_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return start_of_period(period_index(timestamp, interval), interval)


def utc_day(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``YYYY-MM-DD HH:MM:SS``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def local_day(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of ``timestamp`` in ``zone``."""
    return utc_day(from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour (0 to 23) of ``timestamp`` in ``zone``."""
    return pmod(period_index(from_utc_timestamp(timestamp, zone), HOUR), 24).cast("int")


def local_weekday(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the ISO weekday in ``zone``, from 1 for Monday to 7 for Sunday."""
    return weekday(local_day(timestamp, zone)) + 1


def is_weekend(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return whether ``timestamp`` falls on a Saturday or Sunday in ``zone``."""
    return local_weekday(timestamp, zone) >= 6


def _to_whole_seconds(interval: timedelta) -> int:
    if interval.microseconds or interval <= timedelta(0):
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {interval}"
        )
    return int(interval.total_seconds())
