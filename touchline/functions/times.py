"""Date and time functions for epoch seconds, independent of the session time zone."""

import datetime
import zoneinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    date_sub,
    expr,
    find_in_set,
    floor,
    lit,
    try_make_timestamp,
    unix_seconds,
    weekday,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def period_index(seconds: Column | str, period_seconds: Column | int) -> Column:
    """Return the index of the fixed-length period containing a timestamp; negative before 1970."""
    return floor(_column(seconds) / period_seconds)


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(seconds, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def utc_midnight_seconds(day: datetime.date) -> int:
    """Return midnight UTC at the start of ``day`` in epoch seconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY


def iana_zone_or_null(time_zone: Column | str) -> Column:
    """Return ``time_zone`` if it is an IANA time zone supported by the JVM, otherwise null.

    Spark itself also accepts offsets and abbreviations such as ``PST``, and fails on other values.
    """
    time_zone = _column(time_zone)
    is_iana_zone = (
        find_in_set(time_zone, lit(",".join(sorted(zoneinfo.available_timezones()))))
        > 0
    )
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), time_zone
    ).isNotNull()
    return when(is_iana_zone & is_supported, time_zone)


def local_timestamp(seconds: Column | str, time_zone: Column | str) -> Column:
    """Convert epoch seconds to a local timestamp in a valid time zone, accounting for daylight saving time."""
    utc_timestamp = expr(_EPOCH) + _column(seconds) * expr("INTERVAL 1 SECOND")
    return convert_timezone(lit("UTC"), _column(time_zone), utc_timestamp)


def local_date(seconds: Column | str, time_zone: Column | str) -> Column:
    """Convert epoch seconds to a local date in a valid time zone."""
    return local_timestamp(seconds, time_zone).cast("date")


def epoch_seconds(timestamp: Column | str, data_type: DataType) -> Column:
    """Convert to whole epoch seconds, rounding down. Timestamps without a time zone are treated as UTC."""
    timestamp = _column(timestamp)
    if isinstance(data_type, TimestampType):
        return unix_seconds(timestamp)
    if isinstance(data_type, TimestampNTZType):
        timestamp = (timestamp - expr(_EPOCH)).cast("decimal(20, 6)")
    return floor(timestamp).cast("long")
