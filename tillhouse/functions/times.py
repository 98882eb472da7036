"""Time arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert these values through the session time
zone, which shifts them around daylight saving transitions. This module uses interval arithmetic instead.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring,
    trunc,
    unix_micros,
    when,
)

ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def utc_now() -> datetime:
    """The UTC clock reading, without a zone."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_utc(dt: datetime) -> datetime:
    """`moment` with UTC as its zone; a value without a zone is taken to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a TIMESTAMP_NTZ literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(dt).replace(tzinfo=None).isoformat()}'")


def as_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_literal(datetime(1970, 1, 1)) + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(instant)


def read_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, returning null for other formats and invalid dates."""
    local_time = text.try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    has_offset = substring(text, -6, 1).isin("+", "-")
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        when(has_offset, local_time - offset).otherwise(local_time),
    )


def _whole_seconds(time: Column) -> Column:
    """Return whole seconds since year 1, so that truncation also rounds pre-1970 timestamps down."""
    return (time - timestamp_literal(datetime.min)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, truncating each to whole seconds first."""
    return _whole_seconds(end) - _whole_seconds(start)


def floor_timestamp(time: Column, seconds: int) -> Column:
    """Round `time` down to a multiple of `seconds`, which must divide a day evenly."""
    bucket_index = call_function("div", _whole_seconds(time), lit(seconds))
    return (
        timestamp_literal(datetime.min)
        + expr(f"INTERVAL {seconds} SECONDS") * bucket_index
    )


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return floor_timestamp(time, 3600)


def month_start(time: Column) -> Column:
    """Return the first day of the month containing `time`, as a date."""
    return trunc(time.cast("date"), "month")
