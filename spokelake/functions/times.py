"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    overlay,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feeds are polled once per slot. Slots are numbered from the Unix epoch.
SLOT_DURATION = timedelta(minutes=30)
SLOTS_PER_DAY = DAY // SLOT_DURATION

# Spark's cast alone is too lenient: it accepts a bare year, padding and time zone names.
_ISO_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, staying exact beyond double precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing `timestamp`."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def slot_number(timestamp: Column | str) -> Column:
    """Return the index of the half-hour slot containing `timestamp`."""
    return period_number(timestamp, SLOT_DURATION)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a half-hour slot."""
    return timestamp_micros(slot * to_micros(SLOT_DURATION))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))


def utc_minute(timestamp: Column | str) -> Column:
    """Return the UTC minute of a timestamp, 0 to 59."""
    return pmod(period_number(timestamp, timedelta(minutes=1)), lit(60))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, like `2025-01-31 08:30:00`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso_time(timestamp: Column | str) -> Column:
    """Format as ISO 8601, like `2025-01-31T08:30:00+00:00`, with microseconds only if nonzero."""
    fraction = pmod(unix_micros(timestamp), lit(1_000_000))
    return concat(
        overlay(format_utc_time(timestamp), lit("T"), 11),
        when(fraction == 0, "").otherwise(format_string(".%06d", fraction)),
        lit("+00:00"),
    )


def parse_iso_time_sql(column: str) -> str:
    """Return the SQL expression for `parse_iso_time`, for use in view definitions."""
    quoted = f"`{column}`"
    has_zone = f"endswith({quoted}, 'Z') OR substr({quoted}, -6, 1) IN ('+', '-')"
    with_zone = f"if({has_zone}, {quoted}, concat({quoted}, 'Z'))"
    return f"CASE WHEN {quoted} RLIKE r'{_ISO_TIME_PATTERN}' THEN try_cast({with_zone} AS TIMESTAMP_LTZ) END"


def parse_iso_time(column: str) -> Column:
    """Parse an ISO 8601 column to a timestamp, or null if invalid. The time zone defaults to UTC."""
    return expr(parse_iso_time_sql(column))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to whole microseconds."""
    return timestamp_micros(floor_div(nanos, 1000))
