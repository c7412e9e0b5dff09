"""Timestamp arithmetic in UTC, independent of the session time zone.

Windows are half-open and epoch-aligned. A *slot* is a window's index, counted from the epoch.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches 'yyyy-MM-dd HH:mm:ss', the only timestamp format used on the wire.
_WIRE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def window_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the window containing ``ts``."""
    return floor_div(unix_micros(ts), to_micros(width))


def window_start_from_index(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the window at ``index``."""
    return timestamp_micros(index * to_micros(width))


def window_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the window containing ``ts``."""
    return window_start_from_index(window_index(ts, width), width)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to ``ts`` as elapsed time."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(window_index(ts, DAY).cast("int"))


def is_on_days(ts: str, days: Collection[date]) -> Column:
    """Check whether column ``ts`` falls on one of the given UTC days. The range bounds allow predicate pushdown."""
    epoch_days = sorted((day - date(1970, 1, 1)).days for day in days)
    if not epoch_days:
        return lit(False)
    start, end = (
        window_start_from_index(lit(index).cast("bigint"), DAY)
        for index in (epoch_days[0], epoch_days[-1] + 1)
    )
    return (col(ts) >= start) & (col(ts) < end) & window_index(ts, DAY).isin(epoch_days)


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as 'yyyy-MM-dd HH:mm:ss' in UTC, truncating fractional seconds."""
    utc_ntz = timestamp_add(
        "SECOND", window_index(ts, SECOND), lit("1970-01-01").cast("timestamp_ntz")
    )
    return utc_ntz.cast("string")


def parse_utc(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as UTC. Return null for any other format or an invalid timestamp."""
    return when(
        text.rlike(_WIRE_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp"),
    )
