"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def epoch_period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def utc_hour(timestamp: Column) -> Column:
    return timestamp_seconds(
        epoch_period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def utc_midnight(day: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a ``YYYY-MM-DD`` date."""
    return lit(f"{day}T00:00:00Z").cast("timestamp")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_timestamp_ntz(timestamp_ntz: Column, separator: str) -> Column:
    """Format a ``timestamp_ntz`` as date, separator and time, with six fractional digits unless they are all zero."""
    # Avoid date_format, which converts through the session time zone and shifts times that fall in a DST gap.
    text = replace(timestamp_ntz.cast("string"), lit(" "), lit(separator))
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
