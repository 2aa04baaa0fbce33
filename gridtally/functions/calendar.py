"""Column expressions for the settlement calendar.

A settlement date is a London calendar day, split into half-hour periods numbered from 1 at local
midnight. It has 48 periods, or 46 when daylight saving time (DST) starts and 50 when it ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    from_utc_timestamp,
    pmod,
    sequence,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_seconds,
    weekday,
)

SETTLEMENT_ZONE = "Europe/London"
PERIOD_SECONDS = 30 * 60
DAY_SECONDS = 24 * 60 * 60
STANDARD_PERIODS_PER_DAY = DAY_SECONDS // PERIOD_SECONDS


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def dates_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of the dates from `start_date` to `end_date`, inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )


def half_hour_number(day: Column, period: Column) -> Column:
    """Return the number of half hours from the Unix epoch to a period's start.

    Consecutive periods differ by one, including across midnight and DST transitions.
    """
    return _first_half_hour(day) + period - 1


def half_hour_start(half_hour_index: Column) -> Column:
    """Convert an epoch-based half-hour index to its start timestamp."""
    return timestamp_seconds(half_hour_index * PERIOD_SECONDS)


def periods_in_day(day: Column) -> Column:
    """Return the number of periods in a settlement date."""
    return (_first_half_hour(date_add(day, 1)) - _first_half_hour(day)).cast("int")


def is_valid_period(day: Column, period: Column) -> Column:
    """Check whether a period number is in range for its settlement date."""
    return (period >= 1) & (period <= periods_in_day(day))


def local_seconds(timestamp: Column) -> Column:
    """Return the London wall-clock time as seconds since midnight."""
    return pmod(
        unix_seconds(from_utc_timestamp(timestamp, SETTLEMENT_ZONE)), DAY_SECONDS
    )


def local_clock(timestamp: Column) -> Column:
    """Format the London wall-clock time as HH:mm."""
    minutes = floor(local_seconds(timestamp) / 60)
    return format_string("%02d:%02d", floor(minutes / 60), minutes % 60)


def _first_half_hour(day: Column) -> Column:
    midnight = to_utc_timestamp(utc_midnight(day), SETTLEMENT_ZONE)
    return floor(unix_seconds(midnight) / PERIOD_SECONDS)
