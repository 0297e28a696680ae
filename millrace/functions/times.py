"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_time(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned interval."""
    return timestamp_micros(_floor_div(unix_micros(ts), interval) * to_micros(interval))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_floor_div(unix_micros(ts), DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(_floor_div(unix_micros(ts), HOUR), lit(DAY // HOUR)).cast("int")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return _floor_div(unix_micros(end) - unix_micros(start), MILLISECOND)


def _floor_div(micros: Column, unit: timedelta) -> Column:
    """Floor-divide microseconds by ``unit``; SQL's ``div`` alone would truncate towards zero."""
    unit_micros = lit(to_micros(unit))
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)
