"""Helpers for timezone-naive timestamps, interpreted as UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, timestamp_add, unix_micros

from tidemark.functions.columns import trunc_div

EPOCH = datetime(1970, 1, 1)
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# The last second of 2099; larger cursor values are not treated as epoch seconds.
MAX_PLAUSIBLE_EPOCH_SECONDS = 4102444799


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would shift a naive datetime by the system time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def datetime_to_seconds(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(seconds=1)


def datetime_to_micros(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(microseconds=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(ts: Column) -> Column:
    return (seconds_between(timestamp_ntz_lit(EPOCH), ts) * 1_000_000).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Return floored epoch seconds. Interval casts truncate towards zero, so this measures from year 1."""
    return (ts - timestamp_ntz_lit(datetime.min)).cast("long") + datetime_to_seconds(
        datetime.min
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp_ntz_lit(EPOCH))


def is_plausible_epoch_seconds(cursor: Column) -> Column:
    return cursor.between(0, MAX_PLAUSIBLE_EPOCH_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. The input must satisfy `is_plausible_epoch_seconds`."""
    return date_from_unix_date(trunc_div(seconds, DAY).cast("int"))
