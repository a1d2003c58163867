"""Arithmetic on timezone-naive (wall-clock) timestamps.

Event timestamps have no time zone. Spark's `timestamp_diff`, `date_trunc`, `date_format` and `unix_timestamp` convert
through the session time zone and shift values near DST transitions, so this module avoids them.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, month, pmod, trunc, year

from lastleg.functions.numbers import rounded_ratio

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def start_of_day(day: Column | date) -> Column:
    """Return midnight at the start of the given date as a `timestamp_ntz`."""
    return lit(day.isoformat() if isinstance(day, date) else day).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("long")


def minutes_between(start: Column | str, end: Column | str, scale: int) -> Column:
    """Return the signed number of minutes from `start` to `end` as a decimal, rounded half away from zero."""
    return rounded_ratio(seconds_between(start, end), MINUTE, scale)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds`, which may be negative, to a timestamp."""
    return _to_column(timestamp) + lit(seconds).cast("interval second")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(start_of_day(date(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Round a timestamp down to the start of its fixed-width time bucket."""
    return add_seconds(timestamp, -pmod(epoch_seconds(timestamp), lit(bucket_seconds)))


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def calendar_period(timestamp: Column | str) -> tuple[Column, Column]:
    """Return the `month_of_order` and `year_of_order` columns for a timestamp or date."""
    day = day_of(timestamp)
    return month(day).alias("month_of_order"), year(day).alias("year_of_order")
