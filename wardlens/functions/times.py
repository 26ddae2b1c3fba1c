"""Date parts and durations, always in UTC.

Spark's built-in ``to_date`` and ``hour`` use the session time zone. These helpers use epoch time
instead, so a complaint's date does not change when the session is set to local time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    pmod,
    signum,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / 3600).cast("int")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed time in fractional days, negative if ``end`` is before ``start``."""
    return micros_between(start, end) / MICROS_PER_DAY


def rounded_days_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed days to two decimal places, rounding ties away from zero.

    This runs once per complaint, so it avoids ``round``, which allocates a BigDecimal per value.
    """
    hundredths = micros_between(start, end) / (MICROS_PER_DAY // 100)
    return (hundredths + signum(hundredths) / 2).cast("long") / 100


def add_days(timestamp: Column | str, days: float) -> Column:
    """Add ``days`` to a timestamp, treating each day as exactly 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + round(days * MICROS_PER_DAY))
