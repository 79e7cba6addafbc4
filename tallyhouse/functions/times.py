"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone and are off by an hour
around DST transitions. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, pmod, trunc

from tallyhouse.functions.names import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of `day`."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_date_range(ts_col: str, start: date, end: date) -> Column:
    """Check if a timestamp is in an inclusive date range. Unlike year or day filters, this allows predicate pushdown."""
    return (col(ts_col) >= start_of_day(start)) & (
        col(ts_col) < start_of_day(end) + expr("INTERVAL 1 DAY")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(start_of_day(date(1970, 1, 1)), timestamp)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket of width `bucket_seconds`."""
    return as_column(timestamp) - pmod(
        epoch_seconds(timestamp), lit(bucket_seconds)
    ).cast("interval second")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_utc_date(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_utc_date(end), to_utc_date(start))


def is_later(timestamp: Column, other: Column) -> Column:
    """Check if `timestamp` is strictly later than `other`, treating null as earlier than any timestamp."""
    return coalesce(timestamp > other, timestamp.isNotNull())
