"""Date and time helpers. All timestamps are UTC wall-clock times stored as ``timestamp_ntz``."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The date range ends ({end_date}) before it starts ({start_date})"
        )
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def midnight(day: date | Column) -> Column:
    """Return the start of a day. A Python date is constant-folded, which allows Parquet predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def timestamp_at(day: date | Column, time_of_day: timedelta) -> Column:
    """Return the timestamp ``time_of_day`` after midnight on ``day``."""
    return midnight(day) + F.lit(time_of_day)


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp is in an inclusive date range, as a range predicate that allows scan pruning."""
    return (timestamp >= midnight(start_date)) & (timestamp < midnight(end_date + DAY))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of whole periods between two timestamps, using exact integer arithmetic."""
    return F.call_function("div", end - start, F.lit(period))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return periods_between(start, end, MICROSECOND) / 1e6


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the period (minute, hour, ...) containing a timestamp, counted from the Unix epoch."""
    epoch = midnight(EPOCH)
    # Integer division truncates towards zero, so shift pre-epoch timestamps to get floor division.
    adjusted = F.when(
        timestamp < epoch, timestamp - F.lit(period - MICROSECOND)
    ).otherwise(timestamp)
    return periods_between(epoch, adjusted, period)


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``; the inverse of :func:`period_number`."""
    return midnight(EPOCH) + F.lit(period) * index
