"""UTC periods, computed from the epoch so that the session's time zone has no effect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the timestamp's UTC date as days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / timedelta(days=1).total_seconds()).cast(
        "int"
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = epoch_day(timestamp)
    return F.date_from_unix_date(day - F.pmod(day + _EPOCH_WEEKDAY, F.lit(7)))


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def lags_by_more_than(
    end_time: Column, start_time: Column, threshold: timedelta
) -> Column:
    return end_time > shift_timestamp(start_time, threshold)
