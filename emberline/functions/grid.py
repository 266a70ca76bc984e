"""Conversions between the trace's day, hour and minute indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.trace import HOURS_PER_DAY, MINUTES_PER_DAY, MINUTES_PER_HOUR


def period_of(minute: Column, period_minutes: int) -> Column:
    """Return the 1-based index of the period that contains a global minute."""
    return (F.floor((minute - 1) / period_minutes) + 1).cast("int")


def day_of(minute: Column) -> Column:
    return period_of(minute, MINUTES_PER_DAY)


def trace_hour_of(minute: Column) -> Column:
    return period_of(minute, MINUTES_PER_HOUR)


def hour_of_day(minute: Column) -> Column:
    """Convert a global minute to the hour of the day, 0 to 23."""
    return F.pmod(trace_hour_of(minute) - 1, HOURS_PER_DAY)


def minute_of_day(minute: Column) -> Column:
    """Convert a global minute to the minute of the day, 1 to 1,440."""
    return F.pmod(minute - 1, MINUTES_PER_DAY) + 1


def global_minute(day: Column, minute: Column) -> Column:
    return (minute + (day - 1) * MINUTES_PER_DAY).cast("int")


def day_filter(selected_day: int | None, last_day: int) -> Column:
    """Build a predicate for `day` between 1 and `last_day`, limited to `selected_day` if given."""
    in_range = F.col("day").between(1, last_day)
    return (
        in_range if selected_day is None else in_range & (F.col("day") == selected_day)
    )
