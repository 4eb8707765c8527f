"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret ``value`` in the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def minus_one_microsecond(timestamp: Column) -> Column:
    """Subtract one microsecond from ``timestamp``."""
    return timestamp - F.expr("INTERVAL 1 MICROSECOND")


def plus_days(timestamp: Column, days: Column) -> Column:
    """Add a possibly fractional number of days to ``timestamp``, rounded to the nearest microsecond."""
    return timestamp + F.expr("INTERVAL 1 DAY") * days


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the elapsed days, rounded down: 0 for 23 hours and -1 for minus one hour."""
    calendar_days = F.datediff(end.cast("date"), start.cast("date"))
    return calendar_days - (plus_days(start, calendar_days) > end).cast("int")
