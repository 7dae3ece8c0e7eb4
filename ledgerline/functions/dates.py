"""Time helpers that are independent of the session and host time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal: wall-clock time, no zone conversion anywhere."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def days_before(as_of: dt.datetime | Column, days: int) -> Column:
    if isinstance(as_of, Column):
        return as_of - F.make_dt_interval(F.lit(days))
    return ntz(as_of - dt.timedelta(days=days))


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when end is earlier."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(3_600_000_000.0)
