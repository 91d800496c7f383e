"""Date and time arithmetic on ``TIMESTAMP_NTZ`` columns.

Spark's ``date_trunc`` and ``timestamp_diff`` convert these values through the session time zone,
so daylight saving transitions can shift the result. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_of(col_name: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(col_name).cast("date")


def week_of(col_name: str) -> Column:
    """Return the week start date (Monday) of a timestamp column."""
    return F.trunc(date_of(col_name), "week")


def hours(n_hours: int) -> Column:
    """Return an interval of ``n_hours`` hours."""
    return F.expr(f"INTERVAL {n_hours:d} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20, 6)").cast("double")
