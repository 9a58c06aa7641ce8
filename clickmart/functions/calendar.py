"""Calendar columns. All of them work on timestamp_ntz and dates, so no session time zone applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of_week(date: str | Column) -> Column:
    """Monday = 1 to Sunday = 7 (Spark's ``dayofweek`` would give Sunday = 1)."""
    return (F.weekday(_c(date)) + 1).cast("int")


def is_weekend(date: str | Column) -> Column:
    return F.when(day_of_week(date) >= 6, 1).otherwise(0).cast("int")


def week_start(date: str | Column) -> Column:
    """The Monday on or before the date."""
    d = _c(date)
    return F.date_sub(d, F.weekday(d))


def weekday_name(date: str | Column) -> Column:
    """English weekday name, 'Monday' to 'Sunday'."""
    names = F.array(*[F.lit(n) for n in
                      ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")])
    return F.element_at(names, F.weekday(_c(date)) + 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, with microseconds, in any session time zone."""
    return (end - start).cast("interval second").cast("decimal(20,6)")
