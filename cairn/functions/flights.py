"""Expressions specific to flight legs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.codes import col_of, present

NOON = 1200


def day_part(dep_time="dep_time") -> Column:
    """'AM' before 12:00, 'PM' from 12:00 on (so 1200 and 2400 are PM), NULL without a time."""
    t = col_of(dep_time)
    return F.when(t < NOON, F.lit("AM")).when(t >= NOON, F.lit("PM"))


def in_year(date_col, year: int, days_later: int = 0) -> Column:
    """Whether a date is some days after one of the year (pushed down to the Parquet scan as two bounds)."""
    c, shift = col_of(date_col), dt.timedelta(days=days_later)
    return (c >= F.lit(dt.date(year, 1, 1) + shift)) & (c <= F.lit(dt.date(year, 12, 31) + shift))


def usable_leg() -> Column:
    """A flight that flew (cancelled = 0) with an arrival delay, a departure time and codes."""
    return (
        F.coalesce(F.col("cancelled") == 0.0, F.lit(False))
        & F.col("arr_delay").isNotNull()
        & F.col("dep_time").isNotNull()
        & present("origin")
        & present("dest")
    )


def iso_weekday(date_col="flight_date") -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(col_of(date_col)) + 1).cast("int")
