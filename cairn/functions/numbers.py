"""Lenient number parsing and integer arithmetic that matches the jobs' rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.codes import col_of

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = "^[+-]?[0-9]+$"
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_decimal(c) -> Column:
    return F.coalesce(col_of(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_double(c) -> Column:
    """The field as a double, or NULL when it is empty or not a decimal number."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_int(c, type_: str = "int") -> Column:
    """The field as an integer, or NULL unless it is an integer in range."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_))


def parse_iso_date(c) -> Column:
    """A valid yyyy-MM-dd date, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def truncate_to_long(c) -> Column:
    """Truncate a double toward zero to a bigint; NULL if it does not fit."""
    return col_of(c).try_cast("long")


def pct(part, whole) -> Column:
    """(part / whole) * 100 in double precision, dividing first; NULL when whole is 0."""
    return F.try_divide(col_of(part).cast("double"), col_of(whole).cast("double")) * F.lit(100.0)
