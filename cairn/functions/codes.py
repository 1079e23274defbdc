"""Predicates on code and text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set Java's String.trim removes.
CONTROL_OR_SPACE = "\\x{0000}-\\x{0020}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is empty or only white space (NULL stays NULL)."""
    return col_of(c).rlike("^\\s*$")


def present(c) -> Column:
    """True when the value is not NULL and not blank."""
    c = col_of(c)
    return c.isNotNull() & ~c.rlike("^\\s*$")


def trim_controls(c) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(col_of(c), f"^[{CONTROL_OR_SPACE}]+|[{CONTROL_OR_SPACE}]+$", "")
