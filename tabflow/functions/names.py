"""Quoting of column names.

Names may hold dots (``home.dest``) or spaces; ``F.col("a.b")`` would read a
struct path. Every operator refers to columns through :func:`qcol`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """A column reference that treats dots and spaces as part of the name."""
    return F.col(quote(name))
