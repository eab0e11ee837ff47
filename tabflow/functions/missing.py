"""Missing-value predicates.

"Missing" means NULL, or NULL or NaN for floating columns, depending on the
step; callers choose with ``nan_is_missing``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _is_floating(dtype: DataType | None) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(c: Column, dtype: DataType | None = None, nan_is_missing: bool = True) -> Column:
    """True where the value is NULL (or NaN, for floating columns)."""
    if nan_is_missing and _is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column, dtype: DataType | None = None, nan_is_missing: bool = True) -> Column:
    """True where the value is neither NULL nor (for floating columns) NaN."""
    if nan_is_missing and _is_floating(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()
