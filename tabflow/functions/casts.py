"""Lenient casts that turn junk into NULL instead of failing.

Spark 4 runs with ANSI casts, which raise on bad input. Cleaning jobs cast
first and fill afterwards, so they need the non-failing ``try_cast`` form.
Text to integer follows the declared rule: after trimming white space, a
plain decimal number gives its integer part toward zero (``'12.7'`` is 12,
``' 7 '`` is 7); anything else, or a value outside the type's range, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Sign and integer digits of a plain decimal number with surrounding white space.
_WHOLE_PART = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# A decimal number without integer digits, such as ".5": its integer part is 0.
_FRACTION_ONLY = r"^\s*[+-]?\.\d+\s*$"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def text_to_int(c: Column, dtype: DataType = IntegerType()) -> Column:
    """Integer part of a decimal number written as text, else NULL.

    One regular expression serves the usual case; the rare fraction-only
    text is checked only when that one finds no integer digits.
    """
    whole = F.regexp_extract(c, _WHOLE_PART, 1)
    return (
        F.when(whole != "", whole.try_cast(dtype))
        .when(c.rlike(_FRACTION_ONLY), F.lit(0).cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def cast_column(c: Column, source: DataType, target: DataType, strict: bool = False) -> Column:
    """Cast one column; junk becomes NULL unless ``strict`` asks for errors."""
    if source == target:
        return c
    if strict:
        return c.cast(target)
    if isinstance(source, StringType) and isinstance(target, _INTEGRAL):
        return text_to_int(c, target)
    return c.try_cast(target)
