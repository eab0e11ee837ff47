"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tabflow.functions.casts import cast_column, text_to_int
from tabflow.functions.hashing import keyed_unit, keyed_split_label
from tabflow.functions.names import qcol, quote
from tabflow.functions.missing import is_missing, is_present

__all__ = [
    "cast_column",
    "is_missing",
    "is_present",
    "keyed_split_label",
    "keyed_unit",
    "qcol",
    "quote",
    "text_to_int",
]
