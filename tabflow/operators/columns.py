"""Projection, renaming, casting and row-filter operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, _parse_datatype_string

from tabflow.functions.casts import cast_column
from tabflow.functions.missing import is_missing, is_present
from tabflow.functions.names import qcol
from tabflow.operators._shape import rows_from_structs


def _dtype(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[qcol(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns; names that do not exist are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (dotted names included); unknown names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(
    df: DataFrame, types: Mapping[str, DataType | str], strict: bool = False
) -> DataFrame:
    """Cast columns in place from a name-to-type map, in one projection.

    Junk becomes NULL (``try_cast``) unless ``strict``; text to integer keeps
    the integer part of a decimal number.
    """
    changes = {}
    for name, target in types.items():
        if name not in df.columns:
            continue
        dtype = _parse_datatype_string(target) if isinstance(target, str) else target
        changes[name] = cast_column(qcol(name), _dtype(df, name), dtype, strict)
    return df.withColumns(changes) if changes else df


def numeric_column_names(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of integer and floating columns, in schema order."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in skip
    ]


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep numeric columns in schema order, minus an exclusion list."""
    return select_columns(df, numeric_column_names(df, exclude))


def column_catalog(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, non-NULL count.

    All counts come from one aggregation; NaN counts as present.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(qcol(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_structs(counts, structs)


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] | None = None) -> DataFrame:
    """A bounded, repeatable set of rows: the first ``n`` in key order.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps
    only its best ``n`` rows, so no full sort happens.
    """
    keys = list(order_by) if order_by else list(df.columns)
    return df.orderBy(*[qcol(k).asc_nulls_last() for k in keys]).limit(n)


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL; NaN does not count."""
    return df.where(qcol(col).isNull())


def present_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is neither NULL nor NaN."""
    return df.where(is_present(qcol(col), _dtype(df, col)))


def drop_missing(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is NULL or NaN; empty text is present."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & ~is_missing(qcol(c), _dtype(df, c))
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo: Any, hi: Any) -> DataFrame:
    """Keep ``lo <= x <= hi``, both ends included; NULL drops out."""
    return df.where(qcol(col).between(lo, hi))


def map_column(
    df: DataFrame,
    col: str,
    fn: Callable[[Any], Any],
    return_type: DataType | str,
    output: str | None = None,
) -> DataFrame:
    """Replace a column with a user's scalar Python function of it.

    The function runs through Arrow in batches (``useArrow=True``); NULL
    input is passed through as NULL without calling it. Prefer a built-in
    expression where one exists: a Python function splits the generated code
    stage and moves every value to a Python worker.
    """
    dtype = _parse_datatype_string(return_type) if isinstance(return_type, str) else return_type

    def guarded(x: Any) -> Any:
        return None if x is None else fn(x)

    udf = F.udf(guarded, dtype, useArrow=True)
    return df.withColumn(output or col, udf(qcol(col)))


def string_columns(df: DataFrame) -> list[str]:
    """Names of string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
