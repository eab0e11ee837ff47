"""Filling missing values: constants, means, medians and the joint mode.

Fill values are learned with one small aggregation and applied as literals
(``coalesce`` or ``fillna``), so a fill learned on one frame (training rows)
applies unchanged to another (test rows) and costs no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.missing import is_missing
from tabflow.functions.names import qcol
from tabflow.operators.quantiles import approx_quantiles, exact_quantiles


def fill_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column.

    The column keeps its type: a fractional value filled into an integer
    column is truncated, as ``fillna`` does.
    """
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def column_means(df: DataFrame, cols: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """One row of ``<prefix><col>`` means, skipping NULL (floats widened to double)."""
    return df.agg(*[F.avg(qcol(c).cast("double")).alias(f"{prefix}{c}") for c in cols])


def fit_means(df: DataFrame, cols: Sequence[str], nan_is_missing: bool = False) -> dict[str, float | None]:
    """Column means as driver-side values, for filling."""
    aggs = []
    for c in cols:
        x = qcol(c).cast("double")
        if nan_is_missing:
            x = F.when(~F.isnan(x), x)
        aggs.append(F.avg(x).alias(c))
    row = df.agg(*aggs).first()
    return {c: row[c] for c in cols}


def impute_mean(
    df: DataFrame,
    cols: Sequence[str],
    means: Mapping[str, float | None] | None = None,
    nan_is_missing: bool = False,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Replace NULL with the column mean; the columns become double.

    A column with no present value stays NULL. With ``nan_is_missing`` NaN is
    skipped by the mean and filled too.
    """
    fitted = dict(means) if means is not None else fit_means(df, cols, nan_is_missing)
    changes = {}
    for c in cols:
        x = qcol(c).cast("double")
        m = fitted.get(c)
        if m is None:
            changes[c] = x
        elif nan_is_missing:
            changes[c] = F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(m))
        else:
            # coalesce mentions the column once, so an expensive cast below it
            # is not repeated when later filters are pushed through.
            changes[c] = F.coalesce(x, F.lit(m))
    return df.withColumns(changes), fitted


def fit_medians(
    df: DataFrame, cols: Sequence[str], relative_error: float = 0.001
) -> dict[str, float | None]:
    """Medians of present values: exact lower median at error 0, else approximate."""
    if relative_error and relative_error > 0:
        rows = approx_quantiles(df, cols, [0.5], relative_error).collect()
        return {r["column_name"]: (r["quantiles"][0] if r["quantiles"] else None) for r in rows}
    return {c: v[1][0] for c, v in exact_quantiles(df, cols, [0.5]).items()}


def impute_median(
    df: DataFrame,
    cols: Sequence[str],
    relative_error: float = 0.001,
    medians: Mapping[str, float | None] | None = None,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Replace NULL or NaN with the median; the column keeps its type.

    A column with no observed value is left unchanged.
    """
    fitted = dict(medians) if medians is not None else fit_medians(df, cols, relative_error)
    return fill_constants(df, {c: v for c, v in fitted.items() if v is not None}), fitted


def group_counts(df: DataFrame, cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """Row count per combination of values; NULL forms its own group.

    Partial aggregation runs before the shuffle, so a combination holding a
    large share of the rows costs one partial row per task.
    """
    return df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_name))


def joint_mode(
    df: DataFrame, cols: Sequence[str], complete_only: bool = False, count_name: str = "count"
) -> DataFrame:
    """The most frequent combination of values, as one row with its count.

    Ties go to the smallest values in column order, NULL after every value.
    With ``complete_only`` rows holding a NULL in any column are not counted.
    The joint mode can differ from the per-column modes.
    """
    src = df
    if complete_only:
        src = df.where(~reduce(or_, [is_missing(qcol(c)) for c in cols]))
    counts = group_counts(src, cols, count_name)
    order = [F.col(count_name).desc()] + [qcol(c).asc_nulls_last() for c in cols]
    return counts.orderBy(*order).limit(1)


def fit_joint_mode(df: DataFrame, cols: Sequence[str], complete_only: bool = False) -> dict[str, Any]:
    """The joint mode's values as a driver-side dict (empty for an empty frame)."""
    row = joint_mode(df, cols, complete_only).first()
    return {c: row[c] for c in cols} if row else {}


def impute_joint_mode(
    df: DataFrame,
    cols: Sequence[str],
    mode: Mapping[str, Any] | None = None,
    complete_only: bool = False,
) -> tuple[DataFrame, dict[str, Any]]:
    """Replace each NULL with that column's part of the joint mode.

    If the winning combination itself holds a NULL, NULLs in that column stay.
    """
    fitted = dict(mode) if mode is not None else fit_joint_mode(df, cols, complete_only)
    changes = {
        c: F.coalesce(qcol(c), F.lit(fitted[c]))
        for c in cols
        if fitted.get(c) is not None
    }
    return (df.withColumns(changes) if changes else df), fitted
