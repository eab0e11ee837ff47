"""IQR fences, outlier trimming and quantile capping.

Fences are ``q1 - k * IQR`` and ``q3 + k * IQR`` with ``IQR = q3 - q1``.
Statistics are learned with a few small aggregations and applied back to
the rows as literals, so trimming and capping add no join and no shuffle:
the final filter is pushed into the Parquet scan where the input allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tabflow.functions.names import qcol
from tabflow.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    first_brackets,
)


@dataclass(frozen=True)
class Fence:
    """Learned IQR fence of one column."""

    column: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    def keeps(self) -> Column:
        """Predicate keeping values inside the fence (NULL and NaN drop out)."""
        if self.lower is None:
            return F.lit(False)
        return qcol(self.column).between(F.lit(self.lower), F.lit(self.upper))

    def outside(self) -> Column:
        """Predicate for present, non-NaN values strictly outside the fence."""
        c = qcol(self.column)
        if self.lower is None:
            return F.lit(False)
        return ~F.isnan(c.cast("double")) & ((c < F.lit(self.lower)) | (c > F.lit(self.upper)))


FENCE_SCHEMA = StructType(
    [
        StructField("step", LongType()),
        StructField("column_name", StringType()),
        StructField("n", LongType()),
        StructField("q1", DoubleType()),
        StructField("q3", DoubleType()),
        StructField("lower", DoubleType()),
        StructField("upper", DoubleType()),
    ]
)


def _make_fence(col: str, n: int, q1: float | None, q3: float | None, k: float) -> Fence:
    if q1 is None or q3 is None:
        return Fence(col, n, None, None, None, None)
    iqr = q3 - q1
    return Fence(col, n, q1, q3, q1 - k * iqr, q3 + k * iqr)


def _quartiles(
    df: DataFrame, cols: Sequence[str], relative_error: float, bounds=None, seeds=None
) -> dict[str, tuple[int, list]]:
    if relative_error and relative_error > 0:
        rows = approx_quantiles(df, cols, [0.25, 0.75], relative_error).collect()
        return {r["column_name"]: (r["n"], list(r["quantiles"] or [None, None])) for r in rows}
    return exact_quantiles(df, cols, [0.25, 0.75], bounds=bounds, seeds=seeds)


def iqr_fences(
    df: DataFrame,
    cols: Sequence[str],
    k: float = 1.5,
    relative_error: float = 0.0,
    bounds: Sequence[tuple[float | None, float | None]] | None = None,
    seeds=None,
) -> list[Fence]:
    """Fences of every column from the same rows, all columns together.

    Quartiles are exact (non-interpolated) at ``relative_error=0``, else
    rank-approximate. NULL and NaN are skipped; repeated rows count.
    ``bounds`` optionally gives each column's value range (see
    :func:`tabflow.operators.quantiles.exact_quantiles`).
    """
    quart = _quartiles(df, cols, relative_error, bounds, seeds)
    return [_make_fence(c, quart[c][0], quart[c][1][0], quart[c][1][1], k) for c in cols]


def fences_table(df_or_spark, fences: Sequence[Fence]) -> DataFrame:
    """The learned fences as a small table, in learning order."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    rows = [(i + 1, f.column, f.n, f.q1, f.q3, f.lower, f.upper) for i, f in enumerate(fences)]
    return spark.createDataFrame(rows, FENCE_SCHEMA)


def apply_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Keep rows inside every fence, as one filter."""
    cond = F.lit(True)
    for f in fences:
        cond = cond & f.keeps()
    return df.where(cond)


def remove_outliers_iqr(
    df: DataFrame,
    cols: Sequence[str],
    k: float = 1.5,
    relative_error: float = 0.0,
    persist: bool = True,
) -> tuple[DataFrame, list[Fence]]:
    """Trim outliers one column at a time, in the given order.

    Each column's fences are computed on the rows left by the previous
    columns, so the result depends on column order. Rows NULL (or NaN) in a
    listed column drop out. A zero IQR keeps only values equal to the
    quartile. When no rows remain, the remaining fences are empty and the
    result is an empty frame with the input's schema.

    Only the listed columns are persisted while the fences are learned; the
    input is then filtered once with all fences as literals.
    """
    work = df.select(*[qcol(c) for c in cols])
    if persist:
        work = work.persist(StorageLevel.MEMORY_AND_DISK)
    fences: list[Fence] = []
    try:
        # One pass over the starting rows gives every column's range and, for
        # floating columns, sketch brackets; trimming earlier columns shifts
        # the rows a little, so the brackets are wide, and a miss only costs
        # one more pass. Each column's count comes from its first histogram.
        exact = not (relative_error and relative_error > 0)
        if exact:
            ranges, seeds = first_brackets(work, cols, [0.25, 0.75], 0.02)
        current = work
        for i, c in enumerate(cols):
            if exact:
                bounds = [(ranges[i][1], ranges[i][2])]
                fence = iqr_fences(current, [c], k, relative_error, bounds, [seeds[i]])[0]
            else:
                fence = iqr_fences(current, [c], k, relative_error)[0]
            fences.append(fence)
            current = current.where(fence.keeps())
            if fence.lower is None:
                break
    finally:
        if persist:
            work.unpersist()
    return apply_fences(df, fences), fences


def one_pass_trim(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.0
) -> tuple[DataFrame, list[Fence]]:
    """Trim with every column's fences learned from the same starting rows."""
    fences = iqr_fences(df, cols, k, relative_error)
    return apply_fences(df, fences), fences


def outlier_columns(fences: Sequence[Fence]) -> Column:
    """Array of the names of columns whose value lies outside its fence."""
    flags = [F.when(f.outside(), F.lit(f.column)) for f in fences]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def cap_expr(c: Column, cap: float | None, as_type: str = "float") -> Column:
    """Cap the upper tail: values above ``cap`` and NaN become ``cap``; NULL stays NULL.

    ``least`` would be wrong here: it skips NULL and would return the cap.
    """
    if cap is None:
        return c.cast(as_type)
    capped = F.when(F.isnan(c.cast("double")) | (c > F.lit(cap)), F.lit(cap)).otherwise(c)
    return capped.cast(as_type)


def cap_at_quantile(
    df: DataFrame, col: str, p: float = 0.95, cap: float | None = None, as_type: str = "float"
) -> tuple[DataFrame, float | None]:
    """Cap ``col`` at its exact ``p`` quantile (or a given cap); every row is kept."""
    if cap is None:
        cap = exact_quantiles(df, [col], [p])[col][1][0]
    return df.withColumn(col, cap_expr(qcol(col), cap, as_type)), cap


def iqr_bounds(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.01
) -> DataFrame:
    """Per column: quartiles and the ``k * IQR`` fences, as a small table.

    Rank-approximate quartiles at ``relative_error > 0`` (one sketch pass),
    exact at 0.
    """
    return fences_table(df, iqr_fences(df, cols, k, relative_error)).drop("step")
