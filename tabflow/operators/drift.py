"""Drift between two tables: bins fitted on the old rows, filled with the new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.names import qcol
from tabflow.operators.quantiles import exact_quantiles, present_values
from tabflow.runtime import write_table

#: Shares below this count as this, so that a bin empty on one side has a finite weight.
LEAST_SHARE = 0.0001


def bin_counts(old: DataFrame, new: DataFrame, numeric: Sequence[str], text: Sequence[str], bins: int = 10) -> DataFrame:
    """``feature, missing, place, category, old, new``: rows of either table in each bin.

    The cut points of a numeric feature are the exact quantiles of the old table; a value's
    place is the number of cut points below it. Missing values have a bin of their own, as
    has every exact text.
    """
    fitted = exact_quantiles(old, numeric, [round(k / bins, 10) for k in range(1, bins)])

    def cells(df: DataFrame) -> list:
        found = []
        for c in numeric:
            x = present_values(df, c)
            cuts = sorted({q for q in fitted[c][1] if q is not None})
            below = sum((F.when(x > q, 1).otherwise(0) for q in cuts), F.lit(0))
            found.append((F.lit(c), x.isNull(), F.when(x.isNotNull(), below), F.lit(None).cast("string")))
        return found + [(F.lit(c), qcol(c).isNull(), F.lit(None).cast("int"), qcol(c)) for c in text]

    def one_row_per_feature(df: DataFrame, is_new: int) -> DataFrame:
        names = ["feature", "missing", "place", "category"]
        structs = [F.struct(*[c.alias(n) for c, n in zip(cell, names)]) for cell in cells(df)]
        return df.select(F.inline(F.array(*structs)), F.lit(is_new).alias("is_new"))

    both = one_row_per_feature(old, 0).unionByName(one_row_per_feature(new, 1))
    return both.groupBy("feature", "missing", "place", "category").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new")
    )


def drift_report(old: DataFrame, new: DataFrame, numeric: Sequence[str], text: Sequence[str], bins: int = 10) -> DataFrame:
    """``feature, psi, missing_old, missing_new`` for every feature.

    ``psi`` is the population stability index over the bins of :func:`bin_counts`: 0 for
    equal distributions, and never negative. What a table without rows can't tell is NULL.
    """
    counts = write_table(bin_counts(old, new, numeric, text, bins), "drift-bins")
    # Every row stands in one bin of every feature.
    rows = counts.where(F.col("feature") == [*numeric, *text][0]).agg(F.sum("old").alias("old"), F.sum("new").alias("new")).first()
    share = {side: F.try_divide(F.col(side), F.lit(rows[side] or 0)) for side in ("old", "new")}
    p, q = (F.when(share[side].isNotNull(), F.greatest(share[side], F.lit(LEAST_SHARE))) for side in ("old", "new"))
    gap = {side: F.try_divide(F.sum(F.when(F.col("missing"), F.col(side)).otherwise(0)), F.lit(rows[side] or 0)) for side in ("old", "new")}
    found = counts.groupBy("feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"), gap["old"].alias("missing_old"), gap["new"].alias("missing_new")
    )
    features = old.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "feature string")
    return features.join(found, "feature", "left")
