"""Linear and rank correlations between many numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.ordering import sorted_ranges, with_positions
from tabflow.operators.quantiles import group_value_counts, present_values
from tabflow.runtime import write_table

#: A column's table of ranks is sent to every task up to this many different values, about 20 MB.
MOST_SENT_VALUES = 500_000


def mean_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``series, x, rank``: the rank of every value of every column; equal values share the mean of their ranks.

    Equal values are counted first and only these counts are sorted, in parallel
    ranges, so a value that fills a third of all rows is one row here.
    """
    counts = group_value_counts(df, [present_values(df, c) for c in cols], F.lit(0)).where("x IS NOT NULL").drop("g")
    order = [F.col("x")]
    placed = with_positions(*sorted_ranges(counts, ["series"], order, "c"), order, "c")
    return placed.select("series", "x", (F.col("before") + (F.col("c") + 1) / 2).alias("rank"))


def with_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with ``_rank_0, _rank_1, ...``, the mean ranks of the values of ``cols``."""
    ranks = write_table(mean_ranks(df, cols), "value-ranks")
    sizes = {r.series: r["count"] for r in ranks.groupBy("series").count().collect()}
    for i, c in enumerate(cols):
        own = ranks.where(F.col("series") == i).select(F.col("x").alias("_x"), F.col("rank").alias(f"_rank_{i}"))
        own = F.broadcast(own) if sizes.get(i, 0) <= MOST_SENT_VALUES else own
        df = df.join(own, present_values(df, c) == F.col("_x"), "left").drop("_x")
    return df


def _standardised(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[bool]]:
    """One vector of all columns with mean 0 and deviation 1, and which columns vary at all.

    Centring first keeps a column's unit and offset from costing precision.
    """
    values = [present_values(df, c) for c in cols]
    found = df.agg(F.array(*[F.struct(F.avg(v).alias("m"), F.stddev(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")) for v in values])).first()[0]
    varies = [r.lo is not None and r.lo < r.hi and bool(r.s) for r in found]

    def scaled(v: Column, row) -> Column:
        return F.coalesce((v - row.m) / row.s, F.lit(0.0))

    rows = df.select(*[(scaled(v, r) if ok else F.lit(0.0)).alias(f"_{i}") for i, (v, r, ok) in enumerate(zip(values, found, varies))])
    return VectorAssembler(inputCols=rows.columns, outputCol="features").transform(rows).select("features"), varies


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``first_column, second_column, pearson, spearman`` for every pair of ``cols``, the earlier column first.

    Both are NULL where a column is constant or there are no rows. A missing value
    stands at its column's mean, so it moves with no other column.
    """
    ranked = write_table(with_ranks(df.select(*cols), cols), "ranked-columns")
    n = len(cols)
    vectors, varies = _standardised(ranked, [*cols, *[f"_rank_{i}" for i in range(n)]])
    # One small matrix, whatever the number of rows.
    matrix = Correlation.corr(vectors, "features").first()[0].toArray() if any(varies) else None

    def pair(a: int, b: int) -> float | None:
        return max(-1.0, min(1.0, float(matrix[a, b]))) if varies[a] and varies[b] else None

    rows = [(cols[a], cols[b], pair(a, b), pair(n + a, n + b)) for a, b in combinations(range(n), 2)]
    return df.sparkSession.createDataFrame(rows, "first_column string, second_column string, pearson double, spearman double")
