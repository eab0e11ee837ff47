"""Positions in a sorted order, computed in parallel.

A window over a whole table, or over one large group, sorts it in one task. Here
the rows are split into sorted ranges first. The ranges' totals, one row per range
and group, tell where each range starts, so positions inside a range are enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.runtime import write_table


def sorted_ranges(df: DataFrame, within: Sequence[str], order: Sequence[Column], weight: str) -> tuple[DataFrame, DataFrame]:
    """Rows with the number of their sorted range, and the ranges' places in each group.

    The second table has one row per range and group: ``start`` is the weight of
    the group's earlier rows, ``own`` that of the range, ``total`` the group's.
    The rows are written, as range numbers must not change when a task is repeated.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in within], *order).withColumn("range", F.spark_partition_id())
    rows = write_table(ranged, "sorted-ranges").withColumn("group", F.struct(*within))
    group = Window.partitionBy("group")
    own = rows.groupBy("group", "range").agg(F.sum(weight).alias("own"))
    places = own.withColumn("start", F.sum("own").over(group.orderBy("range")) - F.col("own"))
    return rows, places.withColumn("total", F.sum("own").over(group))


def with_positions(rows: DataFrame, places: DataFrame, order: Sequence[Column], weight: str) -> DataFrame:
    """``before`` (weight of all earlier rows of the group) and ``total`` for the rows of the given ranges."""
    inside = Window.partitionBy("group", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(places.select("group", "range", "start", "total"), ["group", "range"])
    before = F.col("start") + F.sum(weight).over(inside) - F.col(weight)
    return placed.withColumn("before", before).drop("start", "group", "range")


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank`` (from 1, in the given order) and ``total``, the number of rows, to every row."""
    whole = df.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1))
    placed = with_positions(*sorted_ranges(whole, ["_all"], order, "_one"), order, "_one")
    return placed.withColumn("rank", F.col("before") + 1).drop("before", "_all", "_one")
