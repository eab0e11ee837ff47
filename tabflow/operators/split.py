"""Train and test splits.

The keyed split depends only on a key and a seed, so it is reproducible
across partitionings and keeps repeated rows together. The random split is
Spark's seeded per-row draw: repeatable for the same seed and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.hashing import keyed_split_label
from tabflow.functions.names import qcol


def keyed_split(
    df: DataFrame, key: str, seed: int, test_fraction: float = 0.2, column: str = "split"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') from the md5 of seed and key."""
    return df.withColumn(column, keyed_split_label(qcol(key), seed, test_fraction))


def random_split_label(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, column: str = "split"
) -> DataFrame:
    """Add ``split`` from a seeded uniform draw per row: disjoint and complete."""
    train_share = weights[0] / float(sum(weights))
    draw = F.rand(seed)
    return df.withColumn(column, F.when(draw < F.lit(train_share), "train").otherwise("test"))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, unstratified split; keyed (partition-independent) when ``key`` is given."""
    test_fraction = weights[1] / float(sum(weights))
    if key is not None:
        labelled = keyed_split(df, key, seed, test_fraction, "_split")
    else:
        labelled = random_split_label(df, weights, seed, "_split")
    train = labelled.where(F.col("_split") == "train").drop("_split")
    test = labelled.where(F.col("_split") == "test").drop("_split")
    return train, test
