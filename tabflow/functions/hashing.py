"""Keyed, partition-independent split assignment.

A row's side depends only on its key and a seed: ``u`` is the first eight
hex digits of ``md5('<seed>:<key>')`` read as an integer and divided by 2^32.
Repeated rows share a key and so always land on the same side, and the result
does not change with partitioning, row order or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_unit(key: Column, seed: int) -> Column:
    """Uniform value in [0, 1) derived from ``md5`` of the seed and key."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_split_label(key: Column, seed: int, test_fraction: float = 0.2) -> Column:
    """``'test'`` when the keyed unit value is at least ``1 - test_fraction``."""
    return F.when(keyed_unit(key, seed) >= 1.0 - test_fraction, F.lit("test")).otherwise(
        F.lit("train")
    )
