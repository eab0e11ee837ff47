"""Joining whole texts with small tables without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each; about 50 MB.
MOST_ROWS = 1_000_000


def join_texts(texts: DataFrame, small: DataFrame, on: str, how: str = "inner", most_rows: int = MOST_ROWS) -> DataFrame:
    """Join ``texts`` with ``small``, a written table of a few numeric columns.

    The table is counted first. Up to ``most_rows`` rows it is sent to every task,
    so the texts stay where they are; beyond that both sides are shuffled.
    """
    return texts.join(F.broadcast(small) if small.count() <= most_rows else small, on, how)
