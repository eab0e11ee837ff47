"""Column-by-column comparison of a table with a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabflow.functions.names import qcol
from tabflow.runtime import write_table


def _suspects(copy: DataFrame, original: DataFrame, key: str) -> DataFrame:
    """Keys (column ``_key``) of ``copy`` whose rows are not all equal to the original's.

    Only keys and one 64-bit hash per row are shuffled, not the values.
    """
    # Hashing skips NULLs, so where they stand is hashed too.
    rows = [
        df.select(qcol(key).alias("_key"), F.xxhash64(*[qcol(c) for c in df.columns], *[qcol(c).isNull() for c in df.columns]).alias("print"), F.lit(stored).alias("stored"))
        for df, stored in ((copy, False), (original, True))
    ]
    kept = F.max("stored") & (F.min("print") == F.max("print"))
    return rows[0].unionAll(rows[1]).groupBy("_key").agg(F.min("stored").alias("stored"), kept.alias("kept")).filter("not stored and not kept").select("_key")


def copy_report(copy: DataFrame, original: DataFrame, key: str) -> DataFrame:
    """One row per column of ``copy``: its rows, NULLs, empty texts and changed values.

    Rows are matched by ``key``; rows of the original that share a key are copies of each
    other. A row whose key the original lacks counts as changed in every column. Returns
    ``column_name, position, rows_read, nulls_read, empty_read, changed``.

    Values are compared one by one only where a row's hash differs from the original's.
    """
    suspects = write_table(_suspects(copy, original, key), "changed-keys")
    of_suspects = lambda df: df.join(suspects, qcol(key).eqNullSafe(F.col("_key")), "left_semi")
    stored = of_suspects(original).dropDuplicates([key]).select(F.lit(True).alias("_found"), *[qcol(c).alias(f"_stored_{i}") for i, c in enumerate(original.columns)])
    both = of_suspects(copy).join(stored, qcol(key).eqNullSafe(F.col(f"_stored_{original.columns.index(key)}")), "left")
    read, changed = [], []
    for i, field in enumerate(copy.schema.fields):
        value = qcol(field.name)
        same = F.col("_found").isNotNull() & value.eqNullSafe(F.col(f"_stored_{i}"))
        empty = F.count_if(value == "") if isinstance(field.dataType, StringType) else F.lit(0).cast("long")
        read.append((F.lit(field.name), F.lit(i + 1), F.count(F.lit(1)), F.count_if(value.isNull()), empty))
        changed.append(F.count_if(~same))
    names = ["column_name", "position", "rows_read", "nulls_read", "empty_read"]
    cells = [F.struct(*[c.alias(n) for c, n in zip(column, names)]) for column in read]
    counts = copy.agg(F.array(*cells).alias("columns")).crossJoin(both.agg(F.array(*changed).alias("changed")))
    return counts.select(F.inline("columns"), "changed").select(*names, F.get("changed", F.col("position") - 1).alias("changed"))
