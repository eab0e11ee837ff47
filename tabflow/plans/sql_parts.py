"""Building blocks of the DuckDB reference SQL that states what each job returns.

The reference queries are plain SQL over the input tables (one view per
table name); tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

# Integer part of a decimal number written as text, else NULL (DuckDB).
INT_TEXT = (
    "CASE WHEN regexp_matches({c}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) END"
)


def int_text(col: str) -> str:
    """DuckDB expression casting text to int like the jobs do."""
    return INT_TEXT.format(c=col)


def keyed_test(key: str, seed: int) -> str:
    """DuckDB predicate: the row is a test row under the md5 rule."""
    return (
        f"('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296 >= 0.8"
    )


def present(col: str, floating: bool = True) -> str:
    """DuckDB predicate: value neither NULL nor NaN."""
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if floating else f"({col} IS NOT NULL)"


def sequential_trim(
    source: str, cols: Sequence[str], k: float = 1.5, prefix: str = ""
) -> tuple[str, str]:
    """CTEs trimming ``source`` one column at a time with exact quartiles.

    Returns (CTE text starting with ``,``, name of the last CTE); ``prefix``
    keeps the CTE names of several trims in one query apart.
    """
    parts = []
    prev = source
    for i, c in enumerate(cols):
        f, t = f"{prefix}f{i}", f"{prefix}t{i}"
        parts.append(
            f", {f} AS (SELECT quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.75) AS q3 "
            f"FROM {prev} WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"
        )
        parts.append(
            f", {t} AS (SELECT {prev}.* FROM {prev}, {f} WHERE {c} BETWEEN "
            f"{f}.q1 - {k} * ({f}.q3 - {f}.q1) AND {f}.q3 + {k} * ({f}.q3 - {f}.q1))"
        )
        prev = t
    return "".join(parts), prev


def union_all(selects: Sequence[str]) -> str:
    return "\nUNION ALL ".join(selects)
