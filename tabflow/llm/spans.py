"""Character spans found by regular expressions, as array columns.

A span is ``struct<start, end, text>`` with code-point offsets, end exclusive.
Everything here is built from SQL functions, so it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,text:string>"
WORD = r"[^\x20\x09-\x0D]+"
_NO_SPANS = f"cast(array() as array<{SPAN}>)"


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``.

    The pieces between matches give the offsets: each match starts after the
    lengths of every piece and match before it.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("text"))
        return F.when(piece["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    start = F.struct(F.lit(0).alias("at"), F.expr(_NO_SPANS).alias("spans"))
    return F.aggregate(pieces, start, place, lambda state: state["spans"])


def spans_where(has_any: Column, spans: Column) -> Column:
    """``spans`` where a cheap test says there can be any, else an empty array."""
    return F.when(has_any, spans).otherwise(F.expr(_NO_SPANS))


def labelled(kind: str, spans: Column) -> Column:
    """Spans as ``struct<start, end, kind>``."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def overlaps(span: Column, others: Column) -> Column:
    """True if ``span`` shares a character with any of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each labelled span, comma-joined in array order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """``text`` with every span replaced by ``placeholder``.

    ``spans`` must be sorted by start; overlapping spans give one placeholder.
    """

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], F.array(kept, F.lit(placeholder))))
            .otherwise(state["out"])
            .alias("out"),
        )

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["out"], ""), rest)

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, cut, finish))
