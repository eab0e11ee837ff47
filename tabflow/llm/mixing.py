"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Each document first gets the
copies its source needs for certain; the rest of the target is drawn as a
sample of fixed size: documents are ranked by their random odds divided by
their inclusion odds, and the ranking is cut where the target is reached.

No source is ever gathered in one task: the ranking is cut into narrow bands,
and only a band's words are summed in order.

Null texts have size 0 and take no words. Null sources form one source, ordered
last. Repeated rows are separate documents with equal odds. An empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabflow.llm.joins import MOST_ROWS
from tabflow.llm.spans import WORD
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BANDS = 4096


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source: ``source, source_size, evenness, target``.

    Sources in code-point order take ``weights`` in turn and share all words by
    weight. No target exceeds ``max_repeats`` times its source; what is cut off
    is shared out again among the others. The result is the level at which
    ``min(cap, weight * level)`` adds up to all words, found from running sums
    over the sources in order of ``cap / weight``.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _preference()).alias("preferred")
    )
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    everything = W.partitionBy()
    earlier = W.orderBy("ratio", "place").rowsBetween(W.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        per_source.withColumns({"place": place, "weight": weight, "cap": max_repeats * F.col("source_size")})
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn(
            "level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
        )
        .select(
            "source",
            "source_size",
            (F.col("preferred") / F.col("source_size")).alias("evenness"),
            F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"),
        )
    )


def _preference() -> Column:
    """Weight of a document in the sample: long documents are drawn less often,
    so that a source's sample holds many documents and not a few long ones."""
    return 1 / (1 + F.log10(1 + F.col("size")))


def pareto_mix(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (``doc_id, source, size``).

    Returns ``doc_id, source, size, source_size, target, copies``.
    """
    # Small tables, written so that Spark knows their size and reads texts once.
    sizes = write_table(sizes, "mix-sizes")
    targets = _sent(source_targets(sizes, weights, max_repeats), "mix-targets")
    whole = F.floor(F.col("target") / F.col("source_size") + 1e-9)
    odds = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("share") * _preference() / F.col("evenness")))
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    drawn = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]), "left")
        .select("doc_id", sizes["source"], "size", "source_size", "target", "evenness")
        .withColumn("whole", F.coalesce(whole, F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("share", F.col("rest") / F.col("source_size"))
        .withColumn("odds", odds / (1 - odds))
        .withColumn("rank", (unit / (1 - unit)) / F.col("odds"))
        # rank / (1 + rank) keeps the order and lies between 0 and 1.
        .withColumn("band", F.floor(BANDS * F.col("rank") / (1 + F.col("rank"))))
    )
    before = F.sum("words").over(
        W.partitionBy("source").orderBy("band").rowsBetween(W.unboundedPreceding, -1)
    )
    bands = (
        drawn.groupBy("source", "band")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("_source"), F.col("band").alias("_band"), before.alias("before"))
    )
    in_band = F.sum("size").over(
        W.partitionBy("source", "band").orderBy("rank", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    )
    reached = F.coalesce("before", F.lit(0)) + F.col("in_band")
    drawn = (
        drawn.withColumn("in_band", in_band)
        .join(bands, F.col("source").eqNullSafe(F.col("_source")) & F.col("band").eqNullSafe(F.col("_band")), "left")
        .withColumn("taken", F.coalesce(reached <= F.col("rest"), F.lit(False)))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "rest", "rank", "taken")
    )
    # Equal rows are told apart by a number that is written with them.
    drawn = write_table(drawn.withColumn("row", F.monotonically_increasing_id()), "mix-drawn")
    return _fill_gaps(_fill_gaps(drawn)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("taken").cast("int")).cast("int").alias("copies"),
    )


def _sent(per_source: DataFrame, name: str) -> DataFrame:
    """A table with a row per source, sent to every task if it is small, so that large sources stay spread."""
    written = write_table(per_source, name)
    return F.broadcast(written) if written.count() <= MOST_ROWS else written


def _fill_gaps(drawn: DataFrame) -> DataFrame:
    """Also take, per source, the largest document that fits what is left of the target.

    The cut stops before the document that would pass the target; where that one
    is long, the words left over are made up by one that fits.
    """
    gaps = drawn.groupBy("source").agg(
        (F.first("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap")
    )
    gaps = _sent(gaps.withColumnRenamed("source", "_source"), "mix-gaps")
    best = (
        drawn.filter(~F.col("taken") & (F.col("size") > 0))
        .join(gaps, F.col("source").eqNullSafe(F.col("_source")))
        .filter(F.col("size") <= F.col("gap"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max(F.struct("size", "rank", "doc_id", "row"))["row"].alias("best"))
    )
    return (
        drawn.join(_sent(best, "mix-fillers"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("taken", F.col("taken") | F.col("row").eqNullSafe(F.col("best")))
        .drop("_source", "best")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mix = pareto_mix(document_sizes(read_table(spark, data_dir, "documents")))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
