"""Quality filtering: surface rules and a hashed n-gram likelihood ratio.

Two multinomial models over hashed word unigrams and bigrams are counted: one
over trusted documents, one over the whole corpus. A document's score is the
log-likelihood ratio of its n-grams under the two, divided by their number, so
long and short documents compare. A fixed threshold on the score decides, the
same for every document and every run.

A few insults hardly move the mean of a long text. N-grams that trusted documents
clearly avoid therefore weigh more: those found in less than half as many of them
as in the corpus, by more than chance explains. That test counts documents, so one
text that repeats a word many times does not decide. Every n-gram is tested on its own
counts, as common words in the same bucket would hide a rare insult.

Most n-grams are too rare to pass that test. A first pass counts n-grams in a table of
fixed size, where they share counters. An n-gram is in no more documents than its
counter says, so only those with a high counter are counted on their own in a second
pass. None that could pass is missed, and the many rare ones are never shuffled.
The buckets of the two models are sums of the same counters.

Null texts count as texts without words; they fail the surface rules.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.spans import WORD
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

# Numbers of buckets and counters are powers of two, so the low bits of a hash choose one.
BUCKETS = 65_536
# Word counts share their buckets in fours, as rare n-grams alone say little.
COUNT_BUCKETS = BUCKETS // 4
# Counters that n-grams share.
COUNTERS = 1 << 22
MAX_TRUSTED = 20_000
# What separates words, and the characters of markup and formulas.
BLANKS, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
MIN_SCORE = -0.12
PRIOR = 50.0
AVOIDED_DEVIATIONS, AVOIDED_WEIGHT = 4.0, 12.0


def _pieces(text: Column) -> Column:
    """What stands between single blanks: words, and empty strings where blanks meet."""
    text = F.coalesce(text, F.lit(""))
    # Splitting at one plain character needs no regular expression.
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ", -1)


def _word_hashes(pieces: Column) -> Column:
    return F.transform(F.array_remove(pieces, ""), lambda w: F.xxhash64(w))


class Ratios(list):
    """Log ratio of every n-gram bucket, and what ``avoided`` n-grams add to it, by their hash."""

    avoided: dict[int, float] = {}


def _ngrams(hashes: Column) -> Column:
    """Hashes of a document's word unigrams and bigrams, from its word hashes."""
    pairs = F.zip_with(
        F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))),
        hashes,
        lambda after, before: F.xxhash64(before, after),
    )
    # zip_with pads the shorter side, so the last pair is (last word, nothing).
    return F.concat(hashes, pairs)


def _low_bits(ngram: Column, size: int) -> Column:
    """Number below ``size``, a power of two."""
    return ngram.bitwiseAND(F.lit(size - 1))


def _fours(hashes: Column, ngrams: Column) -> Column:
    """Hashes of all runs of four words, each of two pairs; the last three runs are cut short."""
    pairs = lambda skip: F.slice(ngrams, F.size(hashes) + 1 + skip, F.size(hashes))
    return F.zip_with(pairs(0), pairs(2), lambda a, b: F.xxhash64(a, b))


def _windows(hashes: Column, ngrams: Column, fours: Column) -> Column:
    """Hashes of all runs of five words: of two pairs and a word. Empty if not even four words occur twice in a row."""
    pair = lambda i: ngrams.getItem(F.size(hashes) + i)
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - 5), lambda i: F.xxhash64(pair(i), pair(i + 2), hashes.getItem(i + 4)))
    return F.when((F.size(hashes) >= 6) & (F.size(F.array_distinct(fours)) < F.size(hashes)), windows).otherwise(F.expr("cast(array() as array<bigint>)"))


def _placed(windows: Column) -> Column:
    """Windows with their places in the order of their hashes; null if no hash occurs twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def _covered(placed: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice."""
    # Neighbours in hash order are compared with the array shifted by one place each way.
    after = F.slice(placed, 2, F.size(placed))
    twins = F.zip_with(
        placed,
        after,
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.expr("cast(array() as array<int>)")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(twins)))
    total = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda s, i: F.struct(
            (i + 5).alias("to"), (s["n"] + i + 5 - F.greatest(s["to"], i)).alias("n")
        ),
        lambda s: s["n"],
    )
    return F.when(placed.isNull(), F.lit(0)).otherwise(total)


def ngram_log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> Ratios:
    """Log ratio of trusted to corpus probability for every n-gram bucket.

    ``trusted_ids`` has one bounded column ``doc_id``. The corpus model counts
    all documents. Only the shared counters and the avoided n-grams reach the driver. An
    avoided one is in many documents, so their number does not grow with the corpus.
    """
    trusted = F.broadcast(trusted_ids.select(F.col("doc_id").alias("_id"), F.lit(1).alias("_trusted")))
    # Each step is a column of its own, as an expression used twice is computed twice.
    hashed = (
        docs.select(F.col("doc_id").alias("_id"), _word_hashes(_pieces(F.col("text"))).alias("h"))
        .select("_id", _ngrams(F.col("h")).alias("ngrams")).join(trusted, "_id", "left")
    )

    # Counters are chosen after explode(), where it is cheap. The first n-gram of a document brings its number of distinct ones.
    sizes = hashed.select("_trusted", F.size(F.array_distinct("ngrams")).alias("distinct"), "ngrams")
    # explode() would add a filter that computes the n-grams a second time.
    ngrams = sizes.select("_trusted", "distinct", F.posexplode_outer("ngrams").alias("place", "ngram")).filter(F.col("ngram").isNotNull())
    distinct = F.when(F.col("place") == 0, F.col("distinct"))
    counts = write_table(
        ngrams.groupBy(_low_bits(F.col("ngram"), COUNTERS).alias("counter")).agg(
            F.count("_trusted").alias("t"),
            F.count(F.lit(1)).alias("c"),
            F.sum(distinct * F.col("_trusted")).alias("distinct_t"),
            F.sum(distinct).alias("distinct_c"),
        ),
        "quality-counts",
    )
    words = counts.groupBy(_low_bits(F.col("counter"), COUNT_BUCKETS).alias("bucket")).agg(F.sum("t").alias("t"), F.sum("c").alias("c")).collect()
    t_all, c_all = sum(r.t for r in words), sum(r.c for r in words)
    if not t_all:
        return Ratios([0.0] * COUNT_BUCKETS)
    # The corpus is the trusted model's prior, so an n-gram it lacks counts against a text, but not without limit.
    prior = PRIOR + t_all / 100
    shared = [0.0] * COUNT_BUCKETS
    for r in words:
        share = r.c / c_all
        shared[r.bucket] = math.log((r.t + prior * share) / (t_all + prior) / share)
    ratios = Ratios(shared)
    totals = counts.agg(F.sum("distinct_t").alias("t"), F.sum("distinct_c").alias("c")).first()
    trusted_share = totals.t / totals.c
    # Chance explains the absence of any n-gram that is expected in no more trusted documents than this.
    high = counts.filter(F.col("c") * trusted_share > AVOIDED_DEVIATIONS**2).select("counter").collect()
    expected = F.col("c") * trusted_share
    marked = _is_marked([r.counter for r in high])
    # The test runs on exploded rows, where it is compiled; inside filter() it would be interpreted for every n-gram.
    found = (
        hashed.select("_trusted", F.array_distinct("ngrams").alias("distinct"))
        .select("_trusted", F.explode_outer("distinct").alias("bucket")).filter(F.col("bucket").isNotNull() & marked(F.col("bucket")))
        .groupBy("bucket").agg(F.count("_trusted").alias("t"), F.count(F.lit(1)).alias("c"))
        .select("bucket", "t", expected.alias("expected"))
        .filter((2 * F.col("t") < F.col("expected")) & (F.col("expected") - F.col("t") > AVOIDED_DEVIATIONS * F.sqrt(F.col("expected") + 1)))
    )
    ratios.avoided = {r.bucket: AVOIDED_WEIGHT * math.log((r.t + 1) / (r.expected + 1)) for r in found.collect()}
    return ratios


def _numbers(values: Iterable, kind: str) -> Column:
    """A constant array; a literal per number would make the plan huge."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _is_marked(counters: list[int]) -> Callable[[Column], Column]:
    """Test whether an n-gram's counter is one of ``counters``, by a bit per counter."""
    words = [0] * (COUNTERS // 32)
    for c in counters:
        words[c // 32] |= 1 << (c % 32)
    bits = _numbers(words, "bigint")
    word = lambda h: bits.getItem(_low_bits(F.shiftright(h, 5), len(words)))
    return lambda h: F.getbit(word(h), _low_bits(h, 32).cast("int")) == 1


def _avoided_weight(ngrams: Column, avoided: dict[int, float]) -> Column:
    """Sum of the weights of all avoided n-grams in a document."""
    if not avoided:
        return F.lit(0.0)
    # Sorted by bucket; each bucket knows where its own few start.
    ordered = sorted(avoided, key=lambda h: h % BUCKETS)
    firsts = [0] * BUCKETS
    for i in reversed(range(len(ordered))):
        firsts[ordered[i] % BUCKETS] = i + 1
    most = max(Counter(h % BUCKETS for h in avoided).values())
    starts, keys, weights = _numbers(firsts, "int"), _numbers(ordered, "bigint"), _numbers((f"{avoided[h]:.4f}" for h in ordered), "double")
    start = lambda h: starts.getItem(_low_bits(h, BUCKETS))
    suspects = F.filter(ngrams, lambda h: start(h) > 0)
    own = lambda h, i: F.when(F.get(keys, start(h) + (i - 1)) == h, F.get(weights, start(h) + (i - 1))).otherwise(0.0)
    total = F.aggregate(suspects, F.lit(0.0), lambda s, h: s + sum((own(h, i) for i in range(1, most)), own(h, 0)))
    # Most texts have none. Finding that out by array_intersect() is quick unless the text is shorter than the list.
    has_any = (F.size(ngrams) < len(ordered)) | (F.size(F.array_intersect(ngrams, keys)) > 0)
    return F.when(has_any, total).otherwise(0.0)


def _without(text: Column, chars: str) -> Column:
    """``text`` without any of ``chars``; texts that lack them are only searched."""
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def trusted_documents(labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic, drawn by a hash of the id."""
    return (
        labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
        .select("doc_id")
        .filter(F.col("doc_id").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )


def rate_documents(docs: DataFrame, ratios: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Surface counts, n-gram score and verdict for every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    table = _numbers((f"{r:.4f}" for r in ratios), "double")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.select(
        "doc_id",
        _pieces(text).alias("pieces"),
        F.length(text).alias("chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    ).select(
        "doc_id",
        _word_hashes(F.col("pieces")).alias("h"),
        # There is one blank less than there are pieces.
        (F.col("chars") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        "n_symbols",
        "lines",
    ).select(
        "doc_id",
        F.size("h").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "h",
        _ngrams(F.col("h")).alias("ngrams"),
    )
    shared = F.aggregate("ngrams", F.lit(0.0), lambda s, h: s + table.getItem(_low_bits(h, len(ratios))))
    counted = counted.withColumn("ratio", shared + _avoided_weight(F.col("ngrams"), getattr(ratios, "avoided", {})))
    # Each step is a column of its own, as an expression used twice is computed twice.
    counted = counted.withColumn("windows", _windows(F.col("h"), F.col("ngrams"), _fours(F.col("h"), F.col("ngrams"))))
    counted = counted.withColumn("placed", _placed(F.col("windows")))
    rated = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _covered(F.col("placed")).cast("long").alias("n_repeat_words"),
        F.when(F.col("n_words") > 0, F.col("ratio") / (2 * F.col("n_words"))).otherwise(0.0).alias("score"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= min_score)).alias("kept"),
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document against the trusted part of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return rate_documents(docs, ngram_log_ratios(docs, trusted_documents(labels)))
