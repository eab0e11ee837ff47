"""Language identification with averaged hashed subword embeddings.

Every run of three and of four bytes of a text is hashed to an embedding. Their
mean goes through a linear softmax. Both layers are trained together by
stochastic gradient descent in numpy on short windows of labelled texts, so that
the model also knows short texts. Since both layers are linear, they are
multiplied into one small table of scores per subword and language, which is
all that prediction needs.

The confidence is calibrated on texts held back from training: a temperature
makes it match the share of right answers, and answers are rejected below the
confidence that all but one in a thousand rightly labelled texts exceed.

A softmax can be sure of the wrong thing: a text in a language that nobody labelled
still goes to the nearest learnt one. So an answer must also be typical. A text's
subwords are looked up in how often the answered language uses them, and rejected if
they are too rare. What is too rare is calibrated on the same texts, for several
lengths: against its own language a text has to pass, and against the best of the
other languages, as if its own had not been learnt, it has to fail.

Texts that are null or have no letter are ``und``, score 0 and rejected. Without
any labelled text every language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.textblocks import Block, blocks
from tabflow.sources.tables import read_table

BUCKETS, DIMENSIONS = 1 << 14, 16
UNKNOWN = "und"
#: Bytes from which on a text is judged by the calibration for texts of that length.
LENGTHS = (0, 40, 120, 500)
#: Losing a document of a learnt language is this many times as bad as keeping one of another.
KEEP = 100


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # float32, one row of language scores per subword bucket
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    usual: np.ndarray | None = None  # log share of every subword bucket in every language
    rarest: tuple[float, ...] = ()  # least mean of these shares, for each length in LENGTHS


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three- and four-byte runs that start at each byte."""
    b = data.astype(np.uint32)
    three = b[:-3] * np.uint32(0x9E3779B1) + b[1:-2] * np.uint32(0x85EBCA77) + b[2:-1] * np.uint32(0xC2B2AE3D)
    four = (three ^ (three >> np.uint32(15))) * np.uint32(0x27D4EB2F) + b[3:] * np.uint32(0x165667B1)
    shift = np.uint32(18)
    return (three * np.uint32(0x2C1B3C6D)) >> shift, (four * np.uint32(0x297A2D39)) >> shift


def _means(table: np.ndarray, block: Block) -> np.ndarray:
    """Mean of the ``table`` rows of all subwords of every text in the block, one row per text."""
    three, four = _subwords(block.data)
    out = np.empty((len(block.starts), table.shape[1]))
    counts = np.maximum(block.ends - block.starts, 1) * 2
    for i in range(table.shape[1]):
        column = np.ascontiguousarray(table[:, i])
        sums = np.zeros(len(three) + 1)
        np.cumsum(column[three] + column[four], dtype=np.float64, out=sums[1:])
        out[:, i] = (sums[block.ends - 1] - sums[block.starts - 1]) / counts
    return out


def _scores(model: LanguageModel, block: Block) -> np.ndarray:
    return _means(model.table, block) + model.bias


def _is_typical(model: LanguageModel, block: Block, best: np.ndarray) -> np.ndarray:
    """True for texts whose subwords are common enough in the language they were given."""
    if model.usual is None:
        return np.ones(len(best), bool)
    three, four = _subwords(block.data)
    own = np.repeat(best, np.diff(np.append(block.starts - 1, len(three))))
    sums = np.concatenate([[0.0], np.cumsum(model.usual[three, own] + model.usual[four, own], dtype=np.float64)])
    length = block.ends - block.starts
    mean = (sums[block.ends - 1] - sums[block.starts - 1]) / (2 * np.maximum(length, 1))
    return mean >= np.array(model.rarest)[np.searchsorted(LENGTHS, length, "right") - 1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 20.0, seed: int = 5) -> LanguageModel:
    """Fit the model; every eighth text only calibrates it."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    y = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(seed)
    # Texts stay bytes; the subwords of all of them would take eight times the memory.
    data = []
    for text in texts:
        block = next(blocks(pa.array([text])))
        data.append(block.data[: block.ends[0] + 3].copy())
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    used = np.array([i for i in range(len(texts)) if i % 8 or len(texts) < 16])
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 32)):
            own, ids = [], []
            for row, i in enumerate(batch):
                length = int(random.choice([8, 30, 120, 400]))
                at = int(random.integers(0, max(1, len(data[i]) - 3 - length)))
                window = np.concatenate(_subwords(data[i][at : at + length + 3]))
                ids.append(window)
                own.append(np.full(len(window), row))
            ids, own = np.concatenate(ids), np.concatenate(own)
            share = (1 / np.bincount(own, minlength=len(batch)))[:, None].astype(np.float32)
            sums = np.add.reduceat(embeddings[ids], np.searchsorted(own, np.arange(len(batch))))
            mean = sums * share
            slope = _softmax(mean @ weights + bias).astype(np.float32)
            slope[np.arange(len(batch)), y[batch]] -= 1
            slope /= len(batch)
            back = (slope @ weights.T) * share
            weights -= step / 4 * (mean.T @ slope)
            bias -= step / 40 * slope.sum(axis=0)
            np.subtract.at(embeddings, ids, step * back[own])
    counts = np.zeros((len(languages), BUCKETS))
    for i in used:
        for subwords in _subwords(data[i]):
            counts[y[i]] += np.bincount(subwords, minlength=BUCKETS)
    usual = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).T.astype(np.float32)
    model = LanguageModel(languages, embeddings @ weights, bias.astype(np.float64))
    held = [i for i in range(len(texts)) if i not in set(used.tolist())]
    if not held:
        return model
    model.usual, model.rarest = usual, _rarest(usual, [texts[i] for i in held], y[held])
    return _calibrated(model, [texts[i] for i in held], y[held])


def _rarest(usual: np.ndarray, texts: list[str], y: np.ndarray) -> tuple[float, ...]:
    """For every length the bound that best tells texts of a learnt language from others."""
    found = []
    for length in LENGTHS:
        cut = [t[: length or 12] for t in texts]
        means = np.concatenate([_means(usual, b) for b in blocks(pa.array(cut))])
        own = means[np.arange(len(y)), y]
        means[np.arange(len(y)), y] = -np.inf
        other = means.max(axis=1)
        # Bounds lie halfway between two neighbouring values, or below all with one language only.
        values = np.sort(np.concatenate([own, other[np.isfinite(other)]]))
        options = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2])
        kept = 1 - np.searchsorted(np.sort(own), options) / len(own)
        dropped = np.searchsorted(np.sort(other), options) / len(other) if np.isfinite(other).any() else 0
        worth = KEEP * kept + dropped
        best = np.flatnonzero(worth >= worth.max() - 1e-12)
        found.append(float(options[best[0]]))
    return tuple(found)


def _calibrated(model: LanguageModel, texts: list[str], y: np.ndarray) -> LanguageModel:
    # Openings of a few words are where the model is unsure; whole texts alone would look certain.
    texts, y = [t[:n] for n in (12, 40, None) for t in texts], np.tile(y, 3)
    scores = np.concatenate([_scores(model, b) for b in blocks(pa.array(texts))])
    right = np.arange(len(y)), y
    options = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[right] + 1e-12).mean() for t in options]
    model.temperature = float(options[int(np.argmin(loss))])
    best = _softmax(scores / model.temperature)
    sure = best.max(axis=1)[best.argmax(axis=1) == y]
    # Below 1/languages + a little, an answer is a guess; the threshold never exceeds an even bet.
    model.threshold = float(min(0.5, np.quantile(sure, 0.001))) if len(sure) else 0.0
    return model


def labelled_sample(docs: DataFrame, per_language: int = 1500, most_languages: int = 500) -> tuple[list[str], list[str]]:
    """About ``per_language`` labelled texts of each of the most frequent languages, drawn by a hash of the text."""
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = docs.filter(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, per_language / r["count"]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0
    # The same text twice teaches nothing, and a hot group of copies could fill the sample.
    rows = labelled.filter(drawn < F.try_element_at(share, F.col("lang"))).dropDuplicates(["lang", "text"]).toArrow()
    rows = rows.sort_by([("text", "ascending"), ("lang", "ascending")])
    return rows["text"].to_pylist(), rows["lang"].to_pylist()


def _predict(docs: DataFrame, model: LanguageModel, carried: list[str]) -> DataFrame:
    """``_row`` (the ``carried`` columns), ``_best``, ``_score`` and ``_rejected`` of every document."""
    names = pa.array(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros(batch.num_rows, np.int64)
            score = np.zeros(batch.num_rows)
            typical = np.zeros(batch.num_rows, bool)
            texts = batch.column("_row").field("text") if "text" in carried else batch.column("_text")
            for block in blocks(texts):
                chances = _softmax(_scores(model, block) / model.temperature)
                best[block.first : block.last] = chances.argmax(axis=1)
                score[block.first : block.last] = chances.max(axis=1)
                typical[block.first : block.last] = _is_typical(model, block, best[block.first : block.last])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("_letters"), names.take(pa.array(best)), pa.array(score), pa.array(typical)],
                names=["_row", "_letters", "_best", "_score", "_typical"],
            )

    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_row"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"),
        # Carried texts are not sent twice.
        *([] if "text" in carried else [F.col("text").alias("_text")]),
    )
    schema = rows.drop("_text").schema.add("_best", "string").add("_score", "double").add("_typical", "boolean")
    score = F.when(F.col("_letters"), F.col("_score")).otherwise(0.0)
    return rows.mapInArrow(predict, schema).select(
        "_row",
        F.when(F.col("_letters"), F.col("_best")).otherwise(UNKNOWN).alias("_best"),
        score.alias("_score"),
        (~F.col("_letters") | (score < model.threshold) | ~F.col("_typical")).alias("_rejected"),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` beside the other columns of ``docs``; only ``text`` is looked at."""
    named = {"_best": "lang_pred", "_score": "score", "_rejected": "rejected"}
    carried = [c for c in docs.columns if c != "text" and c not in named.values()]
    found = _predict(docs, model, carried)
    return found.select("_row.*", *[F.col(c).alias(name) for c, name in named.items()])


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is rejected; all columns stay."""
    return _predict(docs, model, docs.columns).filter(~F.col("_rejected")).select("_row.*")


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2):
    """True for the fixed share of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(*labelled_sample(docs.filter(~held_out())))
    found = identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
