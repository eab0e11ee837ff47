"""Language-model scores of texts from a hierarchical Pitman-Yor model.

Every word is a restaurant in a Chinese restaurant process: the words seen after it
are customers, and every table sends one customer to a restaurant that all words
share (see ``word_contexts``). Its dishes are the ``frequent_words`` most frequent
words, the end of a text, and one dish for all other words.

A word of that last dish is spelt by a model of symbols, which predicts it symbol by
symbol from the three symbols before, so it also knows how unseen words are built.
Both parts are seated by Gibbs sampling, and their predictive probabilities are
averaged over several seatings. There are 64 symbols (letters, digits, and classes of
other bytes that share their class's probability evenly), so the part that spells has
at most 64^4 entries however large the corpus is; the pairs of words grow with it.

Next to it stands a unigram score with add-one smoothing over whole words. The
counts of the most frequent words are sent to the scoring tasks, up to a fixed
number; the other words are looked up by a join.

Null texts are empty: their only token is the end of the text. Repeated rows are
counted and scored each. Rows with a null id are training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.textblocks import GAP, SPACE, Block, blocks, word_hashes, words
from tabflow.llm.word_contexts import context_scores, text_print
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

SYMBOLS, ORDER = 64, 4
END = 1
FREQUENT_WORDS = 1 << 18
BURN_IN, SEATINGS = 4, 6
STRENGTH = 1.0


def _classes() -> np.ndarray:
    """Symbol of every byte of lower-cased UTF-8 text; 0 is white space, 1 the end of a text."""
    symbol = np.full(256, 41, np.uint8)  # other ASCII
    symbol[SPACE] = 0
    symbol[97:123] = np.arange(2, 28)
    symbol[48:58] = np.arange(28, 38)
    for i, char in enumerate(b".,-"):
        symbol[char] = 38 + i
    symbol[0x80:0xC0] = 46 + np.arange(64) // 4  # continuation bytes in fours
    symbol[0xC0:0xE0] = 43
    symbol[0xC3] = 42
    symbol[0xE0:0xF0] = 44
    symbol[0xF0:] = 45
    return symbol


CLASSES = _classes()
#: log10 share of a byte in its class.
SHARES = -np.log10(np.bincount(CLASSES, minlength=SYMBOLS)[CLASSES])
SHARES[SPACE] = 0.0


def _events(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every symbol with its context, the bytes' shares, and how many stand before each byte.

    Runs of white space count once. Each text ends with the end symbol, followed
    by padding that gives the next text an empty context.
    """
    inside = ~SPACE[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    symbols = CLASSES[block.data]
    symbols[block.ends + 1] = END
    for i in range(1, GAP):
        keep[block.ends + i] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    stream = np.concatenate([np.zeros(ORDER - 1, np.uint8), symbols[keep]]).astype(np.uint32)
    codes = stream[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        codes |= stream[ORDER - 1 - back : len(stream) - back] << np.uint32(6 * back)
    return codes, SHARES[block.data[keep]], before


def _inside(lo: np.ndarray, hi: np.ndarray, n: int) -> np.ndarray:
    """True at places in any of the ranges."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, lo, 1)
    np.add.at(change, hi, -1)
    return np.cumsum(change[:-1]) > 0


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``is_word, key, n``: counts of words and of symbols in context in training texts (``text, held_out``)."""

    def total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            found = {True: ([], []), False: ([], [])}
            for block in blocks(batch.column("text")):
                own = used[block.first : block.last]
                codes, _, before = _events(block)
                lo, hi = before[block.starts], before[block.ends + 2]
                starts, ends, first = words(block)
                hashes = word_hashes(block, starts, ends).view(np.int64)
                hashes = hashes[_inside(first[:-1][own], first[1:][own], len(hashes))]
                codes = codes[_inside(lo[own], hi[own], len(codes))].astype(np.int64)
                for is_word, keys in ((True, hashes), (False, codes)):
                    for into, values in zip(found[is_word], np.unique(keys, return_counts=True)):
                        into.append(values)
            for is_word, (keys, counts) in found.items():
                if keys:
                    keys, counts = total(keys, counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(counts.astype(np.int64))],
                        names=["is_word", "key", "n"],
                    )

    counts = docs.select("text", "held_out").mapInArrow(count, "is_word boolean, key long, n long")
    return counts.groupBy("is_word", "key").agg(F.sum("n").alias("n"))


class Restaurants:
    """Seating arrangement of all contexts, from counts of symbols in context."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, seed: int = 11):
        self.random = np.random.default_rng(seed)
        self.keys, self.parents = [codes.astype(np.int64)], []
        for order in range(ORDER - 1, 0, -1):
            shorter, parent = np.unique(self.keys[0] & ((1 << (6 * order)) - 1), return_inverse=True)
            self.keys.insert(0, shorter)
            self.parents.insert(0, parent)
        self.customers = [np.zeros(len(k), np.int64) for k in self.keys]
        self.customers[-1] = counts.astype(np.int64)
        self.tables = [np.zeros(len(k), np.int64) for k in self.keys]
        for level in range(ORDER - 1, -1, -1):
            self.tables[level] = np.minimum(self.customers[level], 1)
            self._send_up(level)
        # Discounts from how many symbols were seen once and twice; one for each context length.
        self.discounts = []
        for c in self.customers:
            once, twice = (c == 1).sum(), (c == 2).sum()
            self.discounts.append(float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9)))
        self.strength = STRENGTH

    def _send_up(self, level: int) -> None:
        if level:
            self.customers[level - 1] = np.bincount(
                self.parents[level - 1], self.tables[level], len(self.keys[level - 1])
            ).astype(np.int64)

    def probabilities(self) -> list[np.ndarray]:
        """Predictive probability of every symbol in every context, one array per context length."""
        out, below = [], np.full(SYMBOLS, 1 / SYMBOLS)
        for level, keys in enumerate(self.keys):
            d, contexts = self.discounts[level], SYMBOLS**level
            seated = np.bincount(keys >> 6, self.customers[level], contexts)
            tables = np.bincount(keys >> 6, self.tables[level], contexts)
            rest = ((self.strength + d * tables) / (self.strength + seated)).astype(np.float32)
            # A context's parent lacks its oldest symbol, which is the slowest index.
            full = np.tile(below.astype(np.float32), SYMBOLS if level else 1).reshape(contexts, SYMBOLS)
            full *= rest[:, None]
            own = (self.customers[level] - d * self.tables[level]) / (self.strength + seated[keys >> 6])
            below = full.reshape(-1)
            below[keys] += own.astype(np.float32)
            out.append(below)
        return out

    def reseat(self) -> None:
        """One Gibbs sweep: every dish's customers leave their restaurant and are seated again."""
        for level in range(ORDER - 1, -1, -1):
            parent = np.full(SYMBOLS, 1 / SYMBOLS) if not level else self.probabilities_of(level - 1)
            keys, customers, d = self.keys[level], self.customers[level], self.discounts[level]
            others = np.bincount(keys >> 6, self.tables[level], SYMBOLS**level)[keys >> 6] - self.tables[level]
            likely = parent[keys & (SYMBOLS ** max(1, level) - 1)]
            tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
            live = np.flatnonzero(customers > 1)
            while len(live):
                # One customer at a time up to twenty; then a twentieth more at once, as the
                # chance of a new table hardly changes among so few.
                coming = np.minimum(customers[live] - seated[live], np.maximum(1, seated[live] // 20))
                new = (self.strength + d * (others[live] + tables[live])) * likely[live]
                chance = new / (seated[live] - d * tables[live] + new)
                tables[live] += self.random.binomial(coming, chance)
                seated[live] += coming
                live = live[seated[live] < customers[live]]
            self.tables[level] = tables
            self._send_up(level)

    def probabilities_of(self, level: int) -> np.ndarray:
        keys, self.keys = self.keys, self.keys[: level + 1]
        try:
            return self.probabilities()[level]
        finally:
            self.keys = keys


def fit(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of every symbol after every context, averaged over seatings."""
    rooms = Restaurants(codes, counts)
    total = np.zeros(SYMBOLS**ORDER, np.float32)
    for sweep in range(BURN_IN + SEATINGS):
        rooms.reseat()
        if sweep >= BURN_IN:
            total += rooms.probabilities()[-1]
    total /= SEATINGS
    return np.log10(total, out=total)


def _frequent(word_counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, at most ``most``, sorted by key."""
    size = F.floor(8 * F.log2("n")).cast("int")
    left, least = most, None
    for row in word_counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    chosen = word_counts.filter(size >= least) if least is not None else word_counts.limit(0)
    table = chosen.select("key", "n").toArrow()
    keys, n = table["key"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(np.int64)
    order = np.argsort(keys)
    return keys[order], n[order]


def score_texts(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of ``docs`` (``doc_id, text, held_out``), learnt from those not held out."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "held_out")
    counts = write_table(corpus_counts(docs), "language-model-counts")
    word_counts = counts.filter("is_word").select("key", "n")
    texts = docs.filter(~F.col("held_out")).count()
    found = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    train_tokens, distinct = found.n + texts, found.v + (texts > 0)
    unit = float(np.log10(train_tokens + distinct + 1))
    symbols = counts.filter("not is_word").select("key", "n").toArrow()
    table = spark.sparkContext.broadcast(fit(symbols["key"].to_numpy().astype(np.int64), symbols["n"].to_numpy()))
    chosen = _frequent(word_counts, frequent_words)
    frequent = spark.sparkContext.broadcast(chosen)
    end_score = float(np.log10(texts + 1)) - unit

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = frequent.value
        logs = np.append(np.log10(n + 1.0) - unit, 0.0)
        padded = np.append(keys, np.iinfo(np.int64).max)
        for batch in batches:
            columns = [[], [], [], [], []]
            for block in blocks(batch.column("text")):
                codes, shares, before = _events(block)
                sums = np.concatenate([[0.0], np.cumsum(table.value[codes] + shares, dtype=np.float64)])
                starts, ends, first = words(block)
                hashes = word_hashes(block, starts, ends).view(np.int64)
                at = np.searchsorted(keys, hashes)
                known = (padded[at] == hashes) & (at < len(keys))
                base = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at], 0.0))])
                seen = np.concatenate([[0], np.cumsum(known)])
                unseen = first - seen[first]
                rare = pa.ListArray.from_arrays(pa.array(unseen - unseen[0], pa.int32()), pa.array(hashes[~known]))
                # A word's symbols and the space after it.
                spelt = np.where(known, 0.0, sums[before[ends] + 1] - sums[before[starts]])
                spelt = np.concatenate([[0.0], np.cumsum(spelt)])
                for column, values in zip(columns, (np.diff(first), np.diff(seen[first]), np.diff(base[first]), np.diff(spelt[first]), rare)):
                    column.append(pa.array(values) if isinstance(values, np.ndarray) else values)
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "held_out", "print")), *[pa.concat_arrays([*c, pa.array([], t)]) for c, t in zip(columns, types)]],
                names=["doc_id", "held_out", "print", "n_words", "frequent", "base", "spelt", "rare"],
            )

    schema = "doc_id long, held_out boolean, print long, n_words long, frequent long, base double, spelt double, rare array<long>"
    scored = write_table(
        docs.withColumn("print", text_print()).mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()), "language-model-scores"
    )
    # Looked up for the last time; the tasks to come need the memory.
    table.unpersist()
    frequent.unpersist()
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(word_counts, "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - unit).alias("rare_base"))
    )
    score = context_scores(docs, *chosen, found.n, texts).withColumnRenamed("print", "text_print")
    same_text = (F.coalesce("doc_id", F.lit(0)) == F.col("id")) & (F.col("print") == F.col("text_print"))
    known_end = int(texts > 0)
    return scored.drop("rare").join(score, same_text).join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + known_end).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end_score).alias("base_score"),
        (F.col("spelt") + F.col("log")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from six in seven of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents").withColumn("held_out", held_out))
