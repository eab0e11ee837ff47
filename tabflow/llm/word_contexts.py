"""Pitman-Yor restaurants of words: what comes after each word, learnt and scored in Spark.

The dishes are the words of a vocabulary, the end of a text, and one dish for all
words that have to be spelt. Every word's followers are the customers of its own
restaurant, and each table there sends one customer to the restaurant all words share.

A pair of words is one number, and pairs are dealt to shards of about
``SHARD_TOKENS`` tokens by a hash of the whole pair, so a frequent word's followers
spread over all shards. Tasks deal the pairs of many texts at a time, sorted and as
differences, which takes a few bytes a token. A shard is worked off in ranges of pairs,
and answers many texts at a time with one number for each that has a token there. What has to be known of whole
restaurants is one number per word of the vocabulary.

Seatings are sampled in parallel: in each sweep all customers sit down anew, given
the tables of the sweep before. The draws follow from the pair and the sweep, so a
task that runs again seats everyone the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.textblocks import Block, blocks, mix, word_hashes, words
from tabflow.runtime import write_table

START, END, SPELT = 0, 1, 2
MARKS = 3
SHARD_TOKENS = 1 << 22
DEAL_TOKENS = 1 << 20
#: Pairs in one row of the written table.
ROW_PAIRS = 1 << 18
SWEEPS, AVERAGED = 3, 2
STRENGTH = 1.0


@dataclass
class Seating:
    """After one sweep: tables in each word's restaurant, and each word's probability in the shared one."""

    tables: np.ndarray
    likely: np.ndarray


def text_print() -> Column:
    """Fingerprint of a text, to find its score again."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, bytes of equal weight side by side to compress well."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(data.as_buffer(), np.uint8)
    planes = data[1:].reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<i8").ravel()


def _pairs(block: Block, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's pair with the word before it, and the row of its text."""
    starts, ends, first = words(block)
    texts = np.arange(len(block.starts))
    hashes = word_hashes(block, starts, ends).view(np.int64)
    at = np.searchsorted(vocabulary, hashes)
    known = np.append(vocabulary, 0)[at] == hashes
    known &= at < len(vocabulary)
    stream = np.full(len(starts) + 2 * len(texts), START, np.int64)
    stream[np.arange(len(starts)) + 2 * np.repeat(texts, np.diff(first)) + 1] = np.where(known, at + MARKS, SPELT)
    stream[first[1:] + 2 * texts + 1] = END
    tokens = np.flatnonzero(stream != START)
    return stream[tokens - 1] * (len(vocabulary) + MARKS) + stream[tokens], np.repeat(texts + block.first, np.diff(first) + 1)


def _dealt(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its pairs, in the order of ``pairs``."""
    shard = (mix(pairs.view(np.uint64)) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _gathered(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_pairs`` of many blocks at once."""
    found, size = [], 0
    for block in blocks(batch.column("text")):
        found.append(_pairs(block, vocabulary))
        size += len(found[-1][0])
        if size >= DEAL_TOKENS:
            yield tuple(np.concatenate(x) for x in zip(*found))
            found, size = [], 0
    if found:
        yield tuple(np.concatenate(x) for x in zip(*found))


def _ranges(parts: list[np.ndarray]) -> Iterator[list[slice]]:
    """Places of one range of pairs in every sorted part; about ``ROW_PAIRS`` places in all, equal pairs together."""
    marks = np.sort(np.concatenate([part[::64] for part in parts]))
    bounds = np.unique(marks[ROW_PAIRS // 64 :: ROW_PAIRS // 64])
    cuts = [np.concatenate([[0], np.searchsorted(part, bounds), [len(part)]]) for part in parts]
    for i in range(len(bounds) + 1):
        yield [slice(cut[i], cut[i + 1]) for cut in cuts]


def _tables(pairs: np.ndarray, n: np.ndarray, last: Seating, discount: float, sweep: int) -> np.ndarray:
    """Tables that the ``n`` customers of every pair take when they sit down one after the other."""
    tables, seated = np.minimum(n, 1).astype(np.float64), np.minimum(n, 1)
    live, step = np.flatnonzero(n > 1), 0
    context, word = np.divmod(pairs[live], len(last.likely))
    likely = last.likely[word]
    others = (STRENGTH + discount * np.maximum(last.tables[context] - 1, 0)) * likely
    while len(live):
        # Single customers up to twenty; then a twentieth more at once, as chances hardly change among so few.
        coming = np.minimum(n[live] - seated[live], np.maximum(1, seated[live] // 20))
        new = others + discount * tables[live] * likely
        chance = new / (seated[live] - discount * tables[live] + new)
        draw = mix(pairs[live].view(np.uint64) ^ mix(np.array([sweep << 32 | step], np.uint64)))
        tables[live] += np.floor(coming * chance + (draw >> np.uint64(11)) / 2.0**53)
        seated[live] += coming
        left = seated[live] < n[live]
        live, likely, others, step = live[left], likely[left], others[left], step + 1
    return tables


def pair_counts(docs: DataFrame, vocabulary, shards: int) -> DataFrame:
    """Counts of all pairs in training texts (``text, held_out``), many to a row.

    ``pairs, n`` are packed, the pairs as differences; ``once, twice`` say how many of them
    were seen so often. ``vocabulary`` is broadcast.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, _ in _gathered(batch, vocabulary.value):
                pairs, n = np.unique(pairs, return_counts=True)
                rows = [(s, _packed(np.diff(pairs[at], prepend=0)), _packed(n[at])) for s, at in _dealt(pairs, shards)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["shard", "pairs", "n"])

    def add_up(shard: pa.Table) -> pa.Table:
        parts, counts, rows = [np.cumsum(_unpacked(x)) for x in shard["pairs"]], [_unpacked(x) for x in shard["n"]], []
        for places in _ranges(parts):
            pairs, n = (np.concatenate([x[at] for x, at in zip(xs, places)]) for xs in (parts, counts))
            order = np.argsort(pairs)
            pairs, n = pairs[order], n[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            if len(first):
                pairs, n = pairs[first], np.add.reduceat(n, first)
                rows.append((_packed(np.diff(pairs, prepend=0)), _packed(n), int((n == 1).sum()), int((n == 2).sum())))
        return pa.table([pa.array(x) for x in zip(*rows)], names=["pairs", "n", "once", "twice"])

    dealt = docs.filter("not held_out").select("text").mapInArrow(deal, "shard long, pairs binary, n binary")
    return dealt.groupBy("shard").applyInArrow(add_up, "pairs binary, n binary, once long, twice long")


def seat(pairs: DataFrame, size: int) -> tuple[list[Seating], float]:
    """Seatings of all sweeps, the first with one table per pair, and the discount."""
    spark = pairs.sparkSession
    once, twice = pairs.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice"))).first()
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    seatings = []
    for sweep in range(SWEEPS + 1):
        last = spark.sparkContext.broadcast(seatings[-1] if seatings else None)

        def count(batches: Iterator[pa.RecordBatch], last=last, sweep=sweep) -> Iterator[pa.RecordBatch]:
            rooms, guests = np.zeros(size), np.zeros(size)
            for batch in batches:
                for keys, n in zip(batch.column("pairs"), batch.column("n")):
                    keys, n = np.cumsum(_unpacked(keys)), _unpacked(n)
                    tables = _tables(keys, n, last.value, discount, sweep) if sweep else np.ones(len(keys))
                    context, word = np.divmod(keys, size)
                    rooms += np.bincount(context, tables, size)
                    guests += np.bincount(word, tables, size)
            used = np.flatnonzero(rooms + guests)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, rooms[used], guests[used])], names=["word", "rooms", "guests"])

        # At most one row per word of the vocabulary.
        sums = pairs.select("pairs", "n").mapInArrow(count, "word long, rooms double, guests double").groupBy("word").agg(
            F.sum("rooms").alias("rooms"), F.sum("guests").alias("guests")
        ).toArrow()
        rooms, guests = np.zeros(size), np.zeros(size)
        at = sums["word"].to_numpy()
        rooms[at], guests[at] = sums["rooms"].to_numpy(), sums["guests"].to_numpy()
        seatings.append(Seating(rooms, _shared(guests, sweep)))
        last.unpersist()
    return seatings, discount


def _shared(guests: np.ndarray, sweep: int) -> np.ndarray:
    """Probability of every word in the shared restaurant, above which all words are equally likely."""
    size, guests = len(guests), guests.astype(np.int64)
    once, twice = (guests == 1).sum(), (guests == 2).sum()
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    even = Seating(np.full(1, (guests > 0).sum(), float), np.full(size, 1 / size))
    tables = _tables(np.arange(size), guests, even, discount, sweep)
    return (guests - discount * tables + (STRENGTH + discount * tables.sum()) / size) / (STRENGTH + guests.sum())


def context_scores(docs: DataFrame, vocabulary: np.ndarray, n: np.ndarray, train_words: int, train_texts: int) -> DataFrame:
    """``id, print, log``: log10 probability of the words of every text, each after the one before.

    ``docs`` has ``doc_id, text, held_out``; ``id`` is 0 for a null ``doc_id``. Rows equal
    in both are scored once. ``vocabulary`` holds sorted word hashes with their counts
    ``n`` in training texts; for other words the score holds only that they have to be spelt.
    """
    spark = docs.sparkSession
    size, shards = len(vocabulary) + MARKS, 1 + (train_words + train_texts) // SHARD_TOKENS
    known = spark.sparkContext.broadcast(vocabulary)
    seatings, discount = seat(write_table(pair_counts(docs, known, shards), "language-model-pairs"), size)
    seated = np.concatenate([[train_texts, 0, train_words - n.sum()], n]).astype(np.float64)
    model = spark.sparkContext.broadcast((seatings[-AVERAGED - 1 :], seated))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy() for c in ("id", "print"))
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for pairs, texts in _gathered(batch, known.value):
                # Every text has a token, its end, so a group's texts stand side by side.
                own = slice(texts[0], texts[-1] + 1)
                order = np.argsort(pairs)
                pairs, texts = pairs[order], (2 * (texts - own.start) + held_out[texts])[order]
                rows = [[s, group, _packed(np.diff(pairs[at], prepend=0)), _packed(texts[at]), None, None] for s, at in _dealt(pairs, shards)]
                # What the texts are called travels once, with the first row.
                rows[0][-2:] = ids[own], prints[own]
                group += 1
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["shard", "group", "pairs", "texts", "ids", "prints"])

    def score(shard: pa.Table) -> pa.Table:
        seatings, seated = model.value
        parts = [np.cumsum(_unpacked(x)) for x in shard["pairs"]]
        texts = [_unpacked(x).astype(np.int32) for x in shard["texts"]]
        logs = [np.empty(len(part)) for part in parts]
        for places in _ranges(parts):
            pairs, which = np.unique(np.concatenate([part[at] for part, at in zip(parts, places)]), return_inverse=True)
            customers = np.concatenate([1 - (text[at] & 1) for text, at in zip(texts, places)])
            n = np.bincount(which, customers, len(pairs)).astype(np.int64)
            context, word = np.divmod(pairs, size)
            chance = np.zeros(len(pairs))
            for i in range(AVERAGED):
                tables = _tables(pairs, n, seatings[i], discount, SWEEPS - AVERAGED + 1 + i)
                now = seatings[i + 1]
                chance += (n - discount * tables + (STRENGTH + discount * now.tables[context]) * now.likely[word]) / (STRENGTH + seated[context])
            found = np.split(np.log10(chance / AVERAGED)[which], np.cumsum([at.stop - at.start for at in places])[:-1])
            for log, at, values in zip(logs, places, found):
                log[at] = values
        rows = []
        for text, log in zip(texts, logs):
            own, which = np.unique(text >> 1, return_inverse=True)
            rows.append((_packed(np.diff(own, prepend=0)), np.bincount(which, log, len(own))))
        texts, sums = zip(*rows)
        return pa.table({"group": shard["group"], "texts": pa.array(texts), "logs": pa.array(sums), "ids": shard["ids"], "prints": shard["prints"]})

    def add_up(group: pa.Table) -> pa.Table:
        ids, prints = (group[c].combine_chunks().flatten() for c in ("ids", "prints"))
        total = np.zeros(len(ids))
        for texts, logs in zip(group["texts"], group["logs"]):
            total[np.cumsum(_unpacked(texts))] += logs.values.to_numpy()
        return pa.table({"id": ids, "print": prints, "log": total})

    dealt = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), text_print().alias("print"), "text", "held_out").mapInArrow(
        deal, "shard long, group long, pairs binary, texts binary, ids array<long>, prints array<long>"
    )
    scored = dealt.groupBy("shard").applyInArrow(score, "group long, texts binary, logs array<double>, ids array<long>, prints array<long>")
    # Copies of a text have the same score.
    return scored.groupBy("group").applyInArrow(add_up, "id long, print long, log double").groupBy("id", "print").agg(F.avg("log").alias("log"))
