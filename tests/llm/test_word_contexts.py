"""Word contexts against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import word_contexts
from tabflow.llm.textblocks import blocks, word_hashes, words


def hashes_of(found):
    block = next(blocks(pa.array([" ".join(found)])))
    return word_hashes(block, *words(block)[:2]).view(np.int64)


def test_packed_numbers_read_back():
    for values in ([0], [1, 255, 256], [2**40, 0, 7]):
        packed = pa.scalar(word_contexts._packed(np.array(values)), pa.binary())
        assert word_contexts._unpacked(packed).tolist() == values


def test_pair_counts_equal_plain_counts(spark, monkeypatch):
    pick = random.Random(5)
    known = [f"w{i}" for i in range(30)]
    texts = [" ".join(pick.choices([*known, "rare1", "rare2"], k=pick.randint(0, 60))) for _ in range(80)] + [None, "w1 " * 5000]
    hashes = hashes_of(known)
    number = {w: word_contexts.MARKS + int(np.searchsorted(np.sort(hashes), h)) for w, h in zip(known, hashes)}
    size, expected = len(known) + word_contexts.MARKS, Counter()
    for i, text in enumerate(texts):
        if i % 3:
            stream = [word_contexts.START, *(number.get(w, word_contexts.SPELT) for w in (text or "").split()), word_contexts.END]
            expected.update(a * size + b for a, b in zip(stream, stream[1:]))
    docs = spark.createDataFrame([(t, i % 3 == 0) for i, t in enumerate(texts)], "text string, held_out boolean").repartition(4)
    vocabulary = spark.sparkContext.broadcast(np.sort(hashes))
    table = word_contexts.pair_counts(docs, vocabulary, 5).toArrow()
    found = Counter()
    for pairs, n in zip(table["pairs"], table["n"]):
        found.update(dict(zip(np.cumsum(word_contexts._unpacked(pairs)).tolist(), word_contexts._unpacked(n).tolist())))
    assert found == expected
    assert sum(table["once"].to_pylist()) == sum(n == 1 for n in expected.values())


def test_tables_stay_between_one_and_all_customers_and_repeat():
    pairs, n = np.arange(400), np.array([0, 1, 2, 50, 100000] * 80)
    last = word_contexts.Seating(np.full(20, 9.0), np.full(20, 0.05))
    tables = word_contexts._tables(pairs, n, last, 0.7, 2)
    assert (tables >= np.minimum(n, 1)).all() and (tables <= n).all()
    assert (tables[::-1] == word_contexts._tables(pairs[::-1].copy(), n[::-1], last, 0.7, 2)).all()


def test_copies_score_alike_and_known_pairs_score_higher(spark):
    learnt = [(i, "a b a c", False) for i in range(6)] + [(None, "a b", False), (6, "a b", True), (6, "a b", True)]
    ends = [(10 + i, f"a {w}".strip(), True) for i, w in enumerate(["a", "b", "c", "zz"])]
    docs = spark.createDataFrame(learnt + ends, "doc_id long, text string, held_out boolean")
    order = np.argsort(hashes_of("abc"))
    vocabulary, n = hashes_of("abc")[order], np.array([13, 7, 6])[order]
    found = {r.id: r.log for r in word_contexts.context_scores(docs, vocabulary, n, 26, 7).collect()}
    assert found[6] < 0 and found[11] == pytest.approx(found[6])
    assert found[11] > found[10] and found[11] > found[13]


def test_ranges_hold_every_place_once_and_equal_pairs_together(monkeypatch):
    monkeypatch.setattr(word_contexts, "ROW_PAIRS", 128)
    random = np.random.default_rng(3)
    parts = [np.sort(random.integers(0, 300, size)) for size in (1000, 1, 700)]
    found = [np.concatenate([part[at] for part, at in zip(parts, places)]) for places in word_contexts._ranges(parts)]
    assert len(found) > 5 and sorted(np.concatenate(found)) == sorted(np.concatenate(parts))
    assert all(a.max() < b.min() for a, b in zip(found, found[1:]) if len(a) and len(b))


def test_shards_and_groups_do_not_change_scores(spark, monkeypatch):
    pick = random.Random(8)
    texts = [(i, " ".join(pick.choices("abcd", k=pick.randint(0, 40))), i % 5 == 0) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean").repartition(3)
    vocabulary = np.sort(hashes_of("abc"))
    score = lambda: {r.id: r.log for r in word_contexts.context_scores(docs, vocabulary, np.array([300, 300, 300]), 1200, 48).collect()}
    whole = score()
    for name, value in (("SHARD_TOKENS", 100), ("DEAL_TOKENS", 50)):
        monkeypatch.setattr(word_contexts, name, value)
    assert len(whole) == 60 and score() == pytest.approx(whole)
