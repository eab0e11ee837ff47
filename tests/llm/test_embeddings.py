"""Searches over embeddings against brute force on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import embedding_duplicates, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def rows(n=700, seed=5):
    """Random vectors with ties, near copies, equal ones, nulls and zeros."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(n, 12)).astype(np.float32)
    vectors[50:120] = vectors[50] + draw.normal(size=(70, 12)).astype(np.float32) * 0.1
    vectors[120:150] = vectors[3] * np.linspace(1, 2, 30, dtype=np.float32)[:, None]
    vectors[150:170] = vectors[4]
    out = [(i, v.tolist(), int(draw.integers(0, 3)), "clash") for i, v in enumerate(vectors)]
    odd = [[0.0] * 12, None, [], [float("nan")] * 12, [1.0, None] * 6, [float("inf")] * 12]
    return [*out, *((n + i, v, 1, "clash") for i, v in enumerate(odd)), (n + 10, out[7][1], None, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def finite(vector):
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all())


def negatives_by_hand(given, every=20):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, _ in given if label is not None and finite(v)]
    ids, table, labels = (np.array(c) for c in zip(*kept))
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = table @ table[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            inside = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found |= {(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(inside[:10])}
    return found


def test_hard_negatives_match_brute_force(vectors, monkeypatch):
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_by_hand(rows())


def test_tree_finds_what_a_scan_finds(monkeypatch):
    monkeypatch.setattr(hard_negatives, "PAGE_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 3)
    draw = np.random.default_rng(2)
    table, labels = draw.integers(-50, 50, (500, 6)), draw.integers(0, 2, 500)
    tree = hard_negatives.PackedTree(np.arange(500), labels, table)
    assert len(tree.boxes) > 3
    least, most = np.full(40, 1000), np.full(40, 6000)
    query, score, row = tree.search(table[:40], np.arange(40), labels[:40], False, least, most, 7)
    for i in range(40):
        scores = table @ table[i]
        fits = np.flatnonzero((labels != labels[i]) & (scores >= 1000) & (scores <= 6000))
        want = fits[np.lexsort((fits, -scores[fits]))][:7]
        assert row[query == i].tolist() == want.tolist() and score[query == i].tolist() == scores[want].tolist()


def test_scores_of_huge_vectors_are_exact():
    table = np.array([[2**24, 3], [2**24, 5], [2**24 - 1, 7]])
    tree = hard_negatives.PackedTree(np.arange(3), np.zeros(3, int), table)
    _, score, row = tree.search(table[:1], np.array([9]), np.zeros(1, int), True, np.array([-1]), np.array([2**62]), 3)
    assert row.tolist() == [1, 0, 2] and score.tolist() == [2**48 + 15, 2**48 + 9, 2**48 - 2**24 + 21]


def test_hard_negatives_of_repeated_ids_and_short_vectors(spark):
    given = [(0, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [0.5], 2, ""), (3, [-1.0], 2, ""), (None, [1.0], 2, "")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(given, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == []
    got = hard_negatives.hard_negatives(spark.createDataFrame(given, SCHEMA), F.col("vec_id") == 0, window=(25, 90)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 131072, 32768)]


def groups_by_hand(given, similar=0.95):
    usable = [(i, np.array(v, float)) for i, v, *_ in given if i is not None and finite(v) and any(v)]
    table = np.stack([v / np.linalg.norm(v) for _, v in usable])
    near = table @ table.T >= similar
    root = np.array([i for i, _ in usable])
    while True:
        least = np.where(near, root, np.iinfo(np.int64).max).min(axis=1)
        if (least == root).all():
            return {i: (int(n) - 1, int(r)) for (i, _), n, r in zip(usable, near.sum(axis=1), root)}
        root = least


@pytest.mark.parametrize("list_part", [embedding_duplicates.LIST_PART, 10])
def test_near_vectors_match_brute_force(vectors, list_part):
    got = {r.vec_id: r for r in embedding_duplicates.near_vectors(vectors, list_part=list_part).collect()}
    want = groups_by_hand(rows())
    assert len(got) == len(rows())
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert sum(got[i].component_id == root for i, (_, root) in want.items()) >= 0.99 * len(want)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in got.keys() - want.keys())


def test_near_vectors_of_repeated_and_null_ids(spark):
    given = [(5, [1.0, 0.0], 0, ""), (5, [0.0, 1.0], 0, ""), (2, [1.0, 0.1], 0, ""), (None, [1.0, 0.0], 0, ""), (9, [3.0], 0, "")]
    got = sorted((tuple(r) for r in embedding_duplicates.near_vectors(spark.createDataFrame(given, SCHEMA)).collect()), key=str)
    assert got == [(2, 2, 2, True), (5, 0, 5, True), (5, 2, 2, False), (9, 2, 2, False), (None, 0, None, True)]


def test_a_table_of_near_copies_is_one_group(spark):
    draw = np.random.default_rng(1)
    given = [(i, (1 + draw.normal(size=64) * 0.01).tolist(), 0, "") for i in range(300)]
    got = embedding_duplicates.near_vectors(spark.createDataFrame(given, SCHEMA), list_part=100).collect()
    assert {r.component_id for r in got} == {0} and np.mean([r.n_links for r in got]) > 0.95 * 299


def test_searches_of_empty_tables(vectors):
    nothing = vectors.limit(0)
    assert hard_negatives.hard_negatives(nothing, F.col("vec_id") > 0).count() == 0
    assert embedding_duplicates.near_vectors(nothing).count() == 0
