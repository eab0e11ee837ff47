"""Spelling variants: every word's neighbours at one edit, and the usual form they point to.

Think of two tries over all words, one read forwards and one backwards. Leaving out one
character of a word leaves a node of each: that of the characters before it and that of
those after it. Two words that differ in one replaced character leave the same pair of
nodes. If one word has a character more than the other, its pair is that of a gap between
two characters of the shorter word. So words are joined on integer pairs, and every
neighbour is found without comparing words.

A node's number is a 64-bit hash of the path that leads to it, so tasks number their words
alone and agree. Two different pairs clash only if both hashes do.

A pair of nodes belongs to at most one word with a gap and one word for every letter of the
alphabet, so a joined group is small however large the vocabulary. Only words that are
frequent enough to count take part; all occurrences in all texts are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.runtime import write_table

#: Latin letters, unaccented and accented.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is this many times as frequent as its variants.
TIMES = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """Maximal runs of at least ``min_length`` letters, with A to Z in lower case; null for null."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, _UPPER, _LOWER))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the long and frequent enough words of ``words``, a row per occurrence."""
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _path_numbers(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of the trie node before every character, and after the last, of all words.

    ``points`` has the words' code points one after another. The nodes of a word of
    ``n`` characters are ``n + 1`` numbers in a row.
    """
    place = np.arange(len(points)) - np.repeat(starts, lengths)
    powers = np.ones(int(lengths.max(initial=0)) + 1, np.uint64)
    np.multiply.accumulate(np.full(len(powers) - 1, _STEP), out=powers[1:])
    mixed = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ (mixed >> np.uint64(29))) * powers[place], dtype=np.uint64)])
    nodes = np.arange(len(points) + len(lengths)) - np.repeat(np.arange(len(lengths)), lengths + 1)
    depth = nodes - np.repeat(starts, lengths + 1)
    number = sums[nodes] - np.repeat(sums[starts], lengths + 1) + depth.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD)
    return number ^ (number >> np.uint64(31))


def node_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word number, prefix node, suffix node and kind of every pair that a word stands for.

    Kind 0 is a gap, kind 1 a character left out, and kind 2 one left out that the next
    one equals. Leaving out either of two equal neighbours gives the same shorter word,
    so only the last of a run is compared with gaps.
    """
    texts = words.to_pylist()
    lengths = np.array([len(w) for w in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    prefix = _path_numbers(points, starts, lengths)
    # Read backwards, the words and the nodes of each are in opposite order.
    suffix = _path_numbers(points[::-1], np.cumsum(lengths[::-1]) - lengths[::-1], lengths[::-1])[::-1]
    word = np.repeat(np.arange(len(texts)), lengths + 1)
    inner = np.flatnonzero(np.append(word[1:] == word[:-1], False))
    follows = np.append(points[1:] == points[:-1], False)
    ends = starts + lengths - 1
    follows[ends[lengths > 0]] = False
    return (
        np.concatenate([word, word[inner]]),
        np.concatenate([prefix, prefix[inner]]),
        np.concatenate([suffix, suffix[inner + 1]]),
        np.concatenate([np.zeros(len(word), np.int8), 1 + follows.astype(np.int8)]),
    )


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for words with neighbours; ``best`` holds the most frequent one."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, prefix, suffix, kind = node_pairs(batch.column("word"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), pa.array(kind.astype(np.int32)),
                 batch.column("word").take(pa.array(row)), batch.column("n").take(pa.array(row))],
                names=["prefix", "suffix", "kind", "word", "n"],
            )

    member = F.struct((-F.col("n")).alias("order"), "word", "kind")
    groups = (
        words.mapInArrow(pairs, "prefix long, suffix long, kind int, word string, n long")
        .groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members")).filter(F.size("members") > 1)
    )
    own = groups.select("members", F.explode("members").alias("own"))
    # A gap does not meet kind 2; all other members of a group are neighbours.
    repeated = lambda a, b: (a["kind"] == 0) & (b["kind"] == 2)
    near = F.filter("members", lambda m: (m["word"] != F.col("own.word")) & ~repeated(m, F.col("own")) & ~repeated(F.col("own"), m))
    found = own.select("own.word", near.alias("near")).filter(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda m: F.struct(m["order"].alias("order"), m["word"].alias("word"))))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``).

    Each round doubles the distance followed. A form is several times as frequent as its
    word, so a few rounds reach the end of any chain.
    """
    reached = write_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        stepped = write_table(stepped, "spelling-roots")
        reached = stepped.drop("moved")
        if stepped.filter("moved").isEmpty():
            return reached


def spelling_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Neighbours, form and root of every word that is long and frequent enough.

    ``words`` has a row with ``word`` per occurrence; null words are skipped. Returns ``word,
    form, root, n, n_near, form_n``. Two words are near if one inserted, deleted or replaced
    character makes them equal. A word's form is its most frequent near word, ties by code
    point, if that is at least ``times`` as frequent; else null. The root is the end of the
    chain of forms, or the word itself.
    """
    counted = write_table(count_words(words, min_length, min_count), "word-counts")
    near = _neighbours(counted)
    usual = F.col("best.order") * -1
    has_form = usual >= times * F.col("n")
    formed = write_table(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, usual).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
