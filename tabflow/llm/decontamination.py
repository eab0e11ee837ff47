"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if tiles, runs of at least five words that both
share, cover half of the item's words. Tiles may stand in any order, so reordered
passages are caught too.

Runs of five words are the seeds. A bitmap of all benchmark seeds, of fixed size,
drops almost every document word in the first pass. What is left is joined with
the benchmark's seeds exactly, and each document and item that share seeds are
tiled: the longest match whose words are unmarked is marked, again and again.

Words are lower-cased runs of letters and digits. Null and empty texts share
nothing. Items shorter than five words are no evidence and are never reported.
Repeated items or documents under one id are tiled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.textblocks import PUNCTUATION, blocks, shingles, word_hashes, words
from tabflow.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.5
BITMAP_BITS = 24


def _seeds(texts: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``key, seed, place, words`` of every seed that the bitmap holds, or of all."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends, first = words(block, PUNCTUATION)
                seeds = shingles(word_hashes(block, starts, ends), SEED_WORDS)
                known = np.ones(len(seeds), bool) if bitmap is None else _held(bitmap, seeds)
                at = np.flatnonzero(known)
                row = np.searchsorted(first, at, "right") - 1
                whole = at + SEED_WORDS <= first[row + 1]
                at, row = at[whole], row[whole]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).take(pa.array(row + block.first)),
                        pa.array(seeds[at].view(np.int64)),
                        pa.array(at - first[row]),
                        pa.array(first[row + 1] - first[row]),
                    ],
                    names=[key, "seed", "place", "words"],
                )

    return texts.select(key, "text").mapInArrow(find, f"{key} long, seed long, place long, words long")


def _held(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slot = seeds >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit per possible seed prefix; the driver gets at most one number per byte."""
    slot = f"shiftrightunsigned(seed, {64 - BITMAP_BITS})"
    bits = (
        seeds.selectExpr(f"cast({slot} div 8 as int) as byte", f"shiftleft(1, cast({slot} % 8 as int)) as bit")
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return bitmap


def tiles(document: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling from seed places (equal seeds at ``document[i]`` and ``item[i]``).

    Returns ``(length, document start, item start)`` in words. Seeds on one
    diagonal with consecutive places form a match; a match that is partly marked
    by a longer tile goes on with its longest unmarked piece.
    """
    order = np.lexsort((document, document - item))
    d, t = document[order], item[order]
    breaks = np.flatnonzero((np.diff(d) != 1) | (np.diff(d - t) != 0)) + 1
    edges = np.concatenate([[0], breaks, [len(d)]])
    matches = [(int(b - a) + SEED_WORDS - 1, int(d[a]), int(t[a])) for a, b in zip(edges[:-1], edges[1:])]
    low, high = int(d.min()), int(d.max()) + SEED_WORDS
    used_d, used_t = np.zeros(high - low, bool), np.zeros(int(t.max()) + SEED_WORDS, bool)
    found = []
    matches.sort(key=lambda m: (-m[0], m[2], m[1]))
    while matches:
        length, a, b = matches.pop(0)
        free = ~(used_d[a - low : a - low + length] | used_t[b : b + length])
        if free.all():
            used_d[a - low : a - low + length] = used_t[b : b + length] = True
            found.append((length, a, b))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        pieces = [(int(y - x), a + int(x), b + int(x)) for x, y in zip(edges[::2], edges[1::2]) if y - x >= SEED_WORDS]
        if pieces:
            matches = sorted([*matches, *pieces], key=lambda m: (-m[0], m[2], m[1]))
    return found


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs ``doc_id, item_id`` with ``coverage`` (share of the item's words), ``n_tiles`` and ``longest_tile``."""
    items = _seeds(benchmark.filter(F.col("item_id").isNotNull()), "item_id")
    found = _seeds(docs.filter(F.col("doc_id").isNotNull()), "doc_id", _bitmap(items))
    items = items.select("item_id", "seed", F.col("place").alias("item_place"), F.col("words").alias("item_words"))

    def tile(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.drop_duplicates(["place", "item_place"])
        marked = tiles(pair["place"].to_numpy(), pair["item_place"].to_numpy())
        covered = sum(length for length, _, _ in marked) / int(pair["item_words"].max())
        return pd.DataFrame(
            {"doc_id": pair["doc_id"].iloc[:1], "item_id": pair["item_id"].iloc[:1], "coverage": min(1.0, covered),
             "n_tiles": len(marked), "longest_tile": marked[0][0]}
        )

    pairs = found.select("doc_id", "seed", "place").join(items, "seed")
    return (
        pairs.groupBy("doc_id", "item_id")
        .applyInPandas(tile, "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long")
        .filter(F.col("coverage") >= min_coverage)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that leak benchmark items, one row per document and item."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
