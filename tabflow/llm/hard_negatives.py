"""Hard negatives for contrastive training, found with packed R-trees.

For every anchor the nearest rows of its own label are its positives. Negatives are
rows of other labels whose score is high, but not so high that they may be unlabelled
positives: it must lie between two shares of the positive's score.

The vectors are dealt into slabs by their first component, and each slab is packed
into an R-tree by sorting and tiling it component after component. A tree node keeps
the least and greatest value of every component, which bounds the inner product of
any vector inside it. A search takes the node with the best bound first. It skips
nodes whose bounds lie outside the wanted scores or strictly below the worst of the
rows found so far. Every slab answers every anchor with its best few rows; the best
of these are the result, so it does not depend on slabs or trees.

A score is the inner product of the vectors with their components multiplied by a
scale and rounded down. Higher scores come first, ties by the smaller id. Rows with
a null id, label or vector, or with a null or non-finite component, take no part. Of
rows that share an id the least by label and vector counts. Shorter vectors count as
if they ended in zeros, and components beyond 2 ** 24 after scaling as that.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.vectors import comparable, matrix, width
from tabflow.runtime import write_table

PAGE_ROWS = 256
CHILDREN = 16
#: Anchors and positives that share one search queue.
QUERIES_AT_ONCE = 512
LARGEST = 2**24
MOST_SLAB_ROWS = 1_000_000
ANY_SCORE = 2**62


def _tiles(vectors: np.ndarray, rows: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Row numbers in page order: sorted by one component, cut into slices, each tiled by the next."""
    pages = math.ceil(len(rows) / PAGE_ROWS)
    if pages <= 1 or not len(components):
        return rows
    slices = math.ceil(pages ** (1 / len(components)))
    size = math.ceil(pages / slices) * PAGE_ROWS
    rows = rows[np.argsort(vectors[rows, components[0]], kind="stable")]
    return np.concatenate([_tiles(vectors, rows[i : i + size], components[1:]) for i in range(0, len(rows), size)])


class PackedTree:
    """R-tree over integer vectors with full pages; answers blocks of queries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = vectors.max(axis=0) - vectors.min(axis=0)
        order = _tiles(vectors, np.arange(len(ids)), np.argsort(-spread, kind="stable"))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max())
        low = high = self.vectors
        self.boxes = []
        step = PAGE_ROWS
        while not self.boxes or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.boxes.append((low, high))
            step = CHILDREN

    def _number_type(self, queries: np.ndarray) -> type:
        """The fastest type that adds up every inner product without rounding."""
        most = self.longest * np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1).max())
        return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64

    def search(
        self, queries: np.ndarray, own_ids: np.ndarray, own_labels: np.ndarray, same_label: bool,
        least: np.ndarray, most: np.ndarray, k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, score and id of the first ``k`` rows for every query with a score in its range."""
        number = self._number_type(queries)
        queries = queries.astype(number)
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        floor = least.copy()
        found = [np.zeros(0, np.int64)] * 3
        tickets = itertools.count()
        queue = []

        def offer(level: int, first: int, last: int) -> None:
            low, high = (side[first:last].astype(number).T for side in self.boxes[level])
            upper, lower = above @ high + below @ low, above @ low + below @ high
            for i in range(last - first):
                heapq.heappush(queue, (-upper[:, i].max(), next(tickets), level, first + i, upper[:, i], lower[:, i]))

        offer(len(self.boxes) - 1, 0, 1)
        while queue:
            _, _, level, node, upper, lower = heapq.heappop(queue)
            active = np.flatnonzero((upper >= floor) & (lower <= most))
            if not len(active):
                continue
            if level:
                offer(level - 1, node * CHILDREN, min((node + 1) * CHILDREN, len(self.boxes[level - 1][0])))
                continue
            page = slice(node * PAGE_ROWS, (node + 1) * PAGE_ROWS)
            scores = queries[active] @ self.vectors[page].astype(number).T
            fits = (scores >= floor[active, None]) & (scores <= most[active, None])
            fits &= (self.labels[page] == own_labels[active, None]) == same_label
            fits &= self.ids[page] != own_ids[active, None]
            at, row = np.nonzero(fits)
            new = active[at], scores[at, row].astype(np.int64), self.ids[page][row]
            query, score, row_id = (np.concatenate(both) for both in zip(found, new))
            order = np.lexsort((row_id, -score, query))
            query, score, row_id = query[order], score[order], row_id[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            floor[query[rank == k - 1]] = score[rank == k - 1]
            found = [column[rank < k] for column in (query, score, row_id)]
        return tuple(found)


def _share(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of every score, rounded up or down, without overflow."""
    whole, rest = scores // 100, scores % 100 * percent
    return whole * percent + (-(-rest // 100) if up else rest // 100)


def _best_rows(slabs: DataFrame, anchors: DataFrame, k: int, window: tuple[int, int] | None, columns: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score``: the first ``k`` rows of every slab.

    Without a window these are rows of the anchor's label; with one, rows of other
    labels for each of the anchor's ``positives`` and ``positive_scores``.
    """
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def answer(tree: PackedTree, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anchor, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        vectors = matrix(batch.column("vector"), columns)
        if window is None:
            owner = np.arange(len(anchor))
            positive = scores = np.full(len(anchor), -1)
            least, most = np.full(len(anchor), -ANY_SCORE), np.full(len(anchor), ANY_SCORE)
        else:
            owner = np.repeat(np.arange(len(anchor)), np.diff(batch.column("positives").offsets.to_numpy()))
            positive, scores = (batch.column(c).flatten().to_numpy() for c in ("positives", "positive_scores"))
            least, most = _share(scores, window[0], True), _share(scores, window[1], False)
        for i in range(0, len(owner), QUERIES_AT_ONCE):
            part = slice(i, i + QUERIES_AT_ONCE)
            own = owner[part]
            query, score, row = tree.search(vectors[own], anchor[own], label[own], window is None, least[part], most[part], k)
            columns_out = [anchor[own][query], positive[part][query], scores[part][query], row, score]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns_out], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, rows, tree = None, [], None
        for batch in batches:
            place = np.stack([batch.column("slab").to_numpy(), batch.column("asks").to_numpy()])
            edges = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if place[0, start] != slab:
                    slab, rows, tree = place[0, start], [], None
                if not place[1, start]:
                    rows.append([part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), columns)])
                elif rows:
                    tree = tree or PackedTree(*(np.concatenate(column) for column in zip(*rows)))
                    yield from answer(tree, part)

    # A slab's rows come before its anchors, which then pass through the finished tree.
    last = slabs.agg(F.max("slab")).first()[0] or 0
    asked = anchors.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("asks", F.lit(1))
    both = slabs.withColumn("asks", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    found = both.repartition(last + 1, "slab").sortWithinPartitions("slab", "asks").mapInArrow(search, ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """The first ``negatives`` rows of other labels for every anchor and positive.

    ``vectors`` has ``vec_id, label, embedding``. ``window`` gives the least and greatest
    score of a negative in percent of the positive's. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(scale * x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("embedding")))
    rows = (
        usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")
    )
    rows = write_table(rows, "integer-vectors")
    # Larger slabs need fewer copies of the anchors, smaller ones give more tasks.
    size = min(MOST_SLAB_ROWS, 32 * math.isqrt(rows.count()) + 1)
    dealt = rows.repartitionByRange(math.ceil(rows.count() / size) or 1, F.col("vector")[0], "vec_id")
    slabs = write_table(dealt.withColumn("slab", F.spark_partition_id()), "slabs")
    columns = width(rows, "vector")
    anchors = rows.filter(is_anchor)
    near = _best_rows(slabs, anchors, positives, None, columns)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("p"))
    pairs = pairs.select(F.col("anchor_id").alias("vec_id"), F.col("p.vec_id").alias("positives"), F.col("p.score").alias("positive_scores"))
    asked = write_table(anchors.join(pairs, "vec_id"), "anchors-with-positives")
    return _best_rows(slabs, asked, negatives, window, columns).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
