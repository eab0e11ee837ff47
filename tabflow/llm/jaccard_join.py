"""Exact Jaccard join of documents by their word shingles, as a metric-space join.

Jaccard distance obeys the triangle inequality, so a document's distance to a
pivot bounds its distance to everything near that pivot.

1. Single shingles are the first pivots. Ordered from rare to frequent, a
   document's nearest pivot is its first shingle. A document within the allowed
   distance can lack only so many of its shingles, so each document is also put
   into the regions of the next few: two linked documents always share a region.
   Most regions hold one document and end here.
2. In a region, documents are compared by their distances to fixed pivots,
   classes of shingles. If these differ by more than linked documents can differ,
   the triangle inequality rules a link out. Documents that remain together, in
   any region, form a block.
3. Inside a block, documents are the pivots. All documents within the distance of
   a pivot are linked to it. One of them is done if no other document is near
   enough to the pivot to be linked to it, by the triangle inequality; the others
   stay on the boundary and join the rest of the block, which goes on with the
   next pivot until nothing is left.

Blocks too large for one task take the same step with many pivots at once as
Spark jobs, until what is left fits. Documents with equal shingles are joined as
one. The result is exact at every size; the order of shingles and the block limit
only decide how long it takes.

Texts with fewer than five words have their whole word sequence as one shingle.
Null texts and texts without words have no shingles and are linked with nothing.
Rows that repeat an id are separate documents of one name. Shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.joins import join_texts
from tabflow.llm.textblocks import blocks, mix, shingles, word_hashes, words
from tabflow.operators.components import connected_components
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

#: Links need 100 * shared >= SIMILAR * union.
SIMILAR = 80
SHINGLE_WORDS = 5
COUNTER_BITS = 22
#: A block is joined in one task up to this many shingles.
BLOCK_SHINGLES = 6_000_000


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text."""
    for block in blocks(texts):
        starts, ends, first = words(block)
        hashes = word_hashes(block, starts, ends)
        runs = shingles(hashes, SHINGLE_WORDS)
        for i in range(len(block.starts)):
            a, b = first[i], first[i + 1]
            if b - a >= SHINGLE_WORDS:
                own = np.sort(runs[a : b - SHINGLE_WORDS + 1])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                own = mix(np.array([np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64))) ^ np.uint64(b - a)]))
            else:
                own = np.zeros(0, np.uint64)
            yield block.first + i, own


def _fingerprint(own: np.ndarray) -> int:
    """Identifies a set of shingles."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))[0].view(np.int64)) if len(own) else 0


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How frequent shingles are, as powers of two, in a counter array of fixed size.

    Every text is counted. Shingles that share a counter share a level.
    """
    width = 1 << (COUNTER_BITS - 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            sets = [own for _, own in _shingle_sets(batch.column("text"))]
            slots, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(64 - COUNTER_BITS), return_counts=True)
            total[slots.astype(np.int64)] += n.astype(np.uint32)
        parts = [total[i : i + width].tobytes() for i in range(0, len(total), width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                own = totals.setdefault(part, np.zeros(width, np.uint64))
                own += np.frombuffer(counts.as_buffer(), np.uint32)
        levels = [np.log2(t + 1).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], names=["part", "levels"])

    parts = (
        docs.select("text").mapInArrow(count, "part int, counts binary")
        .repartition(16, "part").mapInArrow(add, "part int, levels binary").collect()
    )
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    for row in parts:
        levels[row.part * width : (row.part + 1) * width] = np.frombuffer(row.levels, np.uint8)
    usual = int(np.median(levels)) + 1
    return np.maximum(levels, usual) - np.uint8(usual)


def _nearest(own: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The first shingles from rare to frequent: all that a linked document may have as its first.

    Returned as keys that sort that way.
    """
    level = levels[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
    keys = (level << np.uint64(58)) | (mix(own) >> np.uint64(6))
    most = len(own) - (len(own) * SIMILAR + 99) // 100 + 1
    return np.partition(keys, most - 1)[:most] if most < len(keys) else keys


def _regions(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``region, node``: the sets of every region that holds more than one.

    Regions with the same sets are one region.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            placed = set()
            for _, own in _shingle_sets(batch.column("text")):
                node = _fingerprint(own)
                if node not in placed and len(own):
                    placed.add(node)
                    pivots.append(_nearest(own, levels))
                    nodes.append(np.full(len(pivots[-1]), node))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(pivots).view(np.int64)), pa.array(np.concatenate(nodes))], names=["pivot", "node"]
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = node = np.zeros(0, np.int64)
        for batch in batches:
            pivot = np.append(pivot, batch.column("pivot").to_numpy())
            node = np.append(node, batch.column("node").to_numpy())
            # The last region may go on in the next batch.
            end = np.searchsorted(pivot, pivot[-1]) if len(pivot) else 0
            yield from shared(pivot[:end], node[:end])
            pivot, node = pivot[end:], node[end:]
        yield from shared(pivot, node)

    def shared(pivot: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((node, pivot))
        pivot, node = pivot[order], node[order]
        keep = np.ones(len(pivot), bool)
        keep[1:] = (pivot[1:] != pivot[:-1]) | (node[1:] != node[:-1])
        pivot, node = pivot[keep], node[keep]
        if len(pivot):
            first = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
            size = np.diff(np.append(first, len(pivot)))
            region = mix(np.add.reduceat(mix(node.view(np.uint64)), first)).view(np.int64)
            many = np.repeat(size > 1, size)
            pairs = np.unique(np.stack([np.repeat(region, size)[many], node[many]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["region", "node"])

    placed = docs.select("text").mapInArrow(place, "pivot long, node long")
    return placed.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(gather, "region long, node long").distinct()


def _class_counts(own: np.ndarray) -> np.ndarray:
    """Number of shingles per class, up to 255; larger sets have finer classes, two to eight shingles each."""
    bits = 6
    while len(own) > 8 << bits and bits < 16:
        bits += 2
    return np.minimum(np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def _unite(root: np.ndarray, members: np.ndarray) -> None:
    """Give all groups that ``members`` belong to one number."""
    joined = np.unique(root[members])
    if len(joined) > 1:
        root[np.isin(root, joined)] = joined[0]


def possible_links(counts: list[np.ndarray], n: np.ndarray) -> np.ndarray:
    """Group number of every set of a region; sets that may be linked are in one group.

    ``counts`` has each set's shingles per class, ``n`` its size. The differences
    add up to no more than the number of shingles that only one of two sets has.
    Finer classes are added up where the other set has coarser ones.
    """
    fineness = np.array([len(c) for c in counts])
    alike = {f: np.flatnonzero(fineness == f) for f in set(fineness.tolist())}
    tables = {f: np.stack([counts[i] for i in own]).astype(np.int32) for f, own in alike.items()}
    root = np.arange(len(n))
    active = np.ones(len(n), bool)
    apart = np.empty(len(n), np.int64)
    for pivot in range(len(n)):
        if not active[pivot]:
            continue
        here = counts[pivot].astype(np.int32)
        for f, own in alike.items():
            shared = min(f, len(here))
            table = tables[f] if f == shared else tables[f].reshape(len(own), shared, -1).sum(axis=2)
            apart[own] = np.abs(table - here.reshape(shared, -1).sum(axis=1)).sum(axis=1)
        near = apart * (100 + SIMILAR) <= (n + n[pivot]) * (100 - SIMILAR)
        others = apart[active & ~near]
        reach = others.min() if len(others) else np.inf
        _unite(root, near)
        # Coarser classes understate the distance to the pivot, so such sets stay.
        active[near & (fineness >= len(here)) & (apart + n * (100 - SIMILAR) / SIMILAR < reach)] = False
        active[pivot] = False
    return root


def _blocks(regions: DataFrame, measured: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all sets of a block; ``measured`` has ``node, n_shingles, counts``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            region = table["region"].to_numpy()
            end = int(np.searchsorted(region, region[-1])) if len(region) else 0
            yield from pairs(table.slice(0, end))
            left = table.slice(end)
        if left is not None:
            yield from pairs(left)

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        region, node, n = (table[c].to_numpy() for c in ("region", "node", "n_shingles"))
        counts = [np.frombuffer(c, np.uint8) for c in table["counts"].to_pylist()]
        edges = np.append(np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]])), len(region))
        a, b = [], []
        for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
            a.append(node[i:j])
            b.append(node[i:j][possible_links(counts[i:j], n[i:j])])
        a, b = np.concatenate(a), np.concatenate(b)
        yield from _pairs(a[a != b], b[a != b])

    return (
        regions.join(measured, "node").select("region", "node", "n_shingles", "counts")
        .repartition("region").sortWithinPartitions("region").mapInArrow(split, "a long, b long").distinct()
    )


def _pairs(a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(a):
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def join_block(sets: list[np.ndarray]) -> np.ndarray:
    """Component number of every set of a block, by pivots and triangle inequality."""
    n = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    holders = np.repeat(np.arange(len(sets)), n)[order]
    ordered = flat[order]
    begins = np.searchsorted(ordered, flat, "left")
    counts = np.searchsorted(ordered, flat, "right") - begins
    offsets = np.concatenate([[0], np.cumsum(n)])
    root = np.arange(len(sets))
    active = np.ones(len(sets), bool)
    for pivot in range(len(sets)):
        if not active[pivot]:
            continue
        own = slice(offsets[pivot], offsets[pivot + 1])
        length = counts[own]
        places = np.repeat(begins[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        union = n[pivot] + n - shared
        near = 100 * shared >= SIMILAR * union
        _unite(root, near)
        distance = 1 - shared / union
        others = distance[active & ~near]
        reach = others.min() if len(others) else np.inf
        active[near & (distance + (1 - SIMILAR / 100) + 1e-9 < reach)] = False
        active[pivot] = False
    return root


def _absorb(sets: DataFrame, pivots_per_block: int = 32) -> tuple[DataFrame, DataFrame]:
    """One pivot step for blocks too large for a task: new links, and the sets that remain."""
    drawn = F.struct(F.xxhash64("node", F.lit(pivots_per_block)).alias("order"), "node", "own")
    # Pivots drawn by hash; the smallest few of 256 parts, so that no task sees a whole block.
    pivots = (
        sets.groupBy("block", F.pmod(F.xxhash64("node"), F.lit(pivots_per_block)).alias("part"))
        .agg(F.min(drawn).alias("pivot"))
        .select("block", F.col("pivot.node").alias("pivot"), F.col("pivot.own").alias("pivot_own"))
    )
    shared = F.size(F.array_intersect("own", "pivot_own"))
    measured = write_table(
        sets.join(write_table(pivots, "pivots"), "block")
        .select("block", "node", "pivot", shared.alias("shared"), (F.size("own") + F.size("pivot_own") - shared).alias("union"))
        .withColumn("near", 100 * F.col("shared") >= SIMILAR * F.col("union"))
        .withColumn("distance", 1 - F.col("shared") / F.col("union"))
        .drop("shared", "union"),
        "pivot-distances",
    )
    reach = measured.groupBy("block", "pivot").agg(F.min(F.when(~F.col("near"), F.col("distance"))).alias("reach"))
    near = measured.filter("near")
    done = near.join(reach, ["block", "pivot"]).filter(
        (F.col("node") == F.col("pivot"))
        | F.col("reach").isNull()
        | (F.col("distance") + (1 - SIMILAR / 100) + 1e-9 < F.col("reach"))
    )
    links = near.select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return links, sets.join(done.select("node").distinct(), "node", "left_anti")


def _join_blocks(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the linked sets of every block (``block, node, own``)."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, own = None, [], []
        for batch in batches:
            lists = batch.column("own")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, (b, node) in enumerate(zip(batch.column("block").to_pylist(), batch.column("node").to_pylist())):
                if b != block:
                    yield from links(nodes, own)
                    block, nodes, own = b, [], []
                nodes.append(node)
                own.append(values[offsets[i] : offsets[i + 1]].copy())
        yield from links(nodes, own)

    def links(nodes: list[int], own: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(nodes) > 1:
            root = join_block(own)
            nodes = np.array(nodes)
            moved = root != np.arange(len(nodes))
            yield from _pairs(nodes[moved], nodes[root[moved]])

    return sets.repartition("block").sortWithinPartitions("block").select("block", "node", "own").mapInArrow(join, "a long, b long")


def similar_documents(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, counts = [], [], []
            for _, own in _shingle_sets(batch.column("text")):
                n.append(len(own))
                node.append(_fingerprint(own))
                counts.append(_class_counts(own).tobytes())
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_shingles", "node", "counts"])

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([own.view(np.int64) for _, own in _shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("node"), own], names=["block", "node", "own"])

    # Ids may be null or stand on several texts, so texts are found again by a hash of both.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    members = write_table(
        docs.mapInArrow(measure, "doc_id long, row long, n_shingles long, node long, counts binary"), "shingle-sets"
    )
    measured = members.select("node", "n_shingles", "counts").dropDuplicates(["node"])
    in_blocks = connected_components(_blocks(_regions(docs, shingle_levels(docs)), measured))
    # One document stands for all with the same shingles.
    chosen = (
        members.filter("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"))
        .join(in_blocks, "node").select("row", "node", F.col("root").alias("block"))
    )
    sets = write_table(
        join_texts(docs, write_table(chosen, "block-members"), "row").select("block", "node", "text")
        .mapInArrow(collect_sets, "block long, node long, own array<long>").dropDuplicates(["node"]),
        "block-sets",
    )
    links = []
    while True:
        sizes = sets.groupBy("block").agg(F.sum(F.size("own")).alias("all"))
        large = write_table(sizes.filter(F.col("all") > block_shingles), "large-blocks")
        links.append(_join_blocks(sets.join(large, "block", "left_anti")))
        if large.isEmpty():
            break
        found, rest = _absorb(write_table(sets.join(large, "block", "left_semi"), "large-sets"))
        links.append(found)
        sets = write_table(rest, "block-sets")
    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)
    roots = connected_components(every)
    first = members.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first")).join(roots, "node", "left")
    first = first.withColumn("root", F.coalesce("root", "node"))
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "root").select("node", "component_id")
    return members.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
