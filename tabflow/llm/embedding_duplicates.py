"""Near duplicates among embeddings, found through the reference points they are nearest to.

1. A vector is described by its nearest reference points. Vectors that point almost
   the same way share most of them.
2. The vectors are retrieved through inverted lists. A link needs two shared reference
   points, so there is a list for every two points, and a vector stands in the lists
   of all pairs of its own points.
3. The vectors of a list are compared with each other, by cosine in double precision.
   Two vectors may meet in several lists; they count in the list of the first two
   points they share.

Lists that are too long for one task are cut into parts, and every two parts of a list
meet in a task of their own. Tasks return a number of links per vector and one row per
member of a linked group, never the pairs. Vectors with equal components are compared
as one.

No pair below the threshold is linked. A pair above it is missed if the two share fewer
than two reference points, which is rare. Reference points are drawn from a sample of
bounded size and lie apart from each other, so a large group of near copies does not use
them up.

Null and zero vectors, vectors with null or non-finite components and rows without an id
are linked with nothing. Rows that repeat an id are separate vectors of one name. Shorter
vectors count as if they ended in zeros.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.joins import join_texts
from tabflow.llm.vectors import comparable, matrix, width
from tabflow.operators.components import connected_components
from tabflow.runtime import write_table
from tabflow.sources.tables import read_table

SIMILAR = 0.95
#: Nearest reference points that describe a vector.
NEAREST = 5
REFERENCES = 1024
SAMPLE = 8 * REFERENCES
#: Reference points are less alike than this.
APART = 0.9
#: Where the sample has fewer directions that lie apart, random ones are added.
FEWEST = 32
#: Vectors of a list that meet in one task.
LIST_PART = 4096
#: Lists up to this length are compared all at once.
SHORT = 16
_BITS = 10


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Dividing by the largest component first keeps squares of huge and tiny values finite.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def reference_points(sample: np.ndarray, most: int = REFERENCES) -> np.ndarray:
    """Directions of up to ``most`` vectors of ``sample`` that lie apart, and random ones if these are too few."""
    sample = _directions(sample)
    chosen = np.zeros((most, sample.shape[1]))
    n = 0
    for vector in sample:
        if n < most and (chosen[:n] @ vector < APART).all():
            chosen[n] = vector
            n += 1
    more = np.random.default_rng(1).normal(size=(max(FEWEST - n, 0), sample.shape[1]))
    return np.concatenate([chosen[:n], _directions(more)])


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """List number of the first two points that each row of ``a`` shares with that of ``b``."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    first = shared.argmax(axis=1)
    rows = np.arange(len(a))
    shared[rows, first] = False
    return (a[rows, first] << _BITS) | a[rows, shared.argmax(axis=1)]


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches by the links ``a, b`` and those of ``root``."""
    a, b = np.concatenate([a, np.arange(n)]), np.concatenate([b, root])
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(rows: dict[str, np.ndarray], starts: np.ndarray, similar: float) -> Iterator[pa.RecordBatch]:
    """Links within every run of rows of one list; ``starts`` has the first row of each and the end."""
    n = len(rows["node"])
    links, root = np.zeros(n, np.int64), np.arange(n)
    size = np.diff(starts)

    def count(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Add the links ``a, b`` that belong to this list."""
        apart = (rows["part"][a] != rows["part"][b]) | (rows["low"][a] == rows["high"][a])
        a, b = a[apart], b[apart]
        own = _first_shared(rows["points"][a], rows["points"][b]) == rows["list"][a]
        a, b = a[own], b[own]
        np.add.at(links, a, rows["copies"][b])
        np.add.at(links, b, rows["copies"][a])
        return _roots(n, a, b, root) if len(a) else root

    last = np.repeat(starts[1:], size)
    short = np.repeat(size <= SHORT, size)
    found = [np.zeros((2, 0), np.int64)]
    for step in range(1, min(SHORT, int(size.max(initial=0)))):
        a = np.flatnonzero(short & (np.arange(n) + step < last))
        near = np.einsum("ij,ij->i", rows["direction"][a], rows["direction"][a + step]) >= similar
        found.append(np.stack([a[near], a[near] + step]))
    root = count(*np.concatenate(found, axis=1), root)
    for start, end in zip(starts[:-1][size > SHORT].tolist(), starts[1:][size > SHORT].tolist()):
        for i in range(start, end, 256):
            a, b = np.nonzero(rows["direction"][i : min(i + 256, end)] @ rows["direction"][i:end].T >= similar)
            root = count((a + i)[a < b], (b + i)[a < b], root)
    linked = links > 0
    columns = [rows["node"][linked], links[linked], rows["node"][root[linked]]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "links", "root"])


def _list_rows(nodes: DataFrame, references: np.ndarray, columns: int, with_vectors: bool) -> DataFrame:
    """A row for every list that a vector stands in."""
    pairs = np.array(list(itertools.combinations(range(NEAREST), 2)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _directions(matrix(batch.column("embedding"), columns)) @ references.T
            points = np.sort(np.argpartition(-near, NEAREST - 1, axis=1)[:, :NEAREST], axis=1)
            lists = (points[:, pairs[:, 0]] << _BITS) | points[:, pairs[:, 1]]
            row = np.repeat(np.arange(len(points)), len(pairs))
            out = {"list": pa.array(lists.ravel(), pa.int64()), "node": batch.column("node").take(pa.array(row))}
            if with_vectors:
                out["points"] = pa.array(list(points[row]), pa.list_(pa.int64()))
                out |= {c: batch.column(c).take(pa.array(row)) for c in ("copies", "embedding")}
            yield pa.RecordBatch.from_pydict(out)

    schema = "list long, node long"
    if with_vectors:
        kind = nodes.schema["embedding"].dataType.simpleString()
        schema += f", points array<long>, copies long, embedding {kind}"
    return nodes.mapInArrow(place, schema)


def _links(nodes: DataFrame, references: np.ndarray, columns: int, similar: float, list_part: int) -> DataFrame:
    """``node, links, root`` from every list part; the root is a vector linked with the node in that list."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            left = table if left is None else pa.concat_tables([left, table])
            place = np.stack([left[c].to_numpy() for c in ("list", "low", "high")])
            # The last list may go on in the next batch.
            edges = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            if len(edges):
                yield from compared(left.slice(0, edges[-1]), np.concatenate([[0], edges]))
                left = left.slice(edges[-1])
        if left is not None and len(left):
            yield from compared(left, np.array([0, len(left)]))

    def compared(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = {c: table[c].to_numpy() for c in ("list", "node", "copies", "part", "low", "high")}
        rows["points"] = matrix(table["points"].combine_chunks(), NEAREST)
        rows["direction"] = _directions(matrix(table["embedding"].combine_chunks(), columns))
        return _compare(rows, starts, similar)

    sizes = _list_rows(nodes, references, columns, False).groupBy("list").agg(F.count("*").alias("n"))
    long = write_table(sizes.filter(F.col("n") > list_part).select("list", F.ceil(F.col("n") / list_part).alias("parts")), "long-lists")
    rows = join_texts(_list_rows(nodes, references, columns, True), long, "list", "left")
    parts = F.coalesce("parts", F.lit(1))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")
    place = ["list", "low", "high"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "node long, links long, root long")


def near_vectors(vectors: DataFrame, similar: float = SIMILAR, list_part: int = LIST_PART) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks the row that stands for its group.
    """
    usable = F.col("vec_id").isNotNull() & comparable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    hashes = [F.when(usable, F.xxhash64("embedding")).alias("h1"), F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("h2")]
    rows = vectors.select("vec_id", "embedding", *hashes)
    same = rows.filter("h1 IS NOT NULL").groupBy("h1", "h2").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    # Numbers are given before the table is written, so they stay when a task is repeated.
    nodes = write_table(same.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    columns = width(nodes, "embedding")
    sample = nodes.orderBy("h1", "h2").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    linked = nodes.select("node", "h1", "h2", "copies", "first_id", F.lit(0).alias("links"), F.col("node").alias("root"))
    if len(sample) > 1:
        references = reference_points(matrix(sample, columns))
        found = write_table(_links(nodes, references, columns, similar, list_part), "vector-links")
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        linked = (
            nodes.select("node", "h1", "h2", "copies", "first_id").join(counts, "node", "left").join(roots, "node", "left")
            .withColumn("links", F.coalesce("links", F.lit(0))).withColumn("root", F.coalesce("root", "node"))
        )
    linked = write_table(linked, "linked-vectors")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("h1", "h2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.drop("embedding").join(named, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
