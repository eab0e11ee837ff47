"""k-means from many starts at once.

Clustering ends in a local optimum, so it is started many times and the best result
counts. All starts share each pass over the rows, which costs little more than a pass
for one of them. A task returns one row of sums for each start and centre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _passed(points: DataFrame, step: Callable[[np.ndarray], np.ndarray], add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """``step`` of every batch of rows, put together by ``add``; None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = step(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                total = found if total is None else add(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64())), pa.array([list(total.shape)])], names=["found", "shape"])

    total = None
    for row in points.mapInArrow(run, "found array<double>, shape array<long>").collect():
        found = np.array(row.found).reshape(row.shape)
        total = found if total is None else add(total, found)
    return total


def first_centres(points: DataFrame, k: int, starts: int) -> np.ndarray:
    """k-means++ for every start: rows drawn by their squared distance to the centres drawn before.

    Has the shape starts, centres, columns; fewer than ``k`` centres if fewer rows differ.
    """
    centres = np.zeros((starts, 0, len(points.columns)))
    for number in range(k):

        def draw(x: np.ndarray, centres=centres, number=number) -> np.ndarray:
            random = np.random.default_rng([number, crc32(x.tobytes())])
            rows = []
            for own in centres:
                away = np.min([((x - c) ** 2).sum(axis=1) for c in own], axis=0) if number else np.ones(len(x))
                # The first of independent waiting times, each with its row's weight as rate.
                wait = np.divide(random.exponential(size=len(x)), away, out=np.full(len(x), np.inf), where=away > 0)
                first = wait.argmin()
                rows.append([wait[first], *x[first]])
            return np.array(rows)

        drawn = _passed(points, draw, lambda a, b: np.where(a[:, :1] <= b[:, :1], a, b))
        if drawn is None or np.isinf(drawn[:, 0]).any():
            break
        centres = np.concatenate([centres, drawn[:, None, 1:]], axis=1)
    return centres


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For every start and centre: sum of its nearest rows, their number, and their squared distances."""
    starts, k, columns = centres.shape
    # Squared distances without the rows' own squares, which are the same for all centres.
    away = ((centres**2).sum(axis=2).reshape(-1, 1) - 2 * centres.reshape(-1, columns) @ x.T).reshape(starts, k, len(x))
    least, nearest = away[:, 0].copy(), np.zeros((starts, len(x)), np.int32)
    for j in range(1, k):
        nearest[away[:, j] < least] = j
        np.minimum(least, away[:, j], out=least)
    least += (x**2).sum(axis=1)
    out = np.empty((starts, k, columns + 2))
    for j in range(k):
        own = (nearest == j).astype(float)
        out[:, j, :columns], out[:, j, columns], out[:, j, columns + 1] = own @ x, own.sum(axis=1), (own * least).sum(axis=1)
    return out


def cluster_centres(points: DataFrame, k: int, starts: int, max_passes: int = 100, tolerance: float = 1e-5) -> np.ndarray:
    """Centres of the best of ``starts`` clusterings of ``points``, a written table's columns of doubles without gaps."""
    centres = first_centres(points, k, starts)
    if not centres.size:
        return np.zeros((0, len(points.columns)))
    cost, moving = np.full(starts, np.inf), np.arange(starts)
    for _ in range(max_passes):
        last = centres[moving]
        found = _passed(points, lambda x, last=last: _sums(x, last), np.add)
        n = found[:, :, -2:-1]
        # A centre without rows stays where it is.
        centres[moving] = np.where(n > 0, found[:, :, :-2] / np.maximum(n, 1), last)
        cost[moving] = found[:, :, -1].sum(axis=1)
        moving = moving[(np.sqrt(((centres[moving] - last) ** 2).sum(axis=2)) > tolerance).any(axis=1)]
        if not len(moving):
            break
    return centres[cost.argmin()]
