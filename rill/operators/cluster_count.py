"""Choosing the number of clusters of a point set, as a start for online k-means.

Every step reads all points and a clustering takes dozens of steps, so the points are packed into blocks of
coordinates once. Tasks work on whole blocks, and only sums per cluster leave them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rill.operators.kmeans import squared_distances

Center = list[float]


@dataclass(frozen=True)
class Clustering:
    """Points dealt to the nearest of ``centers``: the mean of each cluster, its size and its summed squared distances
    to that mean."""

    centers: list[Center]
    means: list[Center]
    sizes: list[int]
    spreads: list[float]

    @property
    def cost(self) -> float:
        return sum(self.spreads) / sum(self.sizes)


def pack(points: DataFrame) -> DataFrame:
    """The ``features`` of ``points`` as rows of many points each: their coordinates, one point after the other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"block": pa.array([batch.column(0).flatten().to_numpy(zero_copy_only=False).tobytes()], pa.binary())})

    return points.select("features").mapInArrow(join, "block binary")


def over_blocks(blocks: DataFrame, dim: int, work: Callable[[np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``work`` returns for each block of points."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                with np.errstate(over="ignore", invalid="ignore"):
                    rows = work(np.frombuffer(block.as_py()).reshape(-1, dim))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    return blocks.mapInArrow(run, schema)


def distances(points: np.ndarray, centers: list[Center]) -> np.ndarray:
    """Squared distances of points to centres; those too large for a number are infinite."""
    return np.nan_to_num(squared_distances(points, np.array(centers)), copy=False, nan=np.inf, posinf=np.inf)


def farthest(blocks: DataFrame, centers: list[Center]) -> Center:
    """The point farthest from its nearest centre, the one with the largest coordinates on ties."""
    def find(points: np.ndarray) -> list[tuple]:
        distance = distances(points, centers).min(axis=1)
        return [(float(distance.max()), max(points[distance == distance.max()].tolist()))]

    found = over_blocks(blocks, len(centers[0]), find, "distance double, features array<double>")
    return list(found.agg(F.max_by("features", F.struct("distance", "features"))).first()[0])


def cluster_sums(blocks: DataFrame, centers: list[Center]) -> dict[int, Row]:
    """The number of points nearest to each centre, their summed squared distances and their summed coordinates."""
    dim = len(centers[0])

    def add(points: np.ndarray) -> list[tuple]:
        distance = distances(points, centers)
        nearest = distance.argmin(axis=1)
        n = np.bincount(nearest, minlength=len(centers))
        s = np.bincount(nearest, distance.min(axis=1), len(centers))
        x = [np.bincount(nearest, points[:, i], len(centers)) for i in range(dim)]
        return [(k, int(n[k]), float(s[k]), *(float(sums[k]) for sums in x)) for k in np.flatnonzero(n).tolist()]

    schema = ", ".join(["cluster bigint", "n bigint", "s double", *(f"x{i} double" for i in range(dim))])
    sums = [F.sum(name).alias(name) for name in ("n", "s", *(f"x{i}" for i in range(dim)))]
    return {r.cluster: r for r in over_blocks(blocks, dim, add, schema).groupBy("cluster").agg(*sums).collect()}


def deal(blocks: DataFrame, centers: list[Center]) -> Clustering:
    """Deal the points to their nearest centres. A centre without points moves to the point farthest from all."""
    while True:
        found = cluster_sums(blocks, centers)
        empty = next((k for k in range(len(centers)) if k not in found), None)
        if empty is None:
            break
        centers = [farthest(blocks, centers) if k == empty else c for k, c in enumerate(centers)]
    rows = [found[k] for k in range(len(centers))]
    means = [[r[f"x{i}"] / r.n for i in range(len(centers[0]))] for r in rows]
    spreads = [max(0.0, r.s - r.n * sum((a - b) ** 2 for a, b in zip(c, m))) for r, c, m in zip(rows, centers, means)]
    return Clustering(centers, means, [r.n for r in rows], spreads)


def refine(blocks: DataFrame, centers: list[Center], passes: int = 30, tolerance: float = 1e-4) -> Clustering:
    """Deal the points again to the means of the last deal, as long as the cost falls noticeably."""
    best = deal(blocks, centers)
    for _ in range(passes):
        new = deal(blocks, best.means)
        if new.cost >= best.cost:
            break
        done = new.cost > best.cost * (1 - tolerance)
        best = new
        if done:
            break
    return best


def silhouette(blocks: DataFrame, found: Clustering) -> float:
    """The mean silhouette with squared distances, from sizes and spreads instead of pairs of points.

    The squared distances from x to the n points of a cluster sum to ``n * |x - mean|^2 + spread``.
    """
    sizes, spreads = np.array(found.sizes, dtype=float), np.array(found.spreads)

    def add(points: np.ndarray) -> list[tuple]:
        every = np.arange(len(points))
        nearest = distances(points, found.centers).argmin(axis=1)
        sums = spreads + sizes * distances(points, found.means)
        n = sizes[nearest]
        a = sums[every, nearest] / np.maximum(n - 1, 1)
        others = sums / sizes
        others[every, nearest] = np.inf
        b = others.min(axis=1)
        # A point alone in its cluster has no a and counts as zero, as one on top of all others does.
        counts = (n > 1) & (np.maximum(a, b) > 0)
        return [(len(points), float(((b - a)[counts] / np.maximum(a, b)[counts]).sum()))]

    total = over_blocks(blocks, len(found.means[0]), add, "n bigint, s double").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    return total.s / total.n


def distinct_points(blocks: DataFrame, dim: int, most: int) -> int:
    """The number of distinct points, or ``most`` if there are more."""
    def some(points: np.ndarray) -> list[tuple]:
        return [(p,) for p in np.unique(points + 0.0, axis=0)[:most].tolist()]

    return over_blocks(blocks, dim, some, "features array<double>").distinct().limit(most).count()


def compare_cluster_counts(points: DataFrame, counts: list[int], seed: int = 1) -> list[tuple[Clustering, float]]:
    """A low-cost clustering of ``points`` (features) and its silhouette, for each count from 2 on, ascending.

    Counts above the number of distinct points are left out. Each clustering is the better one of a k-means fit and
    of the last clustering with the point farthest from its means as one more; so the cost never rises. Pass
    persisted points: they are read more than once.
    """
    first = points.first()
    if first is None or not counts:
        return []
    blocks = pack(points).persist()
    # Not persisted: each fit keeps the points in the form that it works on.
    vectors = points.select(array_to_vector("features").alias("vector"))

    def fit(k: int) -> list[Center]:
        return [c.tolist() for c in KMeans(featuresCol="vector", k=k, seed=seed, maxIter=20).fit(vectors).clusterCenters()]

    # The fits do not need each other, so the next one runs beside the refinement of the last.
    pool = ThreadPoolExecutor(1)
    try:
        most = distinct_points(blocks, len(first.features), max(counts))
        last, found = refine(blocks, [list(first.features)]), []
        for k, fitted in enumerate(pool.map(fit, range(2, most + 1)), 2):
            starts = [[*last.means, farthest(blocks, last.means)], fitted]
            last = min((refine(blocks, s) for s in starts if len(s) == k), key=lambda c: c.cost)
            if k in counts:
                found.append((last, silhouette(blocks, last)))
        return found
    finally:
        pool.shutdown(cancel_futures=True)
        blocks.unpersist()
