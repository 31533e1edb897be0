"""Online k-means with forgetting: assignment, one-batch update and the dying-cluster split.

The model is tiny (k centres of a few coordinates and k weights), so it lives on the driver as
a ``KMeansModel`` value and goes to the tasks as literals inside the distance expression. A
batch is reduced to k rows (count and coordinate sums per cluster) by a partial-then-final
aggregation; only those k rows reach the driver, whatever the batch size.

Update rule for one batch with decay ``a``:

1. assign each point to its nearest centre; cluster j gets count m_j and mean x_j;
2. discount every weight: w_j *= a (unit 'batches') or w_j *= a ** N for N points ('points');
3. where m_j > 0: w_j += m_j, then c_j += (m_j / max(w_j, 1e-16)) * (x_j - c_j);
4. if the smallest weight is below 1e-8 times the largest, split the heaviest cluster into the
   lightest (lowest id on ties): both take the mean of their two weights; for each coordinate x
   of the heaviest, with p = 1e-14 * max(|x|, 1), the heaviest gets x + p and the lightest x - p.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Constants of the streaming k-means update: the weight floor in step 3, and the relative
# weight and the coordinate perturbation that trigger and perform the split in step 4.
WEIGHT_FLOOR = 1e-16
DYING_RATIO = 1e-8
SPLIT_PERTURBATION = 1e-14

STATE_SCHEMA = "cluster int, center array<double>, weight double"

#: The most points that one task of ``fold_batches`` takes, about.
POINTS_PER_TASK = 250_000

Stats = dict[int, tuple[int, list[float]]]


@dataclass(frozen=True)
class KMeansModel:
    clusters: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...]

    @property
    def dim(self) -> int:
        return len(self.centers[0])

    def rows(self) -> list[tuple[int, list[float], float]]:
        return [(c, list(x), w) for c, x, w in zip(self.clusters, self.centers, self.weights)]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), STATE_SCHEMA)


def model_from_df(state: DataFrame) -> KMeansModel:
    """Collect a k-row state table (cluster, center, weight), ordered by cluster."""
    rows = sorted(state.select("cluster", "center", "weight").collect(), key=lambda r: r.cluster)
    return KMeansModel(tuple(int(r.cluster) for r in rows),
                       tuple(tuple(float(x) for x in r.center) for r in rows),
                       tuple(float(r.weight) for r in rows))


def random_centers(spark: SparkSession, k: int, dim: int, weight: float, seed: int) -> DataFrame:
    """k centres with N(0, 1) coordinates (Box-Muller over seeded uniforms) and equal weights."""
    from rill.functions.random import uniform
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    coords = []
    for i in range(dim):
        u1 = uniform(seed, "center", F.col("cluster"), i, "a")
        u2 = uniform(seed, "center", F.col("cluster"), i, "b")
        coords.append(F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(2.0 * math.pi * u2))
    return ids.select("cluster", F.array(*coords).alias("center"), F.lit(float(weight)).alias("weight"))


def _sql_double(x: float) -> str:
    """A double literal in Spark SQL that reads back as exactly ``x``."""
    return f"{float(x)!r}D"


def nearest_sql(features: str, model: KMeansModel) -> str:
    """SQL for struct<distance, cluster> of the nearest centre, lowest cluster id on ties.

    Squared Euclidean distance, summed over coordinates in order in double precision by array
    functions over one literal array of centres, so the expression's size follows the model's.
    """
    centers = ", ".join("array(" + ", ".join(_sql_double(x) for x in c) + ")" for c in model.centers)
    ids = ", ".join(str(int(k)) for k in model.clusters)
    return (f"array_min(transform(array({centers}), (c, j) -> named_struct("
            f"'distance', aggregate(zip_with({features}, c, (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x), "
            f"'cluster', array({ids})[j])))")


def nearest(features: str, model: KMeansModel) -> Column:
    """The nearest centre of ``model`` for the vector column named ``features``, as a Column.

    Built as SQL text, so a new model costs one JVM call rather than one per literal.
    """
    return F.expr(nearest_sql(features, model))


def assign(points: DataFrame, model: KMeansModel, col: str = "features") -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared) of the nearest centre to every point."""
    best = nearest(col, model)
    return points.withColumn("_best", best).withColumn("cluster", F.col("_best.cluster")).withColumn(
        "distance", F.col("_best.distance")).drop("_best")


def batch_stats(points: DataFrame, model: KMeansModel, col: str = "features") -> dict[int, tuple[int, list[float]]]:
    """cluster -> (count, coordinate sums) of a batch under ``model``; k rows are collected."""
    assigned = assign(points, model, col)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(col)[i]).alias(f"s{i}") for i in range(model.dim)]
    rows = assigned.groupBy("cluster").agg(*aggs).collect()
    return {int(r.cluster): (int(r.n), [float(r[f"s{i}"]) for i in range(model.dim)]) for r in rows}


def update(model: KMeansModel, stats: dict[int, tuple[int, list[float]]], decay: float,
           time_unit: str = "batches") -> KMeansModel:
    """Apply one batch's statistics to the model (steps 2-4 of the module rule)."""
    n_points = sum(n for n, _ in stats.values())
    discount = decay if time_unit == "batches" else decay ** n_points
    centers = [list(c) for c in model.centers]
    weights = [w * discount for w in model.weights]
    for j, cid in enumerate(model.clusters):
        if cid not in stats or stats[cid][0] == 0:
            continue
        m, sums = stats[cid]
        weights[j] += m
        lam = m / max(weights[j], WEIGHT_FLOOR)
        centers[j] = [c + lam * (s / m - c) for c, s in zip(centers[j], sums)]
    heaviest = max(range(len(weights)), key=lambda j: (weights[j], -j))
    lightest = min(range(len(weights)), key=lambda j: (weights[j], j))
    if weights[lightest] < DYING_RATIO * weights[heaviest]:
        w = (weights[heaviest] + weights[lightest]) / 2.0
        weights[heaviest] = weights[lightest] = w
        base = centers[heaviest]
        shift = [SPLIT_PERTURBATION * max(abs(x), 1.0) for x in base]
        centers[heaviest] = [x + p for x, p in zip(base, shift)]
        centers[lightest] = [x - p for x, p in zip(base, shift)]
    return KMeansModel(model.clusters, tuple(tuple(c) for c in centers), tuple(weights))


def update_from_batch(model: KMeansModel, points: DataFrame, decay: float = 0.0,
                      time_unit: str = "batches", col: str = "features") -> KMeansModel:
    """One online k-means step on a bounded batch of points."""
    return update(model, batch_stats(points, model, col), decay, time_unit)


def plan_parts(sizes: list[int], most: int) -> list[tuple[range, range]]:
    """The steps of a fold as (batches, partitions), in order.

    A step is a run of whole batches of up to ``most`` points in one partition, or one larger batch in several.
    """
    steps: list[tuple[range, range]] = []
    first = part = held = 0
    for batch, size in enumerate(sizes):
        if batch > first and held + size > most:
            steps.append((range(first, batch), range(part, part + 1)))
            first, part, held = batch, part + 1, 0
        held += size
        if held > most:
            steps.append((range(first, batch + 1), range(part, part + -(-size // most))))
            first, part, held = batch + 1, steps[-1][1].stop, 0
    if first < len(sizes):
        steps.append((range(first, len(sizes)), range(part, part + 1)))
    return steps


def point_blocks(points: DataFrame, steps: list[tuple[range, range]], dim: int) -> RDD:
    """``points`` (batch, features) as (partition, (batch, coordinates)), each in the partition of its step."""
    homes = {batch: parts for batches, parts in steps for batch in batches}

    def pack(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, rows in enumerate(tables):
            batch = rows.column("batch").to_numpy(zero_copy_only=False)
            coordinates = rows.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            found = np.unique(batch).tolist()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([homes[b][turn % len(homes[b])] for b in found], pa.int32()), "batch": pa.array(found, pa.int32()),
                "points": pa.array([coordinates[batch == b].tobytes() for b in found], pa.binary())})

    packed = points.select("batch", "features").mapInArrow(pack, "part int, batch int, points binary")
    return packed.rdd.map(lambda r: (r.part, (r.batch, bytes(r.points)))).partitionBy(steps[-1][1].stop)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Every point's squared distance to every centre, summed in order of the coordinates as ``nearest_sql`` does."""
    distance = np.zeros((len(points), len(centers)))
    for i in range(centers.shape[1]):
        distance += (points[:, i, None] - centers[:, i]) ** 2
    return distance


def block_stats(blocks: list[bytes], model: KMeansModel) -> Stats:
    """``batch_stats`` of packed points: the same distances, and the lowest cluster on ties."""
    centers = np.array(model.centers)
    counts, sums = np.zeros(len(centers), dtype=np.int64), np.zeros(centers.shape)
    for block in blocks:
        x = np.frombuffer(block).reshape(-1, model.dim)
        cluster = squared_distances(x, centers).argmin(axis=1)
        counts += np.bincount(cluster, minlength=len(centers))
        for i in range(model.dim):
            sums[:, i] += np.bincount(cluster, x[:, i], len(centers))
    return {c: (int(n), s.tolist()) for c, n, s in zip(model.clusters, counts, sums) if n}


def merge_stats(parts: list[Stats]) -> Stats:
    merged: Stats = {}
    for stats in parts:
        for c, (n, sums) in stats.items():
            m, before = merged.get(c, (0, [0.0] * len(sums)))
            merged[c] = (m + n, [a + b for a, b in zip(before, sums)])
    return merged


def fold_batches(model: KMeansModel, points: DataFrame, sizes: list[int], decay: float = 0.0,
                 time_unit: str = "batches", most: int = POINTS_PER_TASK) -> list[KMeansModel]:
    """The model after each of a sequence of batches, as one ``update_from_batch`` after the other gives it.

    ``points`` has the number of its ``batch`` beside the ``features``, and ``sizes`` the number of points of every
    batch, or somewhat more. The points are shuffled once. Each update needs the model before it, so the steps follow
    each other; a step takes as many small batches as one task can hold, or one large batch in parallel tasks. Only
    models and sums per cluster reach the driver.
    """
    steps = plan_parts(sizes, most)
    if not steps:
        return []
    context = points.sparkSession.sparkContext
    blocks = point_blocks(points, steps, model.dim)
    models: list[KMeansModel] = []
    for batches, parts in steps:
        before = models[-1] if models else model

        def learn(rows, before=before, batches=batches) -> Iterator[KMeansModel]:
            held: dict[int, list[bytes]] = {}
            for _, (batch, block) in rows:
                held.setdefault(batch, []).append(block)
            for batch in batches:
                before = update(before, block_stats(held.get(batch, []), before), decay, time_unit)
                yield before

        def reduce(rows, before=before) -> Iterator[Stats]:
            yield merge_stats([block_stats([block], before) for _, (_, block) in rows])

        if len(parts) == 1:
            models += context.runJob(blocks, learn, list(parts))
        else:
            models.append(update(before, merge_stats(context.runJob(blocks, reduce, list(parts))), decay, time_unit))
    return models


def label_by_file(points: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``best``, a struct of distance, cluster and center, to points whose ``features`` are not null.

    ``models`` has the rows of one model for each ``file``; the lowest cluster wins ties.
    """
    by_file = models.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("cluster", "center"))).alias("_model"))
    return points.join(by_file, "file").withColumn("best", F.when(F.col("features").isNotNull(), F.expr(
        "array_min(transform(_model, m -> named_struct('distance', aggregate(zip_with(features, m.center, "
        "(a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x), 'cluster', m.cluster, 'center', m.center)))"))).drop("_model")
