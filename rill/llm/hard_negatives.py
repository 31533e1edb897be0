"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Every vector is rotated at random and reduced to one bit per coordinate, its code. Beside it stand
the vector's length and its alignment: how much of the vector lies along its code. What remains is at
a right angle to the code, so by Cauchy-Schwarz it adds no more to a score than its length times that
of the anchor's own remainder. The anchor's part along a code comes from popcounts over its
coordinates in bit planes. Each score thus lies in an interval that is certain. Only rows whose
interval can reach the result are scored, exactly, on the integer vectors.

Anchors are handled in blocks of bounded size, each sent to all rows. Tasks return at most a few
rows per anchor, so neither scores nor pairs are ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.tables import read_table, settled

#: Anchors that are compared with all rows at once.
ANCHORS = 1024
#: Rows whose codes are compared at once; with ``ANCHORS`` this bounds a task's memory.
ROWS = 2048
#: Bits per coordinate of a rotated anchor.
PLANES = 8
#: Scores must fit into 53 bits, so that floating-point products of integers are exact.
MOST = 1 << 53

FOUND = "anchor bigint, positive bigint, id bigint, positive_score bigint, score bigint"


def rotation(dim: int, seed: int = 5) -> np.ndarray:
    """A random rotation to a whole number of 64-bit words."""
    wide = -(-dim // 64) * 64
    turned, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, wide)))
    return turned[:dim]


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, alignments and lengths of the parts beside the codes."""
    turned = vectors @ turn
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    beside = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - aligned ** 2, 0))
    return packed(turned >= 0), aligned, beside


class AnchorBlock:
    """Rotated anchors in bit planes, ready to bound their scores with coded rows."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.wide = turned.shape[1]
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum(turned.max(axis=1, keepdims=True) - self.low, 1e-9) / ((1 << PLANES) - 1)
        steps = np.rint((turned - self.low) / self.step).astype(np.int64)
        self.planes = [packed((steps >> k & 1).astype(bool)) for k in range(PLANES)]
        self.total = steps.sum(axis=1, keepdims=True)
        self.error = np.abs(self.low + self.step * steps - turned).sum(axis=1, keepdims=True) / np.sqrt(self.wide)
        self.square = (turned ** 2).sum(axis=1, keepdims=True)

    def bounds(self, codes: np.ndarray, aligned: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest possible score of each anchor with each row."""
        set_bits = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        signed = np.zeros((len(self.low), len(codes)))
        for k, plane in enumerate(self.planes):
            both = sum(np.bitwise_count(plane[:, None, w] & codes[None, :, w]).astype(np.int32) for w in range(codes.shape[1]))
            signed += both * float(2 << k)
        along = (self.low * (2 * set_bits - self.wide) + self.step * (signed - self.total)) / np.sqrt(self.wide)
        own = np.sqrt(np.maximum(self.square - np.maximum(np.abs(along) - self.error, 0) ** 2, 0))
        middle, reach = along * aligned, self.error * aligned + own * beside
        slack = 1e-6 + 1e-9 * np.sqrt(self.square) * (aligned + beside)
        return middle - reach - slack, middle + reach + slack


def first_rows(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores, smaller ids first among equal ones."""
    return np.lexsort((ids, -scores))[:keep]


def _blocks(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[tuple]:
    """(ids, labels, vectors, codes, aligned, beside) of coded rows, some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            ids, labels, vectors, codes, aligned, beside = (rows.column(i) for i in range(6))
            yield (np.asarray(ids), np.asarray(labels), np.asarray(vectors.flatten()).reshape(len(ids), -1),
                   np.asarray(codes.flatten()).view(np.uint64).reshape(len(ids), -1), np.asarray(aligned), np.asarray(beside))


def coded_rows(rows: DataFrame, dim: int) -> DataFrame:
    """(id, label, vector, code, aligned, beside) of integer vectors (id, label, vector)."""
    turn = rotation(dim)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch.column(2).flatten()).reshape(batch.num_rows, dim)
            codes, aligned, beside = encode(vectors, turn)
            places = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * codes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(places, pa.array(codes.view(np.int64).ravel())), pa.array(aligned), pa.array(beside)],
                ["id", "label", "vector", "code", "aligned", "beside"])

    return rows.mapInArrow(code, "id bigint, label int, vector array<double>, code array<bigint>, aligned double, beside double")


def _search(coded: DataFrame, anchors: pd.DataFrame, goals: list[list[tuple]], keep: int, dim: int) -> DataFrame:
    """For each goal of each anchor the first ``keep`` rows of every task, as ``FOUND``.

    A goal (positive, low, high, score) asks for rows whose score lies between low and high: rows of
    the anchor's own label if ``positive`` is None, else rows of other labels.
    """
    turn = rotation(dim)
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = np.stack(anchors["vector"]).astype(float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = AnchorBlock(vectors, turn)
        best = {(a, g): (np.empty(0, np.int64), np.empty(0, np.int64)) for a, wanted in enumerate(goals) for g in range(len(wanted))}
        for ids, labels, rows, codes, aligned, beside in _blocks(batches, turn):
            least, most = block.bounds(codes, aligned, beside)
            for a, wanted in enumerate(goals):
                same = labels == own_labels[a]
                for g, (positive, low, high, _) in enumerate(wanted):
                    scores, found = best[a, g]
                    floor = max(low, scores[-1]) if len(scores) == keep else low
                    able = (same & (ids != own_ids[a])) if positive is None else ~same
                    able = np.flatnonzero(able & (most[a] >= floor) & (least[a] <= high))
                    certain = least[a][able][most[a][able] <= high] if np.isfinite(high) else least[a][able]
                    if len(certain) > keep:
                        able = able[most[a][able] >= np.partition(certain, -keep)[-keep]]
                    if not len(able):
                        continue
                    exact = (rows[able] @ vectors[a]).astype(np.int64)
                    fits = (exact >= low) & (exact <= high)
                    scores, found = np.append(scores, exact[fits]), np.append(found, ids[able][fits])
                    first = first_rows(scores, found, keep)
                    best[a, g] = scores[first], found[first]
        out = [(own_ids[a], goals[a][g][0], i, goals[a][g][3], s) for (a, g), (scores, found) in best.items() for s, i in zip(scores.tolist(), found.tolist())]
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "id", "positive_score", "score"])

    return coded.mapInArrow(search, FOUND)


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    place = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= keep)


def integer_rows(rows: DataFrame, scale: int, vector: str, label: str, row_id: str) -> DataFrame:
    """(id, label, vector) of the rows that take part, each component ``floor(scale * x)`` in double precision."""
    x = F.col(vector)
    usable = F.col(label).isNotNull() & F.col(row_id).isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    wide = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return rows.filter(F.coalesce(usable, F.lit(False))).select(F.col(row_id).alias("id"), F.col(label).cast("int").alias("label"), wide.alias("vector"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, vector: str = "embedding", label: str = "label", row_id: str = "vec_id") -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Scores are inner products of the vectors, scaled by ``scale`` and rounded down to integers. An
    anchor's positives are the ``positives`` highest-scoring other rows of its label. Negatives are
    rows of another label that score from ``low`` to ``high`` percent of the positive; the highest
    ``negatives`` are returned, with their rank from 1. Smaller ids come first among equal scores.

    ``is_anchor`` is a condition on the column ``id``. Rows take no part if the id, the label, the vector or a
    component is null or not finite, or if the vector is not as long as most. Components must be small
    enough that no score passes 53 bits. Of rows with one id, each is scored on its own. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    usable = integer_rows(rows, scale, vector, label, row_id)
    sizes = usable.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("square"))
    usual = sizes.filter("dim > 0").orderBy(F.desc("n"), "dim").first()
    out = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if usual is None:
        return spark.createDataFrame([], out)
    if usual.square >= MOST:
        raise ValueError("the scaled vectors are too long for exact scores; choose a smaller scale")
    coded = settled(coded_rows(usable.filter(F.size("vector") == usual.dim), usual.dim))
    anchors = coded.filter(is_anchor).select("id", "label", "vector")
    place = F.row_number().over(Window.partitionBy("part").orderBy("id"))
    # Blocks are dealt by hash, half full on average; one that gets more than the bound is taken in turns.
    blocks = 1 + 2 * anchors.count() // ANCHORS
    anchors = settled(anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("turn", F.floor((place - 1) / ANCHORS)))
    results = None
    for part, turn in sorted(tuple(r) for r in anchors.select("part", "turn").distinct().collect()):
        block = anchors.filter((F.col("part") == part) & (F.col("turn") == turn)).select("id", "label", "vector").toPandas()
        any_score = [[(None, -np.inf, np.inf, None)]] * len(block)
        found = _ranked(_search(coded, block, any_score, positives, usual.dim), positives).toPandas()
        by_anchor = {a: [(int(i), -(-low * s // 100), high * s // 100, int(s)) for i, s in zip(of["id"].tolist(), of["score"].tolist())]
                     for a, of in found.groupby("anchor")}
        goals = [by_anchor.get(a, []) for a in block["id"]]
        mined = settled(_ranked(_search(coded, block, goals, negatives, usual.dim), negatives))
        results = mined if results is None else results.unionByName(mined)
    if results is None:
        return spark.createDataFrame([], out)
    return results.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                          "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. One label in seven is moved on by one, as a
    noisy labelling would, so that neighbours of the same kind also occur as negatives."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("id") % 100 == 0)
