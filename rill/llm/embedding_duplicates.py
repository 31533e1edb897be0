"""Near-duplicate embeddings, found through an inverted multi-index.

Vectors are cut into halves, each with its own codebook; a cell of the index is a pair of codes, so
few codes make a fine grid. A vector is stored in its nearest cell and visits the cells nearest to it,
in order of distance, as far as needed to meet the target share of vectors that are just similar
enough. How far that is comes from sampled vectors, moved to the lowest similarity in random
directions. Vectors that meet in a cell are compared exactly.

Equal vectors are compared once for all. Full cells are cut into blocks on both sides, so no task gets
more than a fixed number of vectors. Tasks return link counts and spanning links, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.near_duplicates import link_classes
from rill.llm.tables import read_table, settled

#: Vectors that a cell should hold on average; sets the number of codes.
CELL = 50
#: Most codes per half, and sampled vectors per code to fit them on.
CODES, SAMPLED = 1024, 32
#: Vectors of a cell that one task compares with up to four times as many visitors.
BLOCK = 1024


def units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] + (codes ** 2).sum(axis=1) - 2 * points @ codes.T


def fit_codes(points: np.ndarray, k: int, seed: int, passes: int = 8) -> np.ndarray:
    """``k`` centres of the points by k-means; a centre without points stays where it is."""
    codes = points[np.random.default_rng(seed).choice(len(points), k, replace=False)].copy()
    for _ in range(passes):
        nearest = distances(points, codes).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        codes[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codes


class MultiIndex:
    """Codebooks of both halves, and how much farther than its nearest cell a vector has to look."""

    def __init__(self, sample: np.ndarray, k: int, similarity: float, recall: float, seed: int = 3):
        self.half = sample.shape[1] // 2
        self.codes = [fit_codes(part, k, seed) for part in self.halves(sample)]
        aside = np.random.default_rng(seed).normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        moved = self.excess(similarity * sample + np.sqrt(1 - similarity ** 2) * aside)
        extra = sum(e[np.arange(len(sample)), m.argmin(axis=1)] for e, m in zip(self.excess(sample), moved))
        self.reach = float(np.quantile(extra, recall))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, how much farther each code is than the nearest one."""
        away = [distances(part, codes) for part, codes in zip(self.halves(vectors), self.codes)]
        return [d - d.min(axis=1, keepdims=True) for d in away]

    def visits(self, vector_excess: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The cells that one vector visits, nearest first."""
        orders = [np.argsort(e, kind="stable") for e in vector_excess]
        left, right = (e[o] for e, o in zip(vector_excess, orders))
        # Both lists ascend, so for each code of one half the cells within reach are the first few of the other.
        counts = np.searchsorted(right, self.reach - left[left <= self.reach], side="right")
        rows = np.repeat(np.arange(len(counts)), counts)
        columns = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        near = np.argsort(left[rows] + right[columns], kind="stable")
        return (orders[0][rows] * len(right) + orders[1][columns])[near].astype(np.int32)


def fit_index(vectors: DataFrame, n: int, similarity: float, recall: float) -> MultiIndex:
    """An index for ``n`` vectors (id, vector), fitted on a sample of at most ``CODES * SAMPLED``."""
    k = int(min(CODES, max(1, round((n / CELL) ** 0.5))))
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(k * SAMPLED, 1000)).toPandas()
    return MultiIndex(units(np.stack(sample["vector"]).astype(float)), k, similarity, recall)


def with_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Add ``home``, the cell that holds the vector, and ``visits``, all cells that it looks into."""
    def place(parts):
        for part in parts:
            left, right = index.excess(units(np.stack(part["vector"]).astype(float))) if len(part) else ([], [])
            visits = [index.visits(pair) for pair in zip(left, right)]
            yield part.assign(home=[int(v[0]) for v in visits], visits=visits)

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInPandas(place, f"id bigint, copies bigint, vector {kind}, home int, visits array<int>")


def meetings(placed: DataFrame) -> DataFrame:
    """One row for each block of a cell that a vector has to enter; ``stays`` marks the vectors that
    the block holds, which the other rows are compared with."""
    entered = placed.withColumn("cell", F.explode("visits"))
    sizes = entered.groupBy("cell").agg(F.count_if(F.col("home") == F.col("cell")).alias("held"), F.count("*").alias("all"))
    sizes = sizes.filter("held > 0").select("cell", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks"),
                                            F.ceil(F.col("all") / (4 * BLOCK)).cast("int").alias("parts"))
    entered = entered.join(sizes, "cell").withColumns({
        "own": F.expr("if(home = cell, cast(pmod(xxhash64(id), blocks) as int), -1)"),
        "side": F.expr("cast(pmod(xxhash64(id, 1), parts) as int)")})
    visited = F.expr("transform(filter(sequence(0, blocks - 1), b -> b > own), b -> named_struct('block', b, 'part', side, 'stays', false))")
    held = F.expr("if(own < 0, array(), transform(sequence(0, parts - 1), p -> named_struct('block', own, 'part', p, 'stays', true)))")
    return entered.withColumn("at", F.explode(F.concat(held, visited))).select("cell", "at.*", "id", "copies", "vector", "home", "visits")


def spanning_roots(one: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points the smallest point that it is linked to over any number of links."""
    roots = np.arange(n)
    while True:
        least = np.minimum(roots[one], roots[other])
        new = roots.copy()
        np.minimum.at(new, one, least)
        np.minimum.at(new, other, least)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def linked_copies(key: tuple, rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """(id, links, root) of the vectors of one block that are similar to others that meet them there."""
    rows = rows.sort_values("id", ignore_index=True)
    vectors, stays = units(np.stack(rows["vector"]).astype(float)), rows["stays"].to_numpy()
    inside, guests = np.flatnonzero(stays), np.flatnonzero(~stays)
    one, other = np.nonzero(vectors[guests] @ vectors[inside].T >= similarity)
    one, other = guests[one], inside[other]
    # Two vectors that visit each other's cells meet twice; the meeting in the smaller cell counts.
    cell, home = key[0], rows["home"].to_numpy().astype(np.int64)
    abroad = np.flatnonzero(home[one] < cell)
    if len(abroad):
        linked = np.unique(other[abroad])
        visits = rows["visits"].iloc[linked]
        width = 1 << 32
        known = np.repeat(linked, visits.map(len)) * width + np.concatenate(visits.to_list())
        twice = np.isin(other[abroad] * width + home[one[abroad]], known)
        one, other = np.delete(one, abroad[twice]), np.delete(other, abroad[twice])
    if key[2] == 0:
        a, b = np.nonzero(np.triu(vectors[inside] @ vectors[inside].T >= similarity, 1))
        one, other = np.append(one, inside[a]), np.append(other, inside[b])
    copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
    np.add.at(links, one, copies[other])
    np.add.at(links, other, copies[one])
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids, "links": links, "root": ids[spanning_roots(one, other, len(rows))]})[links > 0]


def embedding_duplicates(rows: DataFrame, similarity: float = 0.95, recall: float = 0.99, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """(id, n_links, component_id, kept) for every row: the other rows that it is linked to, the
    smallest id that it reaches over links, and whether that is its own.

    Two rows are linked if their vectors have a cosine of at least ``similarity``. Links between equal
    vectors are all found, those between different ones with the probability ``recall`` or more; none is
    found between less similar vectors. A row links with nothing if its id or vector is null, the vector is all
    zero, holds nulls or numbers that are not finite, or is not as long as most; it is kept. Rows with
    one id count as rows of their own and are kept alike.
    """
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = rows.select(F.col(row_id).alias("id"), x.alias("vector"), F.coalesce(sound & F.col(row_id).isNotNull(), F.lit(False)).alias("sound"))
    usual = rows.filter("sound").groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if usual is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    able = F.col("sound") & (F.size("vector") == usual.dim)
    keyed = rows.withColumns({f"key{k}": F.when(able, F.xxhash64(F.lit(k), "vector")) for k in (1, 2)})
    keys = ["key1", "key2"]
    distinct = settled(keyed.filter("key1 is not null").groupBy(keys).agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    vectors = distinct.select(F.col("first").alias("id"), "copies", "vector")
    placed = settled(with_cells(vectors, fit_index(vectors, vectors.count(), similarity, recall)))
    linked = settled(meetings(placed).groupBy("cell", "block", "part").applyInPandas(
        lambda key, group: linked_copies(key, group, similarity), "id bigint, links bigint, root bigint"))
    classes = link_classes(linked.filter("id != root").select("id", F.col("root").alias("first")))
    found = (distinct.drop("vector").join(linked.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
             .join(classes.withColumnRenamed("id", "first"), "first", "left"))
    component = F.coalesce("class", "first", "id")
    return (keyed.select("id", *keys).join(found, keys, "left")
            .select("id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
