"""Reproducible clustered points, generated in parallel from ``spark.range``.

Every coordinate is ``origin + deviation * u`` with u a seeded uniform of the row's coordinates
(``rill.functions.random.uniform``), so the rows do not depend on partitioning and the same seed
always gives the same points. Training and test points are independent draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.random import uniform
from rill.functions.records import format_labeled_point, format_vector

ROLES = ("training", "test")


def _point(seed: int, origin: list[float] | F.Column, deviation, dim: int, *key) -> F.Column:
    coords = []
    for i in range(dim):
        o = origin[i] if isinstance(origin, F.Column) else F.lit(float(origin[i]))
        d = deviation if isinstance(deviation, F.Column) else F.lit(float(deviation))
        coords.append(o + d * uniform(seed, *key, i))
    return F.array(*coords)


def generate_cluster(spark: SparkSession, origin: list[float], n: int, deviation: float, label: int,
                     seed: int, spec_id: int = 0, partitions: int | None = None) -> DataFrame:
    """n points of one cube, each drawn twice: id, label, train_features, test_features."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    dim = len(origin)
    return ids.select(
        F.col("id"), F.lit(int(label)).alias("label"),
        _point(seed, origin, deviation, dim, "cluster", spec_id, F.col("id"), "training").alias("train_features"),
        _point(seed, origin, deviation, dim, "cluster", spec_id, F.col("id"), "test").alias("test_features"))


def specs_literal(specs: list[dict]) -> F.Column:
    """The (small, fixed) spec table as one literal array of structs."""
    items = [F.struct(F.lit(int(s["spec_id"])).alias("spec_id"), F.lit(int(s["label"])).alias("label"),
                      F.array(*[F.lit(float(x)) for x in s["origin"]]).alias("origin"),
                      F.lit(float(s["deviation"])).alias("deviation"),
                      F.lit(int(s["per_batch"])).alias("per_batch"))
             for s in specs if int(s["per_batch"]) > 0]
    return F.array(*items)


def generate_batches(spark: SparkSession, specs: list[dict], n_batches: int, seed: int,
                     partitions: int | None = None) -> DataFrame:
    """For each batch, spec and i < per_batch: one training and one test point.

    Batches come from ``spark.range`` (spread over tasks); each batch row expands the spec list
    and its points in place, so no join is needed.
    """
    dim = len(specs[0]["origin"])
    batches = spark.range(0, n_batches, numPartitions=partitions) if partitions else spark.range(n_batches)
    rows = batches.select(F.col("id").cast("int").alias("batch"), F.explode(specs_literal(specs)).alias("s"))
    rows = rows.select("batch", "s", F.explode(F.sequence(F.lit(0), F.col("s.per_batch") - 1)).alias("i"))
    rows = rows.select("batch", "s", "i", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role"))
    feats = _point(seed, F.col("s.origin"), F.col("s.deviation"), dim,
                   "batch", F.col("batch"), F.col("s.spec_id"), F.col("i"), F.col("role"))
    return rows.select("batch", "role", F.col("s.label").alias("label"), "i", feats.alias("features"))


def point_lines(points: DataFrame) -> DataFrame:
    """Text lines of generated points: ``[x,y,z]`` for training, ``(label, [x,y,z])`` for test."""
    line = F.when(F.col("role") == "training", format_vector(F.col("features"))).otherwise(
        format_labeled_point(F.col("label").cast("double"), F.col("features")))
    return points.withColumn("value", line)


def write_batches(lines: DataFrame, root: str, cols: tuple[str, ...] = ("role", "batch"),
                  single_files: bool = False) -> None:
    """Write ``value`` lines as text under one folder per (role, batch).

    A batch is gathered into few files, and a large one is split over several tasks by its size. With
    ``single_files`` each folder holds exactly one file, written by one task. Dynamic partition
    overwrite replaces exactly the folders present in ``lines`` and leaves the other batches in
    place, so writing a batch again replaces only that batch.
    """
    spark = lines.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = lines.select(*cols, "value")
        rows = rows.repartition(*cols) if single_files else rows.hint("rebalance", *cols)
        rows.write.mode("overwrite").partitionBy(*cols).text(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_batches_text(spark: SparkSession, root: str, schema: str = "value string, role string, batch string"
                      ) -> DataFrame:
    """Lines written by ``write_batches``, with the folder values as columns."""
    return spark.read.schema(schema).text(root)
