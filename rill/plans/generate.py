"""Named jobs that generate clustered points from ``cluster_specs`` and write point batches."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.functions.text import decode_utf8, hashed_term_counts, tokenize
from rill.operators import generate as gen
from rill.plans.messages import messages
from rill.session import checkpoint_root, new_work_dir
from rill.sources.files import table
from rill.sources.kafka import distinct_records

DEFAULT_SEED = 42


def cluster_specs(spark: SparkSession, sf_dir: str) -> list[dict]:
    """The spec table (a handful of fixed rows), ordered by spec_id."""
    rows = table(spark, sf_dir, "cluster_specs").orderBy("spec_id").collect()
    return [r.asDict() for r in rows]


def generate_cluster(spark: SparkSession, sf_dir: str, spec_id: int = 0, n: int = 1000,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """n points of one spec, drawn once for training and once for testing."""
    spec = next(s for s in cluster_specs(spark, sf_dir) if s["spec_id"] == spec_id)
    return gen.generate_cluster(spark, spec["origin"], n, spec["deviation"], spec["label"], seed, spec_id)


def generate_batches(spark: SparkSession, sf_dir: str, n_batches: int = 101,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Batched training and test points from all specs."""
    return gen.generate_batches(spark, cluster_specs(spark, sf_dir), n_batches, seed)


def generate_point_files(spark: SparkSession, sf_dir: str, n_batches: int = 101,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate batches, write one training and one test text file per batch, read them back."""
    points = gen.point_lines(gen.generate_batches(spark, cluster_specs(spark, sf_dir), n_batches, seed))
    root = new_work_dir(spark, "point-files")
    gen.write_batches(points.withColumn("batch", F.format_string("batch-%08d", "batch")), root, single_files=True)
    back = gen.read_batches_text(spark, root)
    labels = points.select("role", F.format_string("batch-%08d", "batch").alias("batch"), "label", "value")
    # Equal lines of several specs can't be told apart in a file, so each takes one of their labels.
    line = ["role", "batch", "value"]
    nth = F.row_number().over(Window.partitionBy(*line).orderBy("label"))
    back = back.withColumn("nth", F.row_number().over(Window.partitionBy(*line).orderBy(F.lit(0))))
    joined = back.join(labels.withColumn("nth", nth), [*line, "nth"])
    return joined.select("role", F.regexp_extract("batch", r"(\d+)$", 1).cast("int").alias("batch"),
                         "label", "value")


def write_point_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training and test lines written as text under one folder per role and batch, read back."""
    train = table(spark, sf_dir, "train_points").select(F.lit("training").alias("role"),
                                                        F.col("file").alias("batch"), "value")
    test = table(spark, sf_dir, "test_points").select(F.lit("test").alias("role"),
                                                      F.col("file").alias("batch"), "value")
    root = new_work_dir(spark, "point-batches")
    gen.write_batches(train.unionByName(test), root)
    return gen.read_batches_text(spark, root).select("role", "batch", "value")


def dense_ids(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Give each distinct ``key`` an int id 0..n-1 without sending the keys through the driver.

    The keys are checkpointed, so their partition layout and row order are fixed; only one
    (partition, count, first row id) triple per partition reaches the driver, and each row's id
    is its partition's offset plus its position inside the partition.
    """
    checkpoint_root(keys.sparkSession)
    fixed = keys.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()
    parts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).collect()
    offsets, total = [], 0
    for r in sorted(parts, key=lambda r: r._pid):
        offsets.append((r._pid, total - r.first))
        total += r.n
    if total >= 2 ** 31:
        raise ValueError("more distinct keys than int ids")
    shift = F.create_map(*[F.lit(v) for pair in offsets for v in pair]) if offsets else F.create_map()
    return fixed.select(key, (F.col("_row") + F.element_at(shift, F.col("_pid"))).cast("int").alias(out))


def als_recommend(spark: SparkSession, sf_dir: str, rank: int = 8, max_iter: int = 8,
                  num_features: int = 1000, seed: int = 5) -> DataFrame:
    """Implicit-feedback ALS of accounts (record keys) by hashed terms of the texts they send.

    Ratings are term counts per (account, bucket) over the distinct records of the scoring
    topics; the job scores every observed pair. The hot account that sends a tenth of all
    records is one user row among many: ALS partitions users and items into blocks, and the
    (account, bucket) aggregation combines map-side before its shuffle.
    """
    records = distinct_records(messages(spark, sf_dir).filter(F.col("topic").isin("input", "hello")))
    texts = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        decode_utf8(F.col("key")).alias("account"), decode_utf8(F.col("value")).alias("text"))
    counts = hashed_term_counts(tokenize(texts, "text"), "tokens", num_features=num_features)
    pairs = counts.select("account", F.inline_outer("counts")).filter(F.col("bucket").isNotNull())
    ratings = pairs.groupBy("account", "bucket").agg(F.sum("count").alias("rating"))
    users = dense_ids(ratings.select("account").distinct(), "account", "user")
    indexed = ratings.join(users, "account")
    blocks = max(10, spark.sparkContext.defaultParallelism)
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, userCol="user", itemCol="bucket", ratingCol="rating", implicitPrefs=True, rank=rank,
              maxIter=max_iter, seed=seed, coldStartStrategy="drop")
    model = als.fit(indexed)
    return model.transform(indexed).select("account", "bucket", "rating", "prediction")
