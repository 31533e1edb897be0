"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the stages in order. Each takes the documents that the stage before it kept, as a
table on the shared folder, and returns those that it keeps; the last also returns where they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import decontaminate, mixing, near_duplicates, quality, sharding
from rill.llm.tables import read_table
from rill.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects. As a wrong rejection costs a clean
    document, it takes a score below 0.2. Null and empty texts are rejected."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    fitted_on = F.coalesce(~quality.held_out(F.col("doc_id"), 3, 1), F.lit(False))
    originals = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality(originals, labels.filter(fitted_on))
    return docs.filter(quality.quality_score("text", model) >= 0.2)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = near_duplicates.duplicate_classes(docs.select("doc_id", "text"))
    return docs.join(classes.filter("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Items of fewer than twenty letters, such as a
    bare answer, stand in many clean texts and are no reason to drop one."""
    marked = decontaminate.mark_passages(docs, read_table(spark, sf_dir, "benchmark"), into="_passages", least_letters=20)
    return marked.filter(F.size("_passages") == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source comes near its target size."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Move documents from shards by source to eight shards of near equal bytes; adds ``shard``."""
    return sharding.reshard(docs, sharding.by_source(), 8, [1] * 8, new_work_dir(spark, "corpus"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
