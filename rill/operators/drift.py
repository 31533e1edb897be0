"""How far the texts of each day have moved away from the texts that a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import hashed_term_counts, tokenize


def _token_counts(texts: DataFrame, by: list[str], num_features: int) -> DataFrame:
    """(by, token, bucket, n) of a text column; a token is hashed once per group, not once per place."""
    tokens = tokenize(texts, "text").select(*by, F.explode("tokens").alias("token"))
    counted = tokens.groupBy(*by, "token").agg(F.count("*").alias("n")).withColumn("_one", F.array("token"))
    placed = hashed_term_counts(counted, "_one", "_place", num_features)
    return placed.select(*by, "token", F.get("_place", F.lit(0))["bucket"].alias("bucket"), "n")


def _bits(share: str) -> Column:
    """One side's part of the divergence in a bucket, in bits; a share of zero adds nothing."""
    middle = (F.col("p") + F.col("q")) / 2
    return F.when(F.col(share) > 0, F.col(share) * F.log2(F.col(share) / middle)).otherwise(0.0)


def drift_by_day(training: DataFrame, served: DataFrame, num_features: int = 1000) -> DataFrame:
    """(day, n_records, n_tokens, unseen_share, divergence) of ``served`` (day, text) against ``training`` (text).

    ``unseen_share`` is the share of a day's tokens that no training text holds, ``divergence`` the Jensen-Shannon
    divergence of the two distributions over hashed buckets, from 0 (equal) to 1 (nothing in common). Both are null
    if either side has no tokens. Null texts are not expected.
    """
    known = _token_counts(training, [], num_features).persist()
    try:
        total = known.agg(F.sum("n")).first()[0]
        shares = known.groupBy("bucket").agg((F.sum("n") / F.lit(total)).alias("p")).collect()
    finally:
        known.unpersist()
    spark = served.sparkSession
    trained = spark.createDataFrame([(r.bucket, r.p) for r in shares], "bucket int, p double")
    counts = _token_counts(served, ["day"], num_features)
    vocabulary = known.select("token", F.lit(1).alias("known"))
    tokens = counts.join(vocabulary, "token", "left").groupBy("day", "bucket").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unseen"))
    days = tokens.groupBy("day").agg(F.sum("n").alias("n_tokens"))
    both = (tokens.join(days, "day").withColumn("q", F.col("n") / F.col("n_tokens")).join(trained, "bucket", "left")
            .withColumn("p", F.coalesce("p", F.lit(0.0))))
    # Buckets that a day lacks add their training share as it is: p * log2(p / (p / 2)).
    divergence = (F.sum(_bits("p") + _bits("q")) + 1 - F.sum("p")) / 2
    measured = both.groupBy("day").agg(F.first("n_tokens").alias("n_tokens"), (F.sum("unseen") / F.first("n_tokens")).alias("unseen_share"),
                                       F.greatest(F.lit(0.0), F.least(F.lit(1.0), divergence)).alias("divergence"))
    able = F.lit(total is not None)
    return (served.groupBy("day").agg(F.count("*").alias("n_records")).join(measured, "day", "left")
            .select("day", "n_records", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
                    F.when(able, F.col("unseen_share")).alias("unseen_share"), F.when(able, F.col("divergence")).alias("divergence")))
