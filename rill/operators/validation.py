"""Held-out evaluation of text pipelines: folds, out-of-fold scores and an exact ranking quality.

Rows with equal texts always share a fold, so no text is judged by a model that was fitted on a copy of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of probabilities that are ranked apart from each other.
RANGES = 256


def fold_of(text: str, folds: int) -> Column:
    """The fold of a text, from 0; it depends on the text alone."""
    return F.pmod(F.xxhash64(text), F.lit(folds)).cast("int")


def held_out_scores(docs: DataFrame, pipeline: Pipeline, folds: int, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``fold`` and the ``probability`` of class 1 by a model fitted on the other folds.

    If there are no other rows, or all of them have one class, the model is as sure as its rows are: its
    probability is the share of class 1, and null without rows.
    """
    folded = docs.withColumn("fold", fold_of(text, folds)).persist()
    try:
        rows = {r.fold: r for r in folded.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).collect()}
        parts = []
        for fold in sorted(rows):
            n, ones = (sum(r[c] for f, r in rows.items() if f != fold) for c in ("n", "ones"))
            held = docs.withColumn("fold", fold_of(text, folds)).filter(F.col("fold") == fold)
            if n == 0 or ones in (0, n):
                parts.append(held.withColumn("probability", F.lit(ones / n if n else None).cast("double")))
                continue
            model = pipeline.fit(folded.filter(F.col("fold") != fold))
            scored = model.transform(held).withColumn("_p", F.get(vector_to_array("probability"), 1))
            parts.append(scored.select(*held.columns, F.col("_p").alias("probability")))
    finally:
        folded.unpersist()
    if not parts:
        return docs.select("*", F.lit(0).alias("fold"), F.lit(0.0).alias("probability"))
    return reduce(DataFrame.unionByName, parts)


def ranking_quality(scored: DataFrame, by: list[str], label: str = "label", probability: str = "probability") -> DataFrame:
    """``auc`` per group: the chance that a row of class 1 has a higher probability than one of class 0.

    Ties count half. Groups that lack a class are left out. The count is exact. Rows are first counted by
    probability; ranges of probabilities, cut where the rows lie, are then ranked in tasks of their own.
    """
    p = F.col(probability)
    counted = scored.groupBy(*by, p.alias("p")).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    cuts = scored.filter(p.isNotNull()).select(F.percentile_approx(p, [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    place = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<double>"), lambda c: c < F.col("p")))
    counted = counted.filter("p is not null").withColumn("part", place)
    lower = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.groupBy(*by, "part").agg(F.sum("zeros").alias("all")).withColumn("below", F.coalesce(F.sum("all").over(lower), F.lit(0)))
    inside = Window.partitionBy(*by, "part").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.col("below") + F.coalesce(F.sum("zeros").over(inside), F.lit(0))
    pairs = F.col("ones").cast("decimal(19,0)") * (2 * beaten + F.col("zeros")).cast("decimal(19,0)")
    ranked = counted.join(parts.drop("all"), [*by, "part"]).withColumn("won", pairs)
    sums = ranked.groupBy(*by).agg(F.sum("won").alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    return (sums.filter("ones > 0 and zeros > 0")
            .select(*by, (F.col("won").cast("double") / (2.0 * F.col("ones") * F.col("zeros"))).alias("auc")))
