"""Toxicity classifier: boosted trees over a few dense features, with isotonic calibration.

The features are densities of words and word stems from lexicons, how often such words stand near a
second person pronoun, and rates of capitals, exclamation and obfuscated words. The lexicons hold
well-known insults and the words and stems that mark toxic texts in the labelled sample.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.licences import words_of
from rill.llm.quality import held_out
from rill.llm.tables import read_table, settled, text_or_empty

#: Common English insults.
INSULTS = ("bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "worthless")
#: Second person pronouns in English, German, French and Spanish.
YOU = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
       "tu", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "ti", "usted", "ustedes", "vosotros")
STEM = 5
NEAR = 4
FEATURES = ("word_density", "word_count", "stem_density", "stem_count", "near_you", "capitals", "exclamation", "obfuscation")


class ToxicityModel(NamedTuple):
    words: list[str]
    stems: list[str]
    trees: PipelineModel
    calibration: IsotonicRegressionModel


def learn_lexicon(texts: DataFrame, least: int, size: int, odds: float) -> list[list[str]]:
    """Words and stems that stand in at least ``least`` toxic texts and whose odds there are more
    than ``odds`` times those in other texts: at most ``size`` of each, the most telling first.

    ``texts`` has ``words`` (array) and ``toxic``.
    """
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    # A stem is marked by a character that no word holds.
    stems = F.transform(F.filter("words", lambda w: F.length(w) > STEM), lambda w: F.concat(F.lit("~"), F.substring(w, 1, STEM)))
    terms = texts.select("toxic", F.explode(F.array_distinct(F.concat("words", stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no"))
    ratio = (F.col("yes") + 0.5) / (totals.get(1, 0) + 1) * (totals.get(0, 0) + 1) / (F.col("no") + 0.5)
    telling = settled(counts.filter((F.col("yes") >= least) & (ratio > odds)).select("term", (ratio * F.sqrt("yes")).alias("weight")))
    stem = F.startswith("term", F.lit("~"))
    return [[r["term"].lstrip("~") for r in telling.filter(kind).orderBy(F.col("weight").desc(), "term").limit(size).collect()]
            for kind in (~stem, stem)]


def add_features(docs: DataFrame, text: str, words: list[str], stems: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``. Null and empty texts have 0 in each."""
    body = text_or_empty(text)
    own = F.col("_words")
    n = F.greatest(F.size(own), F.lit(1))
    chars = F.greatest(F.length(body), F.lit(1))
    found = F.array_compact(F.transform(own, lambda w, i: F.when(w.isin(*words), i)))
    near = lambda i: F.arrays_overlap(F.slice(own, F.greatest(i - NEAR, F.lit(0)) + 1, 2 * NEAR + 1), F.array(*map(F.lit, YOU)))
    stem_hits = F.size(F.filter(own, lambda w: (F.length(w) > STEM) & F.substring(w, 1, STEM).isin(*stems))) if stems else F.lit(0)
    return (docs.withColumn("_words", words_of(body)).withColumn("_found", found).withColumn("_stems", stem_hits)
            .withColumn("word_density", F.size("_found") / n).withColumn("word_count", F.size("_found").cast("double"))
            .withColumn("stem_density", F.col("_stems") / n).withColumn("stem_count", F.col("_stems").cast("double"))
            .withColumn("near_you", F.size(F.filter("_found", near)) / n)
            .withColumn("capitals", F.regexp_count(body, F.lit(r"\p{Lu}")) / chars)
            .withColumn("exclamation", F.regexp_count(body, F.lit("[!?]")) / chars)
            .withColumn("obfuscation", F.regexp_count(body, F.lit(r"[A-Za-z][0-9@$*]+[A-Za-z]")) / n)
            .drop("_words", "_found", "_stems"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", rows: int = 20_000, size: int = 400) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored). A third of the texts
    gives the lexicons, a third the trees and a third the calibration, so no part judges what it
    was fitted on.
    """
    pick = F.xxhash64(F.lit("toxic"), "doc_id")
    sample = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(pick, "doc_id").limit(rows)
    known = (docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
             .withColumn("part", F.pmod(F.shiftright(pick, 8), F.lit(3))))
    words, stems = learn_lexicon(known.filter("part = 0").select("toxic", words_of(text_or_empty("text")).alias("words")), 10, size, 20.0)
    words = sorted({*words, *INSULTS})
    table = settled(add_features(known.filter("part > 0"), "text", words, stems).select("doc_id", "part", "toxic", *FEATURES))
    # One clean and one toxic example in each part keep the fit defined when labels are few or absent.
    examples = [(-1, part, toxic, *(toxic * x for x in (0.05, 5.0, 0.05, 5.0, 0.01, 0.0, 0.0, 0.0))) for part in (1, 2) for toxic in (0, 1)]
    table = table.unionByName(docs.sparkSession.createDataFrame(examples, table.schema))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = (GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.3, seed=7, predictionCol="side")
             .setRawPredictionCol("margins").setProbabilityCol("chances"))
    fitted = PipelineModel([assembler, trees.fit(assembler.transform(table.filter("part = 1")))])
    scored = fitted.transform(table.filter("part = 2")).select("toxic", vector_to_array("chances")[1].alias("chance"))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="score").fit(scored)
    return ToxicityModel(words, stems, fitted, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``score``, the probability that the text is toxic."""
    table = add_features(docs, text, model.words, model.stems).select(*keep, *FEATURES)
    scored = model.trees.transform(table).withColumn("chance", vector_to_array("chances")[1])
    return model.calibration.transform(scored).select(*keep, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document. Every fifth document, by checksum of its id, is held out
    of the fit, so labels there measure the accuracy."""
    out = F.coalesce(held_out(F.col("doc_id"), 5, 0), F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.filter(~out))
    return (score_toxicity(docs, model, ["doc_id"])
            .select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
