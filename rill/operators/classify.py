"""Text classification pipelines: tokenise, hash term counts, logistic regression.

Fitting and scoring use Spark ML as is, so fitted models are ordinary ``PipelineModel`` objects
that any Spark application can load. Scoring is a projection (no shuffle) and works on
streaming DataFrames; fitting needs a bounded table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.text import hashed_term_counts, tokenize

# Settings of the streaming applications and of the notebook-style batch pipeline.
APP_SETTINGS = {"max_iter": 15, "reg_param": 0.01}
NOTEBOOK_SETTINGS = {"max_iter": 10, "reg_param": 0.001}
NUM_FEATURES = 1000


def text_pipeline(text_col: str = "text", label_col: str = "label", num_features: int = NUM_FEATURES,
                  max_iter: int = 15, reg_param: float = 0.01, classifier=None) -> Pipeline:
    """Tokenizer -> HashingTF (raw counts) -> a classifier, logistic regression by default."""
    tokenizer = Tokenizer(inputCol=text_col, outputCol="tokens")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    if classifier is None:
        classifier = LogisticRegression(maxIter=max_iter, regParam=reg_param, labelCol=label_col,
                                        featuresCol="features")
    return Pipeline(stages=[tokenizer, tf, classifier])


def forest_pipeline(text_col: str = "text", label_col: str = "label", num_trees: int = 50,
                    max_depth: int = 8, seed: int = 7) -> Pipeline:
    """The text pipeline with a random forest of classification trees as the last stage."""
    forest = RandomForestClassifier(labelCol=label_col, featuresCol="features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed)
    return text_pipeline(text_col, label_col, classifier=forest)


def fit(training: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit the stages in order on a bounded table of (text, label)."""
    return pipeline.fit(training)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (vector), ``rawPrediction`` and ``prediction`` to non-null texts."""
    return model.transform(df)


def class_one(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Scored rows reduced to ``keep`` plus the probability of class 1 and the prediction."""
    p = vector_to_array(F.col("probability"))
    return scored.select(*keep, F.get(p, 1).alias("probability"), F.col("prediction"))


def select_predictions(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probability as an array [p0, p1, ...] and the predicted class, optionally with ``keep``."""
    return scored.select(*keep, vector_to_array(F.col("probability")).alias("probability"),
                         F.col("prediction"))


def format_predictions(scored: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """One readable line per scored row: ``(id, text) --> prob=[p0,p1], prediction=c``.

    Numbers are written with Spark's double-to-text conversion, which reads back exactly.
    """
    p = vector_to_array(F.col("probability"))
    probs = F.array_join(F.transform(p, lambda x: x.cast("string")), ",")
    report = F.concat(F.lit("("), F.col(id_col).cast("string"), F.lit(", "), F.col(text_col),
                      F.lit(") --> prob=["), probs, F.lit("], prediction="),
                      F.col("prediction").cast("string"))
    return scored.select(id_col, report.alias("report"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def save_pipeline(pipeline: Pipeline, path: str) -> None:
    """Save an unfitted pipeline, replacing what is at ``path``."""
    pipeline.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_pipeline(path: str) -> Pipeline:
    return Pipeline.load(path)


def logistic_coefficients(model: PipelineModel) -> list[tuple[int, float]]:
    """(bucket, coefficient) for every feature and (-1, intercept), from the last stage."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    return [(i, float(c)) for i, c in enumerate(coef)] + [(-1, float(lr.intercept))]


def token_weights(docs: DataFrame, weights: list[tuple[int, float]], num_features: int = NUM_FEATURES,
                  text_col: str = "text") -> DataFrame:
    """(token, bucket, n_rows, bucket_tokens, coefficient) of every distinct token of ``docs``.

    Hashed term counts can't be read back, so the tokens are hashed again, each once. ``n_rows`` counts the rows
    that hold the token and ``bucket_tokens`` the distinct tokens that share its weight. ``weights`` has a
    (bucket, coefficient) per bucket.
    """
    tokens = tokenize(docs.select(text_col), text_col).select(F.explode(F.array_distinct("tokens")).alias("token"))
    rows = tokens.groupBy("token").agg(F.count("*").alias("n_rows")).withColumn("_one", F.array("token"))
    placed = hashed_term_counts(rows, "_one", "_place", num_features).select(
        "token", "n_rows", F.get("_place", F.lit(0))["bucket"].cast("int").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("bucket_tokens"))
    known = docs.sparkSession.createDataFrame(weights, "bucket int, coefficient double")
    return placed.join(buckets.join(known, "bucket"), "bucket").select("token", "bucket", "n_rows", "bucket_tokens", "coefficient")
