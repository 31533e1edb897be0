"""Named jobs of the text classifier: features, fits, batch scoring, saving and loading.

The training rows are ``train_docs`` rows with label 0 or 1 and words not null (repeats count);
the documents to score are ``test_docs`` rows with text not null.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.text import hashed_term_counts, legacy_term_counts, tokenize as tokenize_df
from rill.operators import classify
from rill.operators.messages import training_snapshot, usable_labeled_docs
from rill.operators.validation import held_out_scores, ranking_quality
from rill.session import new_work_dir
from rill.sources.files import in_parts, spread, table

#: Training rows of a random forest in one partition. The fit keeps every row with one number per bucket, about 4 KB.
FOREST_ROWS = 20_000


def training_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, label, text) rows a fit can use, from ``train_docs``."""
    docs = usable_labeled_docs(table(spark, sf_dir, "train_docs"))
    return docs.select("id", "label", F.col("words").alias("text"))


def scoring_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(id, text) rows of ``test_docs`` with text."""
    return spread(table(spark, sf_dir, "test_docs").filter(F.col("text").isNotNull()).select("id", "text"))


def fit_app_model(spark: SparkSession, sf_dir: str, **settings):
    params = dict(classify.APP_SETTINGS)
    params.update(settings)
    return classify.fit(training_docs(spark, sf_dir), classify.text_pipeline(**params))


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-case tokens of every document, split at single white-space characters."""
    return tokenize_df(scoring_docs(spark, sf_dir), "text").select("id", "tokens")


def _explode_counts(df: DataFrame) -> DataFrame:
    """One row per (id, bucket). ``inline_outer`` keeps the optimizer from inferring a
    ``size(counts) > 0`` filter and pushing a copy of the whole count expression into it."""
    exploded = df.select("id", F.inline_outer("counts")).filter(F.col("bucket").isNotNull())
    return exploded.select("id", F.col("bucket").cast("int"), F.col("count").cast("double"))


def hashing_tf(spark: SparkSession, sf_dir: str, num_features: int = 1000) -> DataFrame:
    """(id, bucket, count) for each document and hashed bucket with a positive count."""
    tokens = tokenize_df(scoring_docs(spark, sf_dir), "text")
    return _explode_counts(hashed_term_counts(tokens, "tokens", num_features=num_features))


def hashing_tf_legacy(spark: SparkSession, sf_dir: str, num_features: int = 1000) -> DataFrame:
    """As ``hashing_tf`` with the older Murmur3 variant, computed per row in SQL."""
    tokens = tokenize_df(scoring_docs(spark, sf_dir), "text")
    return _explode_counts(legacy_term_counts(tokens, "tokens", num_features=num_features))


def logistic_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coefficient per hashed bucket (and the intercept as bucket -1) of the app classifier."""
    model = fit_app_model(spark, sf_dir)
    return spark.createDataFrame(classify.logistic_coefficients(model), "bucket int, coefficient double")


def token_influence(spark: SparkSession, sf_dir: str, num_features: int = classify.NUM_FEATURES) -> DataFrame:
    """Every token of the training texts with the weight of its bucket and the number of tokens in it."""
    docs = training_docs(spark, sf_dir)
    weights = classify.logistic_coefficients(classify.fit(docs, classify.text_pipeline(num_features=num_features, **classify.APP_SETTINGS)))
    return classify.token_weights(docs, weights, num_features)


def cross_validate_settings(spark: SparkSession, sf_dir: str, folds: int = 3,
                            settings: tuple[tuple[float, int], ...] = ((0.01, 15), (0.001, 10))) -> DataFrame:
    """Settings (L2, iterations) of the text pipeline with their held-out ranking quality.

    ``auc`` is the mean over the folds that hold both classes. The best setting, the first one on ties, is fitted
    again on all rows and saved.
    """
    model_path = f"{new_work_dir(spark, 'best-setting')}/model"
    return compare_settings(training_docs(spark, sf_dir), folds, settings, model_path)


def compare_settings(docs: DataFrame, folds: int, settings: tuple[tuple[float, int], ...], model_path: str) -> DataFrame:
    """``cross_validate_settings`` for rows (label, text); the refitted model goes to ``model_path``.

    ``auc`` is null, and no setting best or saved, if no fold holds both classes.
    """
    spark = docs.sparkSession
    qualities = []
    for l2, iterations in settings:
        scored = held_out_scores(docs, classify.text_pipeline(max_iter=iterations, reg_param=l2), folds)
        qualities.append(ranking_quality(scored, ["fold"]).agg(F.avg("auc")).first()[0])
    known = [q for q in qualities if q is not None]
    best = qualities.index(max(known)) if known else None
    if best is not None:
        l2, iterations = settings[best]
        classify.save_model(classify.fit(docs, classify.text_pipeline(max_iter=iterations, reg_param=l2)), model_path)
    rows = [(i + 1, float(l2), int(n), q, i == best) for i, ((l2, n), q) in enumerate(zip(settings, qualities))]
    return spark.createDataFrame(rows, "setting int, l2 double, max_iterations int, auc double, best boolean")


def suspect_labels(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """Training rows whose label a model fitted on the other folds contradicts.

    The remaining rows are written as a cleaned training table beside the other working data.
    """
    scored = held_out_scores(training_docs(spark, sf_dir), classify.text_pipeline(**classify.APP_SETTINGS), folds)
    root = new_work_dir(spark, "checked-labels")
    suspect = F.coalesce((F.col("probability") > 0.5).cast("int") != F.col("label"), F.lit(False))
    checked = scored.select("id", "label", F.col("text").alias("words"), "probability", suspect.alias("suspect"))
    checked.write.partitionBy("suspect").parquet(root)
    return spark.read.schema(checked.schema).parquet(root).filter("suspect").drop("suspect")


def text_model_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the whole pipeline and score its own training rows."""
    train = training_docs(spark, sf_dir)
    model = classify.fit(train, classify.text_pipeline(**classify.APP_SETTINGS))
    scored = classify.score(model, train).withColumnRenamed("text", "words")
    return classify.class_one(scored, ["id", "label", "words"])


def score_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score ``test_docs`` with the app pipeline fitted on ``train_docs``."""
    model = fit_app_model(spark, sf_dir)
    return classify.class_one(classify.score(model, scoring_docs(spark, sf_dir)), ["id", "text"])


def project_predictions(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Scored documents reduced to the probability array and the predicted class."""
    model = fit_app_model(spark, sf_dir)
    return classify.select_predictions(classify.score(model, scoring_docs(spark, sf_dir)), keep)


def _save_load_notebook_model(spark: SparkSession, sf_dir: str):
    pipeline = classify.text_pipeline(**classify.NOTEBOOK_SETTINGS)
    model = classify.fit(training_docs(spark, sf_dir), pipeline)
    root = new_work_dir(spark, "notebook-model")
    classify.save_model(model, f"{root}/model")
    classify.save_pipeline(pipeline, f"{root}/pipeline")
    return classify.load_model(f"{root}/model")


def batch_fit_save_load_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit with the notebook settings, save model and pipeline, load the model, score test_docs."""
    loaded = _save_load_notebook_model(spark, sf_dir)
    scored = classify.score(loaded, scoring_docs(spark, sf_dir))
    p = vector_to_array(F.col("probability"))
    return scored.select("id", "text", F.get(p, 0).alias("probability_0"),
                         F.get(p, 1).alias("probability_1"), "prediction")


def prediction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One readable line per scored document, from the saved-and-loaded notebook model."""
    loaded = _save_load_notebook_model(spark, sf_dir)
    return classify.format_predictions(classify.score(loaded, scoring_docs(spark, sf_dir)))


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the app model before saving and after loading it back, side by side."""
    model = fit_app_model(spark, sf_dir)
    path = f"{new_work_dir(spark, 'app-model')}/model"
    classify.save_model(model, path)
    classify.save_model(model, path)
    loaded = classify.load_model(path)
    docs = scoring_docs(spark, sf_dir)
    before = classify.class_one(classify.score(model, docs), ["id"]).withColumnsRenamed(
        {"probability": "probability_before", "prediction": "prediction_before"})
    after = classify.class_one(classify.score(loaded, docs), ["id"]).withColumnsRenamed(
        {"probability": "probability_after", "prediction": "prediction_after"})
    return before.join(after, "id").select("id", "probability_before", "probability_after",
                                           "prediction_before", "prediction_after")


def refit_saved_pipeline(spark: SparkSession, sf_dir: str, topic: str = "topic-1") -> DataFrame:
    """Save the unfitted notebook pipeline, load it from its folder, fit it on a labelled topic and score ``test_docs``."""
    path = f"{new_work_dir(spark, 'saved-pipeline')}/pipeline"
    classify.save_pipeline(classify.text_pipeline(**classify.NOTEBOOK_SETTINGS), path)
    training = training_snapshot(table(spark, sf_dir, "messages"), topic).filter(F.col("label").isin(0, 1))
    model = classify.fit(training.select("label", "text"), classify.load_pipeline(path))
    return classify.class_one(classify.score(model, scoring_docs(spark, sf_dir)), ["id", "text"])


def random_forest_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score ``test_docs`` with a text pipeline ending in a random forest."""
    model = classify.fit(in_parts(training_docs(spark, sf_dir), FOREST_ROWS), classify.forest_pipeline())
    return classify.class_one(classify.score(model, scoring_docs(spark, sf_dir)), ["id"])


def lda_topics(spark: SparkSession, sf_dir: str, k: int = 5, max_iter: int = 20,
               buckets: int = 1 << 14, seed: int = 11) -> DataFrame:
    """Topic mixture of every document from an online LDA fitted on their hashed term counts."""
    tokens = tokenize_df(scoring_docs(spark, sf_dir), "text")
    tokens = tokens.withColumn("tokens", F.filter("tokens", lambda t: F.length(t) > 0))
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets).transform(tokens)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features")
    mixed = lda.fit(counts).transform(counts)
    return mixed.select("id", vector_to_array(F.col("topicDistribution")).alias("topics"))
