"""Named streaming and retraining jobs over the Kafka record dump ``messages``.

The dump is read as a file stream, which stands in for
a live topic: a live deployment reads ``rill.sources.kafka.stream_topic`` instead, and
``rill.streaming.serving.serve_topic`` goes from servers and topic to a running sink. Each job
writes under a fresh folder of the shared working root, with its checkpoint beside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.text import hashed_term_counts, tokenize
from rill.operators import classify
from rill.operators.drift import drift_by_day
from rill.operators.messages import decode_payload, training_rows, training_snapshot as snapshot_of
from rill.operators.regression import sgd_logistic_batch
from rill.plans.messages import messages
from rill.plans.text import fit_app_model, scoring_docs, training_docs
from rill.session import new_work_dir
from rill.sources.kafka import KAFKA_COLUMNS, KAFKA_SCHEMA, distinct_records, stream_record_dump
from rill.streaming.ledger import OffsetLedger, write_each_once
from rill.streaming.runner import batch_path, read_batches, run_available, write_batch
from rill.streaming.serving import (SCORED_SCHEMA, ModelStore, retrain, retrain_and_serve, retrain_if_better, score_records, serve_latest,
                                    served)
from rill.streaming.trends import AccountTable, PredictionTrend

#: The record dump, a single file or a folder of them. File streams read files only through a pattern.
DUMP = "messages.parque[t]"
TOPICS = ["topic-0", "topic-1"]

# Unbroken runs of offsets: within a run, the offset and its place among the distinct offsets rise together.
TOPIC_OFFSET_LEDGER_SQL = """
WITH records AS (SELECT topic, partition, "offset" AS place, count(*) AS received FROM messages GROUP BY ALL),
     runs AS (SELECT *, place - row_number() OVER (PARTITION BY topic, partition ORDER BY place) AS run FROM records)
SELECT topic, partition, min(place) AS first_offset, max(place) AS last_offset, CAST(sum(received - 1) AS BIGINT) AS n_copies
FROM runs GROUP BY topic, partition, run
"""


def record_stream(spark: SparkSession, sf_dir: str, topic: str | None) -> DataFrame:
    return stream_record_dump(spark, f"{sf_dir.rstrip('/')}/{DUMP}", topic)


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def topic_stream_read(spark: SparkSession, sf_dir: str, topic: str = "input") -> DataFrame:
    """Append every distinct record of a topic to a Parquet table, checkpointed."""
    out, ck = _work(spark, "topic-stream")
    run_available(write_each_once(record_stream(spark, sf_dir, topic), ck, lambda fresh, at: write_batch(fresh, out, at)))
    return read_batches(spark, out, KAFKA_SCHEMA).select(*KAFKA_COLUMNS)


def topic_offset_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass on every record of all topics once, and account for the offsets that arrived."""
    out, ck = _work(spark, "offset-ledger")
    run_available(write_each_once(record_stream(spark, sf_dir, None), ck, lambda fresh, at: write_batch(fresh, out, at)))
    return OffsetLedger(spark, f"{ck}-offsets").ranges()


def score_topic_stream(spark: SparkSession, sf_dir: str, topic: str) -> DataFrame:
    """Score every distinct non-null record of ``topic`` with the app model fitted once."""
    model = fit_app_model(spark, sf_dir)
    out, ck = _work(spark, f"score-{topic}")
    run_available(write_each_once(record_stream(spark, sf_dir, topic), ck,
                                  lambda fresh, at: write_batch(score_records(model, fresh), out, at)))
    return read_batches(spark, out, SCORED_SCHEMA).drop("batch_id")


def prediction_trend(spark: SparkSession, sf_dir: str, topic: str = "input") -> DataFrame:
    """Scored and positive records of a topic per hour of record time."""
    root = new_work_dir(spark, "prediction-trend")
    trend = PredictionTrend(spark, f"{root}/trend", fit_app_model(spark, sf_dir))
    run_available(write_each_once(record_stream(spark, sf_dir, topic), f"{root}/checkpoint", trend.add))
    return trend.hours()


def input_drift(spark: SparkSession, sf_dir: str, topic: str = "input") -> DataFrame:
    """How far the served texts of each UTC day have moved away from the training texts."""
    records = distinct_records(messages(spark, sf_dir).filter((F.col("topic") == topic) & F.col("value").isNotNull()))
    # Whole days since 1970 don't depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    served = decode_payload(records, "text", keep=("timestamp",)).select(day.alias("day"), "text")
    return drift_by_day(training_docs(spark, sf_dir).select("text"), served)


def account_latest_prediction(spark: SparkSession, sf_dir: str, topic: str = "input") -> DataFrame:
    """The newest text of every account and its predicted class."""
    root = new_work_dir(spark, "account-latest")
    accounts = AccountTable(spark, f"{root}/accounts", fit_app_model(spark, sf_dir))
    run_available(write_each_once(record_stream(spark, sf_dir, topic), f"{root}/checkpoint", accounts.update))
    return accounts.newest()


def score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The live topic 'input' scored by a fixed model, one row per distinct record."""
    return score_topic_stream(spark, sf_dir, "input")


def fixed_model_stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit once on train_docs, then score topic 'hello' read as a stream."""
    return score_topic_stream(spark, sf_dir, "hello")


def training_rows_of(spark: SparkSession, sf_dir: str, topic: str) -> DataFrame:
    """(offset, label, text) of the records of a labelled topic with label 0 or 1."""
    return snapshot_of(messages(spark, sf_dir), topic).filter(F.col("label").isin(0, 1)).select("offset", "label", "text")


def retrain_publish_version(spark: SparkSession, sf_dir: str, topic: str = "topic-0") -> DataFrame:
    """Fit on a full snapshot of one labelled topic and publish it as the next version."""
    store = ModelStore(spark, new_work_dir(spark, "model-store"))
    pipeline = classify.text_pipeline(**classify.APP_SETTINGS)
    version, n_rows = retrain(store, pipeline, training_rows_of(spark, sf_dir, topic), topic)
    return spark.createDataFrame([(version, topic, n_rows)],
                                 "model_version int, source_topic string, n_rows bigint")


def rotation(spark: SparkSession, sf_dir: str, rounds: int) -> tuple[ModelStore, list]:
    store = ModelStore(spark, new_work_dir(spark, "model-store"))
    pipeline = classify.text_pipeline(**classify.APP_SETTINGS)
    history = []
    for r in range(rounds):
        topic = TOPICS[r % 2]
        version, n_rows = retrain(store, pipeline, training_rows_of(spark, sf_dir, topic), topic)
        history.append((r, version, topic, n_rows))
    return store, history


def retrain_rotation(spark: SparkSession, sf_dir: str, rounds: int = 4) -> DataFrame:
    """Rounds alternating between the labelled topics; which source and rows each version used."""
    _, history = rotation(spark, sf_dir, rounds)
    return spark.createDataFrame(history, "round int, model_version int, source_topic string, n_rows bigint")


def retrain_publish_if_better(spark: SparkSession, sf_dir: str, rounds: int = 4) -> DataFrame:
    """Rounds alternating between the labelled topics that publish a model only if it beats the one in service.

    Records whose offset is a multiple of five are held out to compare the two.
    """
    store = ModelStore(spark, new_work_dir(spark, "model-store"))
    history = []
    for r in range(rounds):
        topic = TOPICS[r % 2]
        outcome = retrain_if_better(store, classify.text_pipeline(**classify.APP_SETTINGS), training_rows_of(spark, sf_dir, topic),
                                    F.col("offset") % 5 == 0, topic)
        history.append((r, topic, *outcome))
    return spark.createDataFrame(history, "round int, source_topic string, n_train bigint, n_holdout bigint, candidate_correct bigint, "
                                          "current_correct bigint, published boolean, model_version int")


def drift_round_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """test_docs scored by every version of a two-round rotation, to show the concept flip."""
    store, history = rotation(spark, sf_dir, 2)
    docs = scoring_docs(spark, sf_dir)
    parts = []
    for _, version, _, _ in history:
        scored = classify.class_one(classify.score(store.load(version), docs), ["id"])
        parts.append(scored.select(F.lit(version).alias("model_version"), "id", "probability", "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serve_latest_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish versions from topic-0 then topic-1, then serve topic 'input' with the newest."""
    store, _ = rotation(spark, sf_dir, 2)
    out, ck = _work(spark, "serve-latest")
    query = serve_latest(spark, record_stream(spark, sf_dir, "input"), store, out, ck)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"serving failed: {query.exception()}")
    return served(spark, out).select("topic", "partition", "offset", "words", "model_version",
                                     "probability", "prediction")


def retrain_swap_serving(spark: SparkSession, sf_dir: str, rounds: int = 2,
                         serve_seconds: float = 30.0) -> DataFrame:
    """Refit alternately from topic-0 and topic-1 while serving topic 'input' continuously."""
    store = ModelStore(spark, new_work_dir(spark, "model-store"))
    out, ck = _work(spark, "retrain-swap")
    retrain_and_serve(spark, record_stream(spark, sf_dir, "input"), lambda topic: training_rows_of(spark, sf_dir, topic), TOPICS,
                      store, classify.text_pipeline(**classify.APP_SETTINGS), out, ck, rounds,
                      serve_seconds=serve_seconds)
    return served(spark, out).drop("batch_id")


def online_logistic_sgd(spark: SparkSession, sf_dir: str, topic: str = "topic-0",
                        num_features: int = 1000, parts: int = 2) -> DataFrame:
    """Logistic regression by gradient descent, updated from every micro-batch of a topic.

    Each micro-batch is handled in ``parts`` ranges of offsets, oldest first, because a topic read
    from a dump arrives as one micro-batch and one descent of 50 steps leaves the fit unfinished.
    The weights after each micro-batch are written to ``<state>/batch_id=<n>``; a replayed
    batch starts again from the weights of batch n - 1.
    """
    root = new_work_dir(spark, "online-logistic")
    state_dir, ck = f"{root}/state", f"{root}/checkpoint"
    last: dict[int, list[float]] = {}

    def weights_before(batch_id: int) -> list[float]:
        if batch_id == 0:
            return [0.0] * num_features
        if batch_id - 1 in last:
            return last[batch_id - 1]
        prev = spark.read.parquet(batch_path(state_dir, batch_id - 1)).orderBy("bucket").collect()
        return [float(r.weight) for r in prev]

    def handle(df: DataFrame, batch_id: int) -> None:
        feats = hashed_term_counts(tokenize(training_rows(df), "text"), "tokens", num_features=num_features)
        feats = feats.select("offset", F.col("label").cast("double").alias("label"), "counts").persist()
        try:
            w = weights_before(batch_id)
            cuts = feats.agg(F.percentile_approx("offset", [k / parts for k in range(1, parts)])).first()[0] or []
            place = sum((F.when(F.col("offset") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
            for part in range(parts):
                w = sgd_logistic_batch(feats.filter(place == part), w)
        finally:
            feats.unpersist()
        write_batch(spark.createDataFrame(list(enumerate(w)), "bucket int, weight double").coalesce(1),
                    state_dir, batch_id)
        last.clear()
        last[batch_id] = w

    run_available(write_each_once(record_stream(spark, sf_dir, topic), ck, handle))
    states = read_batches(spark, state_dir)
    newest = states.agg(F.max("batch_id")).first()[0]
    return states.filter(F.col("batch_id") == newest).select("bucket", "weight")
