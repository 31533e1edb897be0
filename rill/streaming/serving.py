"""Versioned model store, retraining rounds and serving the newest model on a live stream.

Store layout under one root (a shared file system folder):

- ``models/v<version>``: a saved ``PipelineModel``;
- ``published/``: an append-only table with one row per published version
  (model_version, source_topic, n_rows, path). A version is appended only after its model
  is saved completely, so a reader that sees a version can always load it. A failed fit or
  save appends nothing and the previous newest version stays in service.

Serving keeps one checkpointed streaming query running while fits happen outside it. Each
micro-batch looks up the version recorded for its batch id (a replay after a restart) or records
the newest published version, and only then scores and writes ``<out>/batch_id=<n>``. A replayed
batch is therefore scored again with the same model and replaces its own output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from rill.operators import classify
from rill.operators.messages import decode_payload
from rill.sources.kafka import stream_topic
from rill.streaming.ledger import write_each_once
from rill.streaming.runner import batch_path, read_batches, wait_seconds, write_batch, write_stream

#: What Spark raises when a fit fails, for instance on a label that is no class or without rows.
FIT_ERRORS = (PySparkException, Py4JJavaError)
PUBLISHED_SCHEMA = "model_version int, source_topic string, n_rows bigint, path string"
SCORED_SCHEMA = "topic string, partition int, offset bigint, words string, probability double, prediction double"
SERVED_SCHEMA = ("topic string, partition int, offset bigint, words string, model_version int, "
                 "source_topic string, probability double, prediction double, batch_id bigint")


class ModelStore:
    """Published model versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The model used last; the others are read again from their folder.
        self._models: dict[int, PipelineModel] = {}

    def published(self) -> DataFrame:
        return self.spark.read.schema(PUBLISHED_SCHEMA).json(f"{self.root}/published")

    def newest(self) -> tuple[int, str] | None:
        """(version, source topic) of the newest published version, or None for an empty store."""
        try:
            row = self.published().orderBy(F.desc("model_version")).select(
                "model_version", "source_topic").first()
        except AnalysisException:
            return None
        return None if row is None else (int(row.model_version), row.source_topic)

    def publish(self, model: PipelineModel, source: str, n_rows: int) -> int:
        """Save ``model`` as the next version, then make it visible; returns the version."""
        newest = self.newest()
        version = 1 if newest is None else newest[0] + 1
        path = f"{self.root}/models/v{version:06d}"
        classify.save_model(model, path)
        entry = self.spark.createDataFrame([(version, source, int(n_rows), path)], PUBLISHED_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/published")
        self._models = {version: model}
        return version

    def load(self, version: int) -> PipelineModel:
        model = self._models.get(version)
        if model is None:
            model = classify.load_model(f"{self.root}/models/v{version:06d}")
            self._models = {version: model}
        return model

    def source_of(self, version: int) -> str:
        row = self.published().filter(F.col("model_version") == version).first()
        return row.source_topic


def retrain(store: ModelStore, pipeline: Pipeline, training: DataFrame, source: str) -> tuple[int, int]:
    """Fit from scratch on one bounded snapshot and publish it; returns (version, n_rows)."""
    training = training.persist()
    try:
        n_rows = training.count()
        model = pipeline.fit(training)
        return store.publish(model, source, n_rows), n_rows
    finally:
        training.unpersist()


def correct_rows(model: PipelineModel, rows: DataFrame) -> int:
    """How many labelled rows the model predicts right."""
    return classify.score(model, rows).filter(F.col("prediction") == F.col("label")).count()


def retrain_if_better(store: ModelStore, pipeline: Pipeline, rows: DataFrame, held_out: Column,
                      source: str) -> tuple[int, int, int | None, int | None, bool, int | None]:
    """Fit on the rows that are not ``held_out`` and publish the model if it is right on more of the others than
    the version in service, or if there is none.

    Returns the numbers of fitted and held-out rows, of held-out rows that the new model and the one in service
    predict right, whether the new one was published, and the version now in service. A failed fit is logged,
    has null right rows and publishes nothing.
    """
    rows = rows.withColumn("held_out", F.coalesce(held_out, F.lit(False))).persist()
    try:
        rest, held = rows.filter("not held_out"), rows.filter("held_out")
        n_train, n_held = rest.count(), held.count()
        newest = store.newest()
        version = None if newest is None else newest[0]
        current = None if version is None else correct_rows(store.load(version), held)
        try:
            model = pipeline.fit(rest)
            right = correct_rows(model, held)
        except FIT_ERRORS:
            logging.getLogger(__name__).exception("no candidate from %s", source)
            return n_train, n_held, None, current, False, version
        better = current is None or right > current
        return n_train, n_held, right, current, better, store.publish(model, source, n_train) if better else version
    finally:
        rows.unpersist()


def _batch_version(spark: SparkSession, log_dir: str, batch_id: int, store: ModelStore) -> int:
    """The version recorded for ``batch_id``; records the newest published one if none is."""
    path = batch_path(log_dir, batch_id)
    try:
        row = spark.read.schema("model_version int").parquet(path).first()
        if row is not None:
            return int(row.model_version)
    except AnalysisException:
        pass
    newest = store.newest()
    if newest is None:
        raise RuntimeError("no published model version to serve")
    spark.createDataFrame([(newest[0],)], "model_version int").coalesce(1).write.mode(
        "overwrite").parquet(path)
    return newest[0]


def score_records(model: PipelineModel, records: DataFrame,
                  keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decoded, non-null records scored: ``keep``, words, probability of class 1, prediction."""
    decoded = decode_payload(records.filter(F.col("value").isNotNull()), keep=keep)
    scored = classify.score(model, decoded.withColumn("text", F.col("words")))
    return classify.class_one(scored, [*keep, "words"])


def serve_topic(spark: SparkSession, model: PipelineModel, servers: str, topic: str, sink: str = "console",
                path: str | None = None, checkpoint: str | None = None, starting: str = "latest",
                every: str = "5 seconds") -> StreamingQuery:
    """Start scoring a live topic with a fitted model; the caller stops the returned query.

    ``sink`` is a stream format: ``console`` prints each micro-batch, ``parquet`` appends to ``path``.
    With ``checkpoint`` a restart goes on after the last committed offset. Kafka hands out each
    offset once, so no record is looked for twice and the stream keeps no state.
    """
    scored = score_records(model, stream_topic(spark, servers, topic, starting))
    return write_stream(scored, sink, checkpoint, path).trigger(processingTime=every).start()


def serve_latest(spark: SparkSession, records: DataFrame, store: ModelStore, out_dir: str,
                 checkpoint: str, every: str | None = None,
                 on_version: Callable[[int, int], None] | None = None) -> StreamingQuery:
    """Start serving a stream of Kafka records with the newest published model.

    Returns the running query (``availableNow`` when ``every`` is None). Every row carries its
    model version and that version's source topic. ``on_version`` is told each micro-batch and its
    version once that is recorded and before rows are written; an error that it raises stops the query.
    """
    log_dir = f"{checkpoint.rstrip('/')}-versions"

    def handle(df: DataFrame, batch_id: int) -> None:
        version = _batch_version(spark, log_dir, batch_id, store)
        if on_version is not None:
            on_version(batch_id, version)
        scored = score_records(store.load(version), df)
        scored = scored.withColumns({"model_version": F.lit(version),
                                     "source_topic": F.lit(store.source_of(version))})
        write_batch(scored, out_dir, batch_id)

    writer = write_each_once(records, checkpoint, handle)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def served(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, SERVED_SCHEMA)


def retrain_and_serve(spark: SparkSession, records: DataFrame, snapshot: Callable[[str], DataFrame],
                      sources: list[str], store: ModelStore, pipeline: Pipeline, out_dir: str,
                      checkpoint: str, rounds: int, serve_seconds: float = 30.0,
                      every: str = "1 second") -> list[tuple[int, str, int]]:
    """Alternate refits over ``sources`` while one serving query keeps scoring ``records``.

    Round r fits on a fresh snapshot of ``sources[r % len(sources)]`` and publishes the next
    version; the query picks it up at its next micro-batch. Serving continues during a fit, so
    records that arrive meanwhile are scored by the version in service. After the last round the
    query catches up with everything available and stops. A round whose fit fails is logged and
    the version in service stays. Returns (version, source, n_rows) of the published versions.
    """
    history = []
    query = None
    try:
        for r in range(rounds):
            source = sources[r % len(sources)]
            try:
                version, n_rows = retrain(store, pipeline, snapshot(source), source)
                history.append((version, source, n_rows))
            except FIT_ERRORS:
                logging.getLogger(__name__).exception("round %d on %s published no model", r, source)
            if query is None and history:
                query = serve_latest(spark, records, store, out_dir, checkpoint, every=every)
            if r < rounds - 1 and query is not None:
                wait_seconds(query, serve_seconds)
        if query is None:
            raise RuntimeError("no round published a model")
        query.processAllAvailable()
    finally:
        if query is not None and query.isActive:
            query.stop()
    if query is not None and query.exception() is not None:
        raise RuntimeError(f"serving failed: {query.exception()}")
    return history
