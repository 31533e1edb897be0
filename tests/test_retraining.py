"""Retraining rounds with failed and worse candidates, and serving across an interrupted micro-batch."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rill.operators import classify
from rill.plans import topics
from rill.sources.kafka import KAFKA_SCHEMA, stream_record_dump
from rill.streaming.serving import ModelStore, retrain, retrain_and_serve, retrain_if_better, score_records, serve_latest, served

PIPELINE = {"num_features": 64, "max_iter": 10, "reg_param": 0.01}


def labelled(spark, word, right=1.0, n=100, label=None):
    """Made-up rows: label 1 where the text holds ``word``, but for the last part of the rows."""
    rows = [(i, label if label is not None else int(i % 2 == 0) ^ int(i >= right * n), (word if i % 2 == 0 else "other") + f" w{i % 9}") for i in range(n)]
    return spark.createDataFrame(rows, "offset long, label int, text string")


def test_only_better_models_are_published(spark, scratch):
    store, held = ModelStore(spark, scratch), F.col("offset") % 5 == 0
    pipeline = classify.text_pipeline(**PIPELINE)
    assert retrain_if_better(store, pipeline, labelled(spark, "red", label=-1), held, "bad") == (80, 20, None, None, False, None)
    assert retrain_if_better(store, pipeline, labelled(spark, "red"), held, "a") == (80, 20, 20, None, True, 1)
    assert retrain_if_better(store, pipeline, labelled(spark, "red"), held, "a") == (80, 20, 20, 20, False, 1)
    n, m, right, current, published, version = retrain_if_better(store, pipeline, labelled(spark, "blue"), held, "b")
    assert (n, m, right, published, version) == (80, 20, 20, True, 2) and current < 20
    assert retrain_if_better(store, pipeline, labelled(spark, "blue", label=-1), held, "bad")[2:] == (None, 0, False, 2)
    assert [r.source_topic for r in store.published().orderBy("model_version").collect()] == ["a", "b"]


def test_rounds_follow_the_rule(spark, data_dir):
    current = None
    for r in topics.retrain_publish_if_better(spark, f"{data_dir}/sf0.01", rounds=3).orderBy("round").collect():
        assert r.source_topic == f"topic-{r.round % 2}" and r.n_train > r.n_holdout > r.candidate_correct > 0
        assert (r.current_correct is None) == (current is None)
        assert r.published == (current is None or r.candidate_correct > r.current_correct)
        current = (current or 0) + int(r.published)
        assert r.model_version == current


def write_records(spark, folder, first, texts):
    rows = [(None, t.encode(), "input", 0, first + i, None, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_replayed_batch_keeps_its_version(spark, scratch):
    store, pipeline = ModelStore(spark, f"{scratch}/models"), classify.text_pipeline(**PIPELINE)
    for k in range(4):
        write_records(spark, f"{scratch}/in", 10 * k, [f"red w{k}", f"blue w{k}"])

    def serve(on_version=None):
        stream = stream_record_dump(spark, f"{scratch}/in", max_files=1)
        serve_latest(spark, stream, store, f"{scratch}/out", f"{scratch}/checkpoint", on_version=on_version).awaitTermination()

    def stop(batch_id, version):
        assert (batch_id, version) in ((0, 1), (1, 1))
        if batch_id == 1:
            raise RuntimeError("stopped")
    retrain(store, pipeline, labelled(spark, "red"), "a")
    with pytest.raises(StreamingQueryException, match="stopped"):
        serve(stop)
    assert {r.batch_id for r in served(spark, f"{scratch}/out").collect()} == {0}
    retrain(store, pipeline, labelled(spark, "blue"), "b")
    serve()
    rows = served(spark, f"{scratch}/out").collect()
    assert {(r.batch_id, r.model_version) for r in rows} == {(0, 1), (1, 1), (2, 2), (3, 2)}
    assert sorted(r.offset for r in rows) == [0, 1, 10, 11, 20, 21, 30, 31]
    assert all(r.prediction == float(r.words.startswith({1: "red", 2: "blue"}[r.model_version])) for r in rows)
    records = spark.read.schema(KAFKA_SCHEMA).parquet(f"{scratch}/in")
    for version in (1, 2):
        batch = {r.offset: r.probability for r in score_records(store.load(version), records).collect()}
        assert all(r.probability == batch[r.offset] for r in rows if r.model_version == version)


def test_a_failed_fit_leaves_the_version_in_service(spark, scratch):
    write_records(spark, f"{scratch}/in", 0, ["red w1", "blue w1"])
    rows = {"good": labelled(spark, "red"), "bad": labelled(spark, "red", label=-1)}
    store = ModelStore(spark, f"{scratch}/models")
    stream = stream_record_dump(spark, f"{scratch}/in")
    history = retrain_and_serve(spark, stream, rows.__getitem__, ["bad", "good", "bad"], store, classify.text_pipeline(**PIPELINE),
                                f"{scratch}/out", f"{scratch}/checkpoint", rounds=3, serve_seconds=0.1)
    assert history == [(1, "good", 100)]
    assert {(r.words, r.prediction, r.model_version) for r in served(spark, f"{scratch}/out").collect()} == {("red w1", 1.0, 1), ("blue w1", 0.0, 1)}
    with pytest.raises(KeyError):
        retrain_and_serve(spark, stream, rows.__getitem__, ["missing"], store, classify.text_pipeline(), f"{scratch}/o", f"{scratch}/c", rounds=1)
