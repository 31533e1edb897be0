"""Named model jobs on small made-up tables whose right results are known."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from rill.plans import generate, text, topics
from rill.sources.kafka import KAFKA_SCHEMA

RED, BLUE = "crimson scarlet ruby cherry".split(), "navy azure cobalt indigo".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts of two kinds of words; label 1 goes with the first kind in train_docs and topic-0, with the second in topic-1."""
    rng, root = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    say = lambda kind: " ".join(rng.choice(RED if kind else BLUE) for _ in range(6))
    train = [(i, i % 2, say(i % 2)) for i in range(120)] + [(500, None, "ruby"), (501, 1, None), (502, 5, "navy")]
    test = [(i, say(i % 2)) for i in range(60)] + [(900, None)]
    records = [(f"acct-{i % 2}{i % 3}".encode(), f"{(i % 2) ^ t};{say(i % 2)}".encode(), f"topic-{t}", 0, i, None, 0) for t in (0, 1) for i in range(80)]
    records += [(f"acct-{i % 2}{i % 3}".encode(), say(i % 2).encode(), "input", 0, i, None, 0) for i in range(60)]
    spark.createDataFrame(train, "id long, label int, words string").write.parquet(f"{root}/train_docs.parquet")
    spark.createDataFrame(test, "id long, text string").write.parquet(f"{root}/test_docs.parquet")
    spark.createDataFrame(records + records[:9], KAFKA_SCHEMA).coalesce(1).write.parquet(f"{root}/messages.parquet")
    return root


def test_logistic_fit_minimises_its_loss(spark, folder):
    weights = {r.bucket: r.coefficient for r in text.logistic_fit(spark, folder).collect()}
    place = HashingTF(inputCol="x", outputCol="y", numFeatures=1000).indexOf
    docs = text.training_docs(spark, folder).collect()
    x = np.zeros((len(docs), 1000))
    for row, doc in enumerate(docs):
        for token in doc.text.split():
            x[row, place(token)] += 1
    y, w = np.array([d.label for d in docs]), np.array([weights[k] for k in range(1000)])
    assert len(docs) == 120 and len(weights) == 1001
    residual = 1 / (1 + np.exp(-(x @ w + weights[-1]))) - y
    gradient = x.T @ residual / len(y) + 0.01 * x.std(axis=0, ddof=1) ** 2 * w
    assert np.abs(gradient).max() < 2e-3 and abs(residual.mean()) < 2e-3
    assert all(weights[place(t)] > 0 for t in RED) and all(weights[place(t)] < 0 for t in BLUE)


def test_text_models_tell_the_kinds_apart(spark, folder):
    fitted = text.text_model_fit(spark, folder).collect()
    assert len(fitted) == 120 and all(r.prediction == r.label == (r.probability > 0.5) for r in fitted)
    batch = {r.id: r for r in text.score_batch(spark, folder).collect()}
    assert batch.keys() == set(range(60)) and all(r.prediction == i % 2 for i, r in batch.items())
    for r in text.project_predictions(spark, folder).collect():
        assert r.probability == pytest.approx([1 - batch[r.id].probability, batch[r.id].probability]) and r.prediction == r.id % 2
    forest = text.random_forest_text(spark, folder).collect()
    assert len(forest) == 60 and all(r.prediction == r.id % 2 == (r.probability > 0.5) for r in forest)


def test_topic_mixtures_are_shares(spark, folder):
    """Which topics come out depends on the random start, so only what holds for every start is tested."""
    mixtures = {r.id: r.topics for r in text.lda_topics(spark, folder, k=3, max_iter=5).collect()}
    assert mixtures.keys() == set(range(60))
    assert all(len(m) == 3 and min(m) > 0 and sum(m) == pytest.approx(1) for m in mixtures.values())


def test_recommender_rebuilds_what_accounts_say(spark, folder):
    place = HashingTF(inputCol="x", outputCol="y", numFeatures=1000).indexOf
    want = Counter()
    for r in spark.read.parquet(f"{folder}/messages.parquet").filter("topic = 'input'").dropDuplicates(["offset"]).collect():
        for token in r.value.decode().split():
            want[r.key.decode(), place(token)] += 1
    got = {(r.account, r.bucket): r for r in generate.als_recommend(spark, folder).collect()}
    assert {k: r.rating for k, r in got.items()} == want
    assert all(0.7 < r.prediction < 1.3 for r in got.values())


def test_rotation_flips_the_concept(spark, folder):
    rounds = topics.retrain_rotation(spark, folder, rounds=3).orderBy("round").collect()
    assert [tuple(r) for r in rounds] == [(0, 1, "topic-0", 80), (1, 2, "topic-1", 80), (2, 3, "topic-0", 80)]
    rows = topics.drift_round_predictions(spark, folder).collect()
    assert len(rows) == 120 and all(r.prediction == (r.id % 2) ^ (r.model_version == 2) for r in rows)
    served = topics.serve_latest_model(spark, folder).collect()
    assert len(served) == 60 and all((r.model_version, r.prediction) == (2, 1 - r.offset % 2) for r in served)


def test_stream_read_has_every_record_once(spark, folder):
    rows = topics.topic_stream_read(spark, folder, "topic-0").collect()
    assert sorted(r.offset for r in rows) == list(range(80)) and all(bytes(r.key).startswith(b"acct-") for r in rows)
