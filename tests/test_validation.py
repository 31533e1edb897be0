"""Held-out evaluation and token weights against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rill.operators import classify
from rill.operators import validation as V
from rill.plans import text


@pytest.mark.parametrize("ranges", [3, 256])
def test_ranking_quality_counts_all_pairs(spark, monkeypatch, ranges):
    monkeypatch.setattr(V, "RANGES", ranges)
    rng = random.Random(1)
    rows = [(g, rng.randrange(2), rng.choice([0.0, 1.0, round(rng.random(), 2), rng.random()])) for g in (0, 1, 2) for _ in range(150)]
    rows += [(3, 1, 0.5), (3, 1, 0.25), (4, 0, 0.5)]
    got = {r.g: r.auc for r in V.ranking_quality(spark.createDataFrame(rows, "g int, label int, probability double"), ["g"]).collect()}
    assert got.keys() == {0, 1, 2}
    for g in got:
        ones, zeros = ([p for h, y, p in rows if (h, y) == (g, k)] for k in (1, 0))
        assert got[g] == pytest.approx(sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros), abs=1e-12)


# Made-up training texts: class 1 holds the word "red".
DOCS = [(i, int(i % 3 == 0), ("red " if i % 3 == 0 else "blue ") + f"w{i % 11} w{i % 7}") for i in range(120)]


def test_each_row_is_judged_by_the_other_folds(spark):
    rows = [*DOCS, DOCS[4], (500, 1, DOCS[4][2])]
    docs = spark.createDataFrame(rows, "id long, label int, text string")
    pipeline = classify.text_pipeline(num_features=64)
    got = V.held_out_scores(docs, pipeline, 4).collect()
    assert Counter((r.id, r.label, r.text) for r in got) == Counter(rows)
    folds = defaultdict(set)
    for r in got:
        folds[r.text].add(r.fold)
    assert all(len(f) == 1 for f in folds.values()) and len(set.union(*folds.values())) == 4
    others = [r for r in got if r.fold != 2]
    model = pipeline.fit(spark.createDataFrame([(r.label, r.text) for r in others], "label int, text string"))
    want = {r.text: r.probability for r in classify.class_one(model.transform(docs), ["text"]).collect()}
    assert all(r.probability == pytest.approx(want[r.text], abs=1e-6) for r in got if r.fold == 2)


def test_folds_without_two_classes(spark):
    pipeline = classify.text_pipeline(num_features=64)
    docs = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c")], "id long, label int, text string")
    assert {r.probability for r in V.held_out_scores(docs, pipeline, 50).collect()} == {1.0}
    assert V.held_out_scores(docs, pipeline, 1).filter("probability is null").count() == 3
    assert V.held_out_scores(docs.limit(0), pipeline, 3).count() == 0


def test_best_setting_is_saved(spark, scratch):
    docs = spark.createDataFrame(DOCS, "id long, label int, text string")
    # Without iterations all weights stay zero, and all rows are tied.
    got = text.compare_settings(docs, 3, ((0.01, 0), (0.01, 15), (0.01, 15)), f"{scratch}/model").collect()
    assert [r.setting for r in got] == [1, 2, 3] and [r.best for r in got] == [False, True, False]
    assert got[1].auc == got[2].auc > 0.99 and got[0].auc == 0.5
    weights = classify.logistic_coefficients(classify.load_model(f"{scratch}/model"))
    assert weights == classify.logistic_coefficients(classify.fit(docs, classify.text_pipeline(max_iter=15, reg_param=0.01)))
    one_class = text.compare_settings(docs.filter("label = 1"), 3, ((0.01, 15),), f"{scratch}/none").collect()
    assert [(r.auc, r.best) for r in one_class] == [(None, False)]


def test_token_weights_follow_the_buckets(spark):
    rows = [(0, "A a  b"), (1, "b"), (1, "b"), (0, ""), (1, "É é")]
    docs = spark.createDataFrame(rows, "label int, text string")
    got = {r.token: r for r in classify.token_weights(docs, [(k, float(k)) for k in range(3)] + [(-1, 9.0)], 3).collect()}
    assert {t: r.n_rows for t, r in got.items()} == {"a": 1, "": 2, "b": 3, "é": 1}
    sizes = Counter(r.bucket for r in got.values())
    model = classify.text_pipeline(num_features=3).getStages()[1]
    for token, r in got.items():
        assert r.bucket == model.indexOf(token) == r.coefficient and r.bucket_tokens == sizes[r.bucket]


def test_suspect_labels_are_the_flipped_ones(spark, scratch):
    """Every twelfth label contradicts its text, made up for the test."""
    rows = [(i, (i % 2) ^ (i % 12 == 0), ("red " if i % 2 else "blue ") + f"w{i % 13} w{i % 7} w{i % 5}") for i in range(240)] + [(999, None, "red")]
    spark.createDataFrame(rows, "id long, label int, words string").write.parquet(f"{scratch}/train_docs.parquet")
    found = text.suspect_labels(spark, scratch).collect()
    assert {r.id for r in found} == {i for i in range(240) if i % 12 == 0}
    assert all(r.label == (r.probability <= 0.5) for r in found)


def test_saved_pipeline_fits_like_the_original(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.id: (r.text, r.probability) for r in text.refit_saved_pipeline(spark, folder).collect()}
    training = text.training_snapshot(text.table(spark, folder, "messages"), "topic-1").filter("label in (0, 1)")
    model = classify.fit(training.select("label", "text"), classify.text_pipeline(**classify.NOTEBOOK_SETTINGS))
    want = classify.class_one(model.transform(text.scoring_docs(spark, folder)), ["id", "text"]).collect()
    assert got.keys() == {r.id for r in want}
    assert all(got[r.id] == (r.text, pytest.approx(r.probability, abs=1e-6)) for r in want)
