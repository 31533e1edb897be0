"""Models and scalings of labelled points against independent values."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from rill.plans import points
from rill.sources.files import table
from rill.streaming.scoring import classifier_scorer, score_line_stream


@pytest.fixture()
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_least_squares_and_standard_errors(spark, folder):
    rows = points.regression_points(spark, folder).select("label", "features").collect()
    x = np.array([[*r.features, 1.0] for r in rows])
    y = np.array([r.label for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ want
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (left @ left) / (len(y) - x.shape[1]))
    fit = {r["index"]: r.coefficient for r in points.linear_regression_fit(spark, folder).collect()}
    glm = {r["index"]: (r.coefficient, r.std_error) for r in points.glm_fit(spark, folder).collect()}
    order = [0, 1, 2, 3, -1]
    assert np.allclose([fit[i] for i in order], want, rtol=1e-6)
    assert np.allclose([glm[i][0] for i in order], want, rtol=1e-6)
    assert np.allclose([glm[i][1] for i in order], errors, rtol=1e-6)


def test_scaled_points(spark, folder):
    rows = {(r.file, r.line): list(r.features) for r in points.training_vectors(spark, folder).collect()}
    raw = np.array(list(rows.values()))
    low, span = raw.min(axis=0), np.ptp(raw, axis=0)
    got = {(r.file, r.line): np.array(r.scaled) for r in points.minmax_scale_points(spark, folder).collect()}
    assert got.keys() == rows.keys()
    assert all(np.allclose(got[k], (np.array(v) - low) / span) for k, v in rows.items())


def test_classifiers_find_the_clusters(spark, folder, scratch):
    def answers(scored):
        return {(r.file, r.line): (r.label, r.prediction) for r in scored.collect()}
    by_tree = answers(points.decision_tree_points(spark, folder))
    for found in (by_tree, answers(points.one_vs_rest_points(spark, folder))):
        assert sum(a == b for a, b in found.values()) >= 0.95 * len(found)

    files = defaultdict(list)
    for r in table(spark, folder, "test_points").orderBy("file", "line").collect():
        files[r.file].append(r.value)
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    tree = points.fit_tree(points._split(points.test_vectors(spark, folder))[0])
    streamed = answers(score_line_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck",
                                         classifier_scorer(tree, points.DIM),
                                         "file string, line int, label double, prediction double", max_files=100))
    assert {k: v for k, v in streamed.items() if k in by_tree} == by_tree


def test_one_hot_labels(spark, folder):
    rows = {(r.file, r.line): r.label for r in points.test_vectors(spark, folder).collect()}
    whole = {k: v for k, v in rows.items() if v >= 0 and v == int(v)}
    top = int(max(whole.values()))
    got = {(r.file, r.line): r.one_hot for r in points.one_hot_labels(spark, folder).collect()}
    assert got == {k: [float(j == v) for j in range(top)] for k, v in whole.items()}


@pytest.mark.parametrize("job, decay, per_point", [(points.kmeans_decay_batches, 0.5, False), (points.kmeans_decay_points, 0.99, True)])
def test_decayed_centres(spark, data_dir, job, decay, per_point):
    folder = f"{data_dir}/sf0.001"
    files = defaultdict(list)
    for r in points.training_vectors(spark, folder).collect():
        files[r.file].append(list(r.features))
    times = {r.file: r.file_time for r in table(spark, folder, "train_points").select("file", "file_time").collect()}
    start = sorted(table(spark, folder, "start_centers").collect(), key=lambda r: r.cluster)
    centres, weights = np.array([list(r.center) for r in start]), np.array([float(r.weight) for r in start])
    for name in sorted(times, key=lambda f: (times[f], f)):
        batch = np.array(files[name]).reshape(-1, centres.shape[1])
        nearest = ((batch[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        weights = weights * (decay ** len(batch) if per_point else decay)
        for j in set(nearest):
            mine = batch[nearest == j]
            centres[j] = (centres[j] * weights[j] + mine.sum(axis=0)) / (weights[j] + len(mine))
            weights[j] += len(mine)
        if weights.min() < 1e-8 * weights.max():
            dying, heavy = weights.argmin(), weights.argmax()
            weights[[dying, heavy]] = (weights[dying] + weights[heavy]) / 2
            shift = 1e-14 * np.maximum(abs(centres[heavy]), 1)
            centres[dying], centres[heavy] = centres[heavy] - shift, centres[heavy] + shift
    got = sorted(job(spark, folder).collect(), key=lambda r: r.cluster)
    assert np.allclose([r.weight for r in got], weights, rtol=1e-6)
    assert np.allclose([list(r.center) for r in got], centres, rtol=1e-6)
