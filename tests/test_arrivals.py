"""Files that arrive on two streams, and regression tested before it learns, against plain Python."""

from __future__ import annotations

import math
import os
import random

import pytest

from rill.operators.kmeans import model_from_df, random_centers, update
from rill.operators.regression import sgd_least_squares_step
from rill.streaming.arrivals import follow_arrivals
from rill.streaming.monitor import monitor_regression


def write(folder, name, lines, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def nearest(x, centers):
    distances = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
    return distances.index(min(distances))


@pytest.fixture()
def folders(scratch):
    """(folders, files): made-up point files by time, some without a partner, without valid points, or at one time."""
    rng = random.Random(3)
    point = lambda: [rng.choice([-5, 0, 5]) + round(rng.random(), 3) for _ in range(3)]
    files = []
    for k, roles in enumerate(["test", "training test", "training", "training test", "test", "training test", "training test"]):
        for role in roles.split():
            points = [] if (role, k) == ("training", 3) else [point() for _ in range(12)]
            files.append((1_700_000_000 + k // 2, f"f{k}.txt", role, points))
    for stamp, name, role, points in files:
        texts = [str(p).replace(" ", "") for p in points]
        lines = [t if role == "training" else f"(1.0, {t})" for t in texts]
        write(f"{scratch}/{role}", name, ["bad", *lines, "[1,2]"], stamp)
    return scratch, sorted(files, key=lambda f: (f[0], f[1], f[2] != "training"))


def expected_labels(files, model):
    out = []
    for _, name, role, points in files:
        if role == "training":
            stats = {}
            for x in points:
                n, sums = stats.get(nearest(x, model.centers), (0, [0.0] * 3))
                stats[nearest(x, model.centers)] = (n + 1, [a + b for a, b in zip(sums, x)])
            model = update(model, stats, 0.0)
        else:
            out += [(name, line, nearest(x, model.centers), model.centers[nearest(x, model.centers)]) for line, x in enumerate(points, 2)]
    return sorted(out)


def test_test_files_get_the_model_of_their_moment(spark, folders):
    scratch, files = folders
    initial = model_from_df(random_centers(spark, 4, 3, 0.5, 17))
    assert initial == model_from_df(random_centers(spark, 4, 3, 0.5, 17)) != model_from_df(random_centers(spark, 4, 3, 0.5, 18))
    got = follow_arrivals(spark, f"{scratch}/training", f"{scratch}/test", initial, f"{scratch}/run").collect()
    want = expected_labels(files, initial)
    assert [(r.file, r.line, r.cluster) for r in sorted(got)] == [w[:3] for w in want]
    assert all(r.center == pytest.approx(w[3]) for r, w in zip(sorted(got), want))
    assert spark.read.parquet(f"{scratch}/run/rejected").count() == 2 * sum(role == "training" for _, _, role, _ in files)


def test_a_stopped_run_goes_on_where_it_ended(spark, scratch):
    rng = random.Random(9)
    for k in range(5):
        for role in ("training", "test"):
            texts = [str([rng.choice([-5, 0, 5]) + round(rng.random(), 3) for _ in range(3)]).replace(" ", "") for _ in range(15)]
            write(f"{scratch}/{role}", f"f{k}.txt", texts if role == "training" else [f"(0, {t})" for t in texts], 1_700_000_000 + k)
    initial = model_from_df(random_centers(spark, 4, 3, 0.5, 2))

    def run(root, **limits):
        return sorted(follow_arrivals(spark, f"{scratch}/training", f"{scratch}/test", initial, f"{scratch}/{root}", **limits).collect())
    first = run("halves", max_files=2, batches=1)
    assert {r.file for r in first} == {"f0.txt", "f1.txt"}
    assert run("halves", max_files=2) == run("whole") and len(run("whole")) == 75


@pytest.mark.parametrize("max_files", [None, 2])
def test_regression_is_tested_before_it_learns(spark, scratch, max_files):
    rng, files = random.Random(5), []
    for k in range(6):
        points = [] if k in (0, 3) else [([rng.random() * 4 - 2 for _ in range(2)], rng.random()) for _ in range(9)]
        files.append([(x, 3 * x[0] - x[1] + e) for x, e in points])
        write(f"{scratch}/in", f"f{k}.txt", ["junk", *(f"({y}, [{x[0]},{x[1]}])" for x, y in files[-1])], 1_700_000_000 + k)
    got = monitor_regression(spark, f"{scratch}/in", f"{scratch}/run", dim=2, max_files=max_files).orderBy("batch_id").collect()
    w, fixed = [0.0, 0.0], None
    error = lambda rows, v: v and math.sqrt(sum((y - x[0] * v[0] - x[1] * v[1]) ** 2 for x, y in rows) / len(rows))
    for k, rows in enumerate(files):
        assert (got[k].batch_id, got[k].file, got[k].n) == (k, f"f{k}.txt", len(rows))
        if not rows:
            assert got[k].rmse is got[k].fixed_rmse is None
            continue
        assert got[k].rmse == pytest.approx(error(rows, w)) and got[k].fixed_rmse == (fixed and pytest.approx(error(rows, fixed)))
        w = sgd_least_squares_step(w, len(rows), [sum(x[i] * x[j] for x, _ in rows) for i in (0, 1) for j in (0, 1)],
                                   [sum(x[i] * y for x, y in rows) for i in (0, 1)])
        fixed = fixed or w
    assert got[2].rmse == got[2].fixed_rmse
