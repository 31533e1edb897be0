"""Online k-means: the one-batch update rule, assignment, and a file stream against a batch fold."""

from __future__ import annotations

import functools
import operator
import os
import random

import pytest

from rill.operators.kmeans import KMeansModel, assign, fold_batches, update_from_batch
from rill.streaming.online_kmeans import train_and_predict, train_stream


def model(centers, weights):
    return KMeansModel(tuple(range(len(centers))), tuple(tuple(c) for c in centers), tuple(weights))


def points(spark, xs):
    return spark.createDataFrame([([float(x)],) for x in xs], "features array<double>")


@pytest.mark.parametrize("centers,weights,batch,decay,unit,want_c,want_w", [
    ([[0], [10]], [0.5, 0.5], [1, 3, 9], 0.0, "batches", [2, 9], [2, 1]),
    ([[0], [10]], [2, 2], [1, 3, 9], 0.5, "batches", [4 / 3, 9.5], [3, 2]),
    ([[0], [10]], [2, 2], [1, 3, 9], 0.5, "points", [16 / 9, 9.2], [2.25, 1.25]),
    ([[0], [10]], [1, 1], [5], 1.0, "batches", [2.5, 10], [2, 1]),
    ([[0], [10]], [2, 1], [], 0.0, "batches", [0, 10], [0, 0]),
])
def test_update_cases(spark, centers, weights, batch, decay, unit, want_c, want_w):
    got = update_from_batch(model(centers, weights), points(spark, batch), decay, unit)
    assert [c[0] for c in got.centers] == pytest.approx(want_c, abs=1e-12)
    assert list(got.weights) == pytest.approx(want_w, abs=1e-12)


def test_split_of_dying_clusters(spark):
    got = update_from_batch(model([[0], [10], [100], [200]], [0.5] * 4), points(spark, [1, 3, 9]), 0.0)
    assert list(got.weights) == pytest.approx([1, 1, 1, 0])
    assert got.centers[0][0] == 2 + 2e-14 and got.centers[2][0] == 2 - 2e-14
    assert got.centers[1][0] == pytest.approx(9) and got.centers[3][0] == 200


def test_assign_matches_brute_force_and_ties(spark):
    rnd = random.Random(3)
    m = model([[rnd.gauss(0, 3) for _ in range(3)] for _ in range(4)], [1.0] * 4)
    pts = [[rnd.uniform(-5, 5) for _ in range(3)] for _ in range(200)] + [[0.0, 0.0, 0.0]]
    tie = model([[1.0, 0, 0], [-1.0, 0, 0]], [1, 1])
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "id int, features array<double>")
    got = {r.id: (r.cluster, r.distance) for r in assign(df, m).collect()}
    for i, p in enumerate(pts):
        # Plain left-to-right double addition; Python's sum() compensates rounding.
        d = [functools.reduce(operator.add, [(a - b) * (a - b) for a, b in zip(p, c)]) for c in m.centers]
        assert got[i] == (d.index(min(d)), min(d))
    assert assign(df.filter("id = 200"), tie).first().cluster == 0


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for k, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))


def cube(rnd, origin, n):
    return [[o + 5 * rnd.random() for o in origin] for _ in range(n)]


def test_stream_equals_batch_fold_and_restart(spark, scratch):
    rnd = random.Random(11)
    origins = [[8, 8, 8], [-12, -6, 9], [-9, 11, -12], [14, -11, -7.5]]
    train_files, test_files, batches = [], [], []
    for b in range(4):
        pts = [p for o in origins for p in cube(rnd, o, 5)]
        lines = ["[" + ",".join(repr(x) for x in p) + "]" for p in pts] + ["", "junk", "[1,2]"]
        tests = [f"({lab}, [" + ",".join(repr(x) for x in p) + "])" for lab, o in enumerate(origins)
                 for p in cube(rnd, o, 2)] + ["(x, [1,2,3])"]
        train_files.append((f"b{b}.txt", lines))
        test_files.append((f"b{b}.txt", tests))
        batches.append(pts)
    init = model([[0, 0, 0], [1, 1, 1], [-1, -1, -1], [2, -2, 2]], [0.5] * 4)
    expected = init
    for pts in batches:
        expected = update_from_batch(expected, spark.createDataFrame([(p,) for p in pts], "features array<double>"))

    write_files(f"{scratch}/train", train_files[:2])
    states = train_stream(spark, f"{scratch}/train", init, f"{scratch}/state", f"{scratch}/ck")
    assert states.select("batch_id").distinct().count() == 2
    for k, (name, lines) in enumerate(train_files[2:], start=2):
        path = os.path.join(f"{scratch}/train", name)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))
    states = train_stream(spark, f"{scratch}/train", init, f"{scratch}/state", f"{scratch}/ck")
    last = states.filter("batch_id = 3").orderBy("cluster").collect()
    assert states.count() == 16
    for r in last:
        assert r.center == pytest.approx(list(expected.centers[r.cluster]), abs=1e-9)
        assert r.weight == pytest.approx(expected.weights[r.cluster])

    write_files(f"{scratch}/t2", train_files)
    write_files(f"{scratch}/q2", test_files)
    out = train_and_predict(spark, f"{scratch}/t2", f"{scratch}/q2", init, f"{scratch}/s2",
                            f"{scratch}/o2", f"{scratch}/c2")
    assert out.count() == sum(len(t) - 1 for _, t in test_files)
    pairs = {(r.label, r.cluster) for r in out.filter("file = 'b3.txt'").collect()}
    assert len({c for _, c in pairs}) == 4 and len(pairs) == 4


def test_one_vs_rest_projection_equals_model(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from rill.plans.points import fit_one_vs_rest
    from rill.streaming.scoring import one_vs_rest_sql
    rnd = random.Random(5)
    origins = [[8, 8, 8], [-12, -6, 9], [-9, 11, -12], [14, -11, -7.5]]
    rows = [(float(lab), p) for lab, o in enumerate(origins) for p in cube(rnd, o, 30)]
    rows += [(0.0, [0.0, 0.0, 0.0]), (1.0, [1.0, -1.0, 2.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>").withColumn(
        "vec", array_to_vector("features"))
    model = fit_one_vs_rest(df)
    both = model.transform(df).select("prediction", F.expr(one_vs_rest_sql(model)).alias("fast"))
    assert both.filter("prediction <> fast").count() == 0


def test_train_and_predict_resumes_like_one_run(spark, scratch):
    rnd = random.Random(21)
    origins = [[8, 8, 8], [-12, -6, 9], [-9, 11, -12], [14, -11, -7.5]]
    pairs = []
    for b in range(4):
        train = ["[" + ",".join(repr(x) for x in p) + "]" for o in origins for p in cube(rnd, o, 4)]
        test = [f"({lab}, [" + ",".join(repr(x) for x in p) + "])" for lab, o in enumerate(origins)
                for p in cube(rnd, o, 2)]
        pairs.append((f"p{b}.txt", train, test))
    init = model([[10, 10, 10], [-10, -5, 10], [-8, 12, -10], [15, -10, -6]], [0.5] * 4)

    def lay_out(root, chosen):
        for k, (name, train, test) in chosen:
            for sub, lines in (("train", train), ("test", test)):
                os.makedirs(f"{root}/{sub}", exist_ok=True)
                path = f"{root}/{sub}/{name}"
                with open(path, "w") as f:
                    f.write("\n".join(lines) + "\n")
                os.utime(path, (1_700_000_000 + 60 * k, 1_700_000_000 + 60 * k))

    def run(root):
        return train_and_predict(spark, f"{root}/train", f"{root}/test", init, f"{root}/state",
                                 f"{root}/out", f"{root}/ck")

    lay_out(f"{scratch}/one", list(enumerate(pairs)))
    whole = sorted(tuple(r) for r in run(f"{scratch}/one").collect())
    lay_out(f"{scratch}/two", list(enumerate(pairs))[:2])
    run(f"{scratch}/two")
    lay_out(f"{scratch}/two", list(enumerate(pairs))[2:])
    resumed = sorted(tuple(r) for r in run(f"{scratch}/two").collect())
    assert resumed == whole and len(whole) == 4 * 8


def test_every_test_file_is_labelled_once_when_folders_are_out_of_step(spark, scratch):
    init = model([[0, 0, 0], [10, 10, 10]], [0.5] * 2)
    for folder, names in (("train", ("a", "c", "d")), ("test", ("a", "b", "c"))):
        os.makedirs(f"{scratch}/{folder}")
        for k, name in enumerate(names):
            line = "[1,1,1]" if folder == "train" else "(0, [1,1,1])\nbad line\n(1, [9,9,9])"
            with open(f"{scratch}/{folder}/{name}.txt", "w") as f:
                f.write(line + "\n")
            os.utime(f"{scratch}/{folder}/{name}.txt", (1_700_000_000 + 60 * k,) * 2)
    out = train_and_predict(spark, f"{scratch}/train", f"{scratch}/test", init, f"{scratch}/state",
                            f"{scratch}/out", f"{scratch}/ck")
    rows = sorted((r.file, r.line) for r in out.collect())
    assert rows == [(f"{n}.txt", k) for n in "abc" for k in (1, 3)]
    errors = spark.read.parquet(f"{scratch}/out").filter("error is not null")
    assert {r.error for r in errors.collect()} == {"unparsable"} and errors.count() == 3


@pytest.mark.parametrize("decay, unit", [(0.0, "batches"), (0.99, "points")])
def test_small_and_large_batches_fold_like_single_updates(spark, decay, unit):
    rnd = random.Random(4)
    sizes = [9, 30, 0, 140, 12, 12]
    rows = [(b, [rnd.choice([-5, 0, 5]) + rnd.random() for _ in range(3)]) for b, n in enumerate(sizes) for _ in range(n)]
    points = spark.createDataFrame(rows, "batch int, features array<double>").repartition(3)
    expected = model([[0, 0, 0], [4, 5, 5], [-5, -4, 0], [5, -5, 1]], [0.5] * 4)
    folded = fold_batches(expected, points, sizes, decay, unit, most=50)
    assert len(folded) == len(sizes)
    for batch, found in enumerate(folded):
        expected = update_from_batch(expected, points.filter(f"batch = {batch}"), decay, unit)
        assert found.weights == pytest.approx(expected.weights)
        for center, want in zip(found.centers, expected.centers):
            assert center == pytest.approx(want)


def test_many_training_files_share_a_micro_batch(spark, scratch):
    """The cost of a file is an update, not a micro-batch of its own."""
    write_files(f"{scratch}/train", [(f"f{k:02}.txt", [f"[{k},0,0]", f"[{k},9,9]"]) for k in range(40)])
    states = train_stream(spark, f"{scratch}/train", model([[0, 0, 0], [0, 9, 9]], [0.5] * 2), f"{scratch}/state", f"{scratch}/ck",
                          max_files=100)
    assert sorted((r.batch_id, r.file, r.center[0]) for r in states.collect()) == [(k, f"f{k:02}.txt", k) for k in range(40) for _ in (0, 1)]
    assert len([f for f in os.listdir(f"{scratch}/state") if f.startswith("batch_id=")]) == 1
