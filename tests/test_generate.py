"""Generated points: ranges, counts, independence of the two draws and of partitioning."""

from __future__ import annotations

from rill.operators import generate as gen

SPECS = [
    {"spec_id": 0, "label": 0, "origin": [10.0, 10.0, 10.0], "deviation": 6.0, "per_batch": 3},
    {"spec_id": 1, "label": 1, "origin": [-10.0, -10.0, 10.0], "deviation": 6.0, "per_batch": 2},
    {"spec_id": 2, "label": 2, "origin": [0.0, 0.0, 30.0], "deviation": 1.0, "per_batch": 0},
]


def test_cluster_points_in_range_and_independent(spark):
    df = gen.generate_cluster(spark, [10.0, -10.0, -10.1], 500, 6.0, 3, seed=7)
    rows = df.collect()
    assert len(rows) == 500
    for r in rows:
        for f in (r.train_features, r.test_features):
            assert 10.0 <= f[0] < 16.0 and -10.0 <= f[1] < -4.0 and -10.1 <= f[2] < -4.1
    assert sum(r.train_features != r.test_features for r in rows) == 500
    mean = sum(r.train_features[0] for r in rows) / 500
    assert abs(mean - 13.0) < 0.5


def test_batches_do_not_depend_on_partitioning(spark):
    a = gen.generate_batches(spark, SPECS, 7, seed=3, partitions=1)
    b = gen.generate_batches(spark, SPECS, 7, seed=3, partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r.batch, r.role): r["count"] for r in a.groupBy("batch", "role").count().collect()}
    assert set(counts.values()) == {5} and len(counts) == 14
    assert a.filter("label = 2").count() == 0


def test_write_batches_replaces_only_rewritten_batch(spark, scratch):
    root = f"{scratch}/points"
    lines = spark.createDataFrame([("training", "b1", "[1,2,3]"), ("training", "b1", ""), ("test", "b1", "(0, [1,2,3])"),
                                   ("training", "b2", "[4,5,6]")], "role string, batch string, value string")
    gen.write_batches(lines, root)
    gen.write_batches(spark.createDataFrame([("training", "b1", "[7,8,9]")], "role string, batch string, value string"), root)
    got = sorted(tuple(r) for r in gen.read_batches_text(spark, root).select("role", "batch", "value").collect())
    assert got == [("test", "b1", "(0, [1,2,3])"), ("training", "b1", "[7,8,9]"), ("training", "b2", "[4,5,6]")]


def test_random_centers_are_seeded_normals(spark):
    from rill.operators.kmeans import random_centers
    a = sorted(tuple(r.center) for r in random_centers(spark, 400, 3, 0.5, seed=9).collect())
    b = sorted(tuple(r.center) for r in random_centers(spark, 400, 3, 0.5, seed=9).repartition(7).collect())
    assert a == b and len(a) == 400
    xs = [x for c in a for x in c]
    mean = sum(xs) / len(xs)
    var = sum((x - mean) ** 2 for x in xs) / len(xs)
    assert abs(mean) < 0.15 and 0.8 < var < 1.2
    assert {r.weight for r in random_centers(spark, 4, 3, 0.5, seed=1).collect()} == {0.5}


def test_equal_points_of_two_specs_keep_both_labels(spark, scratch):
    from rill.plans.generate import generate_point_files
    specs = [(k, k, [1.0, 2.0, 3.0], 0.0, 2 + k) for k in (0, 1)]
    spark.createDataFrame(specs, "spec_id int, label int, origin array<double>, deviation double, per_batch int").write.parquet(
        f"{scratch}/cluster_specs.parquet")
    counts = generate_point_files(spark, scratch, 2).groupBy("role", "batch", "label").count().collect()
    assert sorted(map(tuple, counts)) == [(role, b, k, 2 + k) for role in ("test", "training") for b in (0, 1) for k in (0, 1)]
