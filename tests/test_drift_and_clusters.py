"""Drift per day and the choice of a cluster count against plain Python, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.feature import HashingTF

from rill.operators.cluster_count import cluster_sums, compare_cluster_counts, pack
from rill.operators.drift import drift_by_day


def test_drift_equals_the_formula(spark):
    training = ["a b c", "A b", "", "new words here b"]
    served = [(1, "a b"), (1, "zz b  b"), (2, "  "), (2, ""), (3, "q r s t"), (4, "a b c a b new words here b "), (4, "")]
    place = HashingTF(inputCol="x", outputCol="y", numFeatures=1000).indexOf
    split = lambda text: [] if not text.strip() and text else text.lower().rstrip().split(" ")
    known = Counter(t for text in training for t in split(text))
    p = Counter()
    for t, n in known.items():
        p[place(t)] += n / known.total()
    got = {r.day: r for r in drift_by_day(spark.createDataFrame([(t,) for t in training], "text string"),
                                          spark.createDataFrame(served, "day int, text string")).collect()}
    assert got.keys() == {1, 2, 3, 4}
    for day, row in got.items():
        tokens = [t for d, text in served if d == day for t in split(text)]
        assert (row.n_records, row.n_tokens) == (sum(d == day for d, _ in served), len(tokens))
        q = Counter()
        for t in tokens:
            q[place(t)] += 1 / len(tokens)
        part = lambda x, m: x * math.log2(x / m) if x else 0
        want = sum(part(p[b], (p[b] + q[b]) / 2) + part(q[b], (p[b] + q[b]) / 2) for b in p.keys() | q.keys()) / 2
        assert row.divergence == pytest.approx(want, abs=1e-9)
        assert row.unseen_share == pytest.approx(sum(t not in known for t in tokens) / len(tokens))


def test_drift_without_tokens_is_null(spark):
    texts = lambda *rows: spark.createDataFrame([(t,) for t in rows], "text string")
    served = spark.createDataFrame([(1, "a"), (2, " ")], "day int, text string")
    assert sorted(map(tuple, drift_by_day(texts(" "), served).collect())) == [(1, 1, 1, None, None), (2, 1, 0, None, None)]
    assert sorted(map(tuple, drift_by_day(texts("a"), served).collect())) == [(1, 1, 1, 0.0, 0.0), (2, 1, 0, None, None)]


def squares(x, others):
    return sum(sum((a - b) ** 2 for a, b in zip(x, y)) for y in others)


def test_cluster_counts_against_all_pairs(spark):
    rng = random.Random(6)
    points = [[c + rng.random(), -c * (k % 2) + rng.random()] for k, c in enumerate((0, 10, 20, 30)) for _ in range(25)]
    points += points[:5]
    frame = spark.createDataFrame([(p,) for p in points], "features array<double>").persist()
    found = compare_cluster_counts(frame, [2, 3, 4, 5])
    assert [len(c.means) for c, _ in found] == [2, 3, 4, 5]
    assert max(found, key=lambda f: f[1])[0] is found[2][0]
    costs = [c.cost for c, _ in found]
    assert costs == sorted(costs, reverse=True)
    for clustering, value in found:
        groups = [[] for _ in clustering.centers]
        for p in points:
            groups[min(range(len(groups)), key=lambda k: squares(p, [clustering.centers[k]]))].append(p)
        means = [[sum(x) / len(g) for x in zip(*g)] for g in groups]
        assert clustering.cost == pytest.approx(sum(squares(m, g) for m, g in zip(means, groups)) / len(points))
        total = 0
        for k, g in enumerate(groups):
            for p in g:
                a = squares(p, g) / (len(g) - 1) if len(g) > 1 else None
                b = min(squares(p, h) / len(h) for j, h in enumerate(groups) if j != k)
                total += 0 if a is None or max(a, b) == 0 else (b - a) / max(a, b)
        assert value == pytest.approx(total / len(points))


def test_few_distinct_points(spark):
    frame = spark.createDataFrame([([1.0, 1.0],), ([1.0, 1.0],), ([2.0, 1.0],)], "features array<double>").persist()
    assert [(len(c.means), c.cost, v) for c, v in compare_cluster_counts(frame, [2, 3, 4])] == [(2, 0.0, pytest.approx(2 / 3))]
    assert compare_cluster_counts(frame.limit(0), [2, 3]) == []


def test_packed_points_give_the_sums_of_each_cluster(spark):
    rng = random.Random(9)
    points = [[rng.gauss(0, 5), rng.gauss(0, 5)] for _ in range(3000)]
    blocks = pack(spark.createDataFrame([(p,) for p in points], "features array<double>").repartition(3))
    # No point is nearest to the last centre, and ties go to the first of two equal ones.
    centers = [[-3.0, 0.0], [3.0, 1.0], [3.0, 1.0], [900.0, 900.0]]
    got = cluster_sums(blocks, centers)
    assert blocks.count() < 10 and got.keys() == {0, 1}
    for k, row in got.items():
        mine = [p for p in points if min(range(4), key=lambda j: squares(p, [centers[j]])) == k]
        assert row.n == len(mine) and row.s == pytest.approx(squares(centers[k], mine))
        assert [row.x0, row.x1] == pytest.approx([sum(x) for x in zip(*mine)])
