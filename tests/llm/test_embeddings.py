import numpy as np
import pytest
from pyspark.sql import functions as F

from rill.llm import embedding_duplicates as D
from rill.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cell int, rank int"


def odd_rows(dim):
    """Vectors that take no part, made up for the test."""
    return [None, [], [0.0] * dim, [1.0] * (dim - 1) + [None], [float("nan")] * dim, [float("inf")] + [1.0] * (dim - 1), [1.0, 2.0]]


def table(spark, vectors, labels, odd):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], lab, "x", 0, 0)
            for i, (v, lab) in enumerate(zip([*vectors, *odd], [*labels, *[1] * len(odd)]))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("dim, block", [(64, 1024), (64, 7), (9, 1024)])
def test_duplicate_links_equal_all_pairs(spark, monkeypatch, dim, block):
    monkeypatch.setattr(D, "BLOCK", block)
    monkeypatch.setattr(D, "CELL", 5)
    rng = np.random.default_rng(dim + block)
    alone = rng.normal(size=(150, dim))
    near = rng.normal(size=(5, dim))[rng.integers(0, 5, 90)] + rng.normal(size=(90, dim)) * 0.18
    vectors = np.concatenate([alone, near, near[:20], near[:10] * 3, alone[:3], -alone[:3]]).astype(np.float32)
    got = {r.id: r for r in D.embedding_duplicates(table(spark, vectors, [None] * len(vectors), odd_rows(dim))).collect()}
    assert len(got) == len(vectors) + 7
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1) - 1).all()
    assert found.sum() >= 0.97 * (linked.sum() - len(vectors)) > 500
    roots = np.arange(len(vectors))
    while (new := np.where(linked, roots, len(vectors)).min(axis=1)).tolist() != roots.tolist():
        roots = new
    right = np.array([got[i].component_id for i in range(len(vectors))]) == roots
    assert right.mean() >= 0.97
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert all(got[len(vectors) + i].n_links == 0 and got[len(vectors) + i].kept for i in range(7))


def test_duplicates_of_small_and_empty_tables(spark):
    assert D.embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in D.embedding_duplicates(table(spark, [], [], [None])).collect()] == [(0, 0, 0, True)]
    pair = table(spark, [[3.0, 4.0], [6.0, 8.0]], [None, None], [])
    assert sorted(tuple(r) for r in D.embedding_duplicates(pair).collect()) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_recall_on_pairs_at_the_limit(spark):
    """Pairs that are barely similar are the hardest to find."""
    rng = np.random.default_rng(8)
    one = rng.normal(size=(1500, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1)[:, None] * one
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    vectors = np.concatenate([one, 0.951 * one + np.sqrt(1 - 0.951 ** 2) * aside])
    links = D.embedding_duplicates(table(spark, vectors, [None] * len(vectors), [])).agg(F.sum("n_links")).first()[0]
    assert 0.97 * 3000 <= links <= 3000


def plain_negatives(rows, labels, anchors):
    scores = np.floor(256 * rows.astype(np.float32).astype(float)).astype(int)
    scores = scores @ scores.T
    out = set()
    for a in anchors:
        order = sorted(range(len(rows)), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            low = [i for i in order if labels[i] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]]
            out |= {(a, p, r, i, scores[a, p], scores[a, i]) for r, i in enumerate(low[:5], 1)}
    return out


@pytest.mark.parametrize("dim", [64, 70, 3])
def test_negatives_equal_all_scores(spark, monkeypatch, dim):
    monkeypatch.setattr(H, "ROWS", 50)
    monkeypatch.setattr(H, "ANCHORS", 16)
    rng = np.random.default_rng(dim)
    rows = np.round(rng.normal(size=(8, dim))[rng.integers(0, 8, 300)] * 0.2 + rng.normal(size=(300, dim)) * 0.1, 2)
    rows[250:] = rows[:50]
    labels = rng.integers(0, 4, 300).tolist()
    df = table(spark, rows, labels, [v for v in odd_rows(dim) if v != [0.0] * dim])
    found = {tuple(r) for r in H.hard_negatives(df, F.col("id") % 10 == 0).collect()}
    expected = plain_negatives(rows, labels, range(0, 300, 10))
    assert len(expected) > 100
    assert found == expected


def test_intervals_hold_the_exact_scores():
    rng = np.random.default_rng(2)
    rows, anchors = (np.floor(rng.normal(size=(n, 80)) * 50) for n in (400, 30))
    turn = H.rotation(80)
    least, most = H.AnchorBlock(anchors, turn).bounds(*H.encode(rows, turn))
    exact = anchors @ rows.T
    assert ((least <= exact) & (exact <= most)).all()
    # Without codes only the lengths bound a score. What lies beside a code has sqrt(1 - 2 / pi), or 0.6, of a length.
    plain = 2 * np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(rows, axis=1)
    assert (most - least).mean() < 0.65 * plain.mean()


def test_negatives_of_empty_tables_and_long_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 2 == 0).count() == 0
    assert H.hard_negatives(table(spark, [[1.0, 2.0]], [None], []), F.col("id") % 2 == 0).count() == 0
    with pytest.raises(ValueError, match="smaller scale"):
        H.hard_negatives(table(spark, [[1e20, 2.0]], [1], []), F.col("id") % 2 == 0)
