"""The online logistic fit against the labels of the topic that it learns from."""

from __future__ import annotations

from pyspark.sql import functions as F

from rill.functions.text import hashed_term_counts, tokenize
from rill.plans import messages, topics


def test_online_logistic_weights_separate_the_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    weights = {r.bucket: r.weight for r in topics.online_logistic_sgd(spark, folder).collect()}
    assert sorted(weights) == list(range(1000))
    rows = messages.training_snapshot(spark, folder).filter(F.col("label").isin(0, 1))
    counted = hashed_term_counts(tokenize(rows, "text"), "tokens", num_features=1000).select("label", "counts").collect()
    right = sum((sum(weights[e["bucket"]] * e["count"] for e in r.counts) > 0) == (r.label == 1) for r in counted)
    assert right >= 0.85 * len(counted)
