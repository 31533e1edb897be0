"""Text classifier: quality on held-out text, save and load, stream equals batch, serving."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rill.operators import classify
from rill.plans import text, topics
from rill.sources.kafka import KAFKA_SCHEMA
from rill.streaming.serving import ModelStore, retrain, serve_latest, served


def test_scores_follow_the_keyword(spark, data_dir):
    # With about 1,000 training rows the settings agree on 83% of documents; with 10,000, on 98%.
    folder = f"{data_dir}/sf0.1"
    scored = text.score_batch(spark, folder)
    toks = text.tokenize(spark, folder)
    rows = scored.join(toks, "id").collect()
    agree = sum((r.prediction == 1.0) == ("vantix" in r.tokens) for r in rows)
    assert agree / len(rows) >= 0.9
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_probabilities_reach_0_or_1_only_beyond_double_precision(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = classify.score(text.fit_app_model(spark, folder), text.scoring_docs(spark, folder))
    rows = scored.select(F.get(vector_to_array("rawPrediction"), 1).alias("margin"),
                         F.get(vector_to_array("probability"), 1).alias("p"), "prediction").collect()
    for r in rows:
        assert 0.0 <= r.p <= 1.0
        if r.p in (0.0, 1.0):
            assert abs(r.margin) > 36.0
        assert r.prediction == (1.0 if r.p > 0.5 else 0.0)


def test_equal_token_counts_score_alike(spark, data_dir):
    model = text.fit_app_model(spark, f"{data_dir}/sf0.01")
    docs = spark.createDataFrame([(1, "Vantix a b"), (2, "vantix a b  \t"), (3, "b VANTIX a")], "id long, text string")
    probs = [r.probability for r in classify.class_one(classify.score(model, docs), ["id"]).orderBy("id").collect()]
    assert probs[0] == probs[1] == probs[2]


def test_saved_model_scores_identically(spark, data_dir):
    rows = text.model_save_load(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.probability_before == r.probability_after and
                        r.prediction_before == r.prediction_after for r in rows)


def write_dump(folder, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=pa.schema([
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]))
    pq.write_table(table, f"{folder}/part-{len(os.listdir(folder)):04d}.parquet")


def record(offset, text):
    import datetime
    return {"key": None, "value": None if text is None else text.encode(), "topic": "input", "partition": 0,
            "offset": offset, "timestamp": datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc),
            "timestampType": 0}


def test_serving_records_versions_and_restarts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    store = ModelStore(spark, f"{scratch}/store")
    pipeline = classify.text_pipeline(**classify.APP_SETTINGS)
    snap = lambda topic: topics.training_rows_of(spark, folder, topic)
    v1, n1 = retrain(store, pipeline, snap("topic-0"), "topic-0")
    assert (v1, store.newest()) == (1, (1, "topic-0")) and n1 > 1000
    # Made-up records for the test; the copy of offset 1 is a redelivery.
    write_dump(f"{scratch}/in", [record(0, "vantix here"), record(1, "quorla here"), record(1, "quorla here"),
                                 record(2, None)])
    records = spark.readStream.schema(KAFKA_SCHEMA).parquet(f"{scratch}/in")
    serve_latest(spark, records, store, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    v2, _ = retrain(store, pipeline, snap("topic-1"), "topic-1")
    write_dump(f"{scratch}/in", [record(3, "quorla again"), record(1, "quorla here")])
    serve_latest(spark, records, store, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    out = served(spark, f"{scratch}/out").collect()
    rows = {r.offset: r for r in out}
    assert sorted(r.offset for r in out) == [0, 1, 3]
    assert rows[0].model_version == 1 and rows[3].model_version == v2 == 2
    assert rows[3].source_topic == "topic-1" and rows[3].prediction == 1.0
    batch = classify.class_one(classify.score(store.load(1), spark.createDataFrame(
        [("vantix here",)], "text string")), []).first()
    assert batch.probability == rows[0].probability


def test_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    streamed = topics.score_stream(spark, folder)
    model = text.fit_app_model(spark, folder)
    again = classify.score(model, streamed.select("offset", "partition", F.col("words").alias("text")))
    p = vector_to_array(F.col("probability"))
    diff = again.select("offset", "partition", F.get(p, 1).alias("p")).join(
        streamed.select("offset", "partition", F.col("probability").alias("q")), ["offset", "partition"])
    assert diff.count() == streamed.count()
    assert diff.filter("p <> q").count() == 0


def test_report_numbers_read_back_exactly(spark, data_dir):
    import re
    folder = f"{data_dir}/sf0.01"
    reports = {r.id: r.report for r in text.prediction_report(spark, folder).collect()}
    scored = {r.id: r for r in text.batch_fit_save_load_score(spark, folder).collect()}
    assert reports.keys() == scored.keys()
    pattern = re.compile(r"\) --> prob=\[([^,\]]+),([^\]]+)\], prediction=(\S+)$")
    for i, report in reports.items():
        p0, p1, pred = pattern.search(report).groups()
        row = scored[i]
        assert report.startswith(f"({i}, {row.text}) --> ")
        assert (float(p0), float(p1), float(pred)) == (row.probability_0, row.probability_1, row.prediction)
