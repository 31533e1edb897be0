"""Kafka record jobs against brute-force Python over the odd table (nulls, copies, bad bytes)."""

from __future__ import annotations

import random
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rill.functions.text import decode_utf8
from rill.operators import messages as ops
from rill.plans import messages as plans
from rill.sources.kafka import distinct_records


def raw(data_dir):
    return pq.read_table(f"{data_dir}/odd/messages.parquet").to_pylist()


def test_decode_matches_python(spark, data_dir):
    rows = raw(data_dir)
    got = plans.decode_payload(spark, f"{data_dir}/odd").collect()
    assert len(got) == len(rows)
    want = sorted((r["topic"], r["partition"], r["offset"],
                   None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in rows)
    assert sorted(tuple(r) for r in got) == want


def test_each_invalid_byte_gets_a_mark(spark):
    def plain(data):
        out = ""
        while data:
            size = next((n for n in (1, 2, 3, 4) if valid(data[:n])), None)
            out, data = (out + data[:size].decode(), data[size:]) if size else (out + "\ufffd", data[1:])
        return out

    def valid(part):
        try:
            return len(part.decode()) == 1
        except UnicodeDecodeError:
            return False
    rng = random.Random(2)
    cases = [b"\xe2\x82", b"\xe2\x82\xe2\x82\xac\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc0\xaf", "a é€😀\ufffdĀ".encode(), b"", b"\xff\xfe$1\\1",
             "é".encode() * 20000 + b"\xff"]
    cases += [bytes(rng.choice([0x41, 0x80, 0x82, 0xA0, 0xAC, 0xC3, 0xE2, 0xED, 0xF0, 0x9F, 0xFF]) for _ in range(12)) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(cases)) + [(-1, None)], "id int, value binary").select("id", decode_utf8(F.col("value")).alias("text")).collect()
    assert {r.id: r.text for r in rows} == {i: plain(c) for i, c in enumerate(cases)} | {-1: None}


def test_dedupe_is_idempotent_and_exact(spark, data_dir):
    folder = f"{data_dir}/odd"
    once = plans.dedupe_messages(spark, folder)
    keys = {(r["topic"], r["partition"], r["offset"]) for r in raw(data_dir)}
    assert once.count() == len(keys)
    assert distinct_records(once).count() == len(keys)


def test_training_rows_and_quarantine_cover_every_record(spark, data_dir):
    folder = f"{data_dir}/odd"
    records = plans.messages(spark, folder)
    good = ops.training_rows(distinct_records(records.filter(F.col("topic").isin(ops.TRAINING_TOPICS))))
    bad = ops.bad_records(records)
    distinct = {(r["topic"], r["partition"], r["offset"]) for r in raw(data_dir)
                if r["topic"] in ("topic-0", "topic-1")}
    good_keys = [tuple(r) for r in good.select("topic", "partition", "offset").collect()]
    bad_keys = [tuple(r) for r in bad.select("topic", "partition", "offset").collect()]
    assert len(good_keys) + len(bad_keys) == len(distinct)
    assert set(good_keys) | set(bad_keys) == distinct
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null", "no_separator", "bad_label"}
    assert good.filter("label < 0 or label is null").count() == 0


def test_filter_keeps_separator_rows_only(spark):
    # Made-up payloads for the test.
    rows = [("topic-0", 0, i, v) for i, v in enumerate([b"1;a", b";", b"1;", b"", None, b"==========", b"0;x;y"])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    kept = ops.filter_labeled(ops.decode_payload(df))
    assert sorted(r.words for r in kept.collect()) == sorted(["1;a", ";", "1;", "0;x;y"])


def test_labeled_docs_validation(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, None, "b"), (2, 2, "c"), (3, 0, None), (4, None, None),
                                (5, 0, "  ")], "id long, label int, words string")
    got = [(r.valid, r.error) for r in ops.validate_labeled_docs(df).orderBy("id", "words").collect()]
    assert got == [(True, None), (False, "null_label"), (False, "bad_label"), (False, "null_words"),
                   (False, "null_label"), (True, None)]
