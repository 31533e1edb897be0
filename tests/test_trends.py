"""The hourly trend and the account table against plain Python over the scored stream, with late copies and replays."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from rill.plans import messages, text, topics
from rill.streaming.ledger import OffsetLedger
from rill.streaming.serving import score_records
from rill.streaming.trends import AccountTable, PredictionTrend


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    """(model, records, rows): a model, the topic with its copies, and every distinct scored record."""
    folder = f"{data_dir}/sf0.001"
    model = text.fit_app_model(spark, folder)
    records = messages.messages(spark, folder).filter("topic = 'input'").cache()
    keep = ("key", "timestamp", "partition", "offset")
    return model, records, score_records(model, records.distinct(), keep=keep).collect()


def feed(spark, scratch, records, handle):
    """Three micro-batches in no order of time, the second one replayed, the last one all copies."""
    ledger = OffsetLedger(spark, f"{scratch}/offsets")
    parts = [records.filter(F.col("offset") % 3 == 0), records.filter(F.col("offset") % 3 > 0), records]
    for batch_id, part in enumerate(parts):
        for _ in range(2 if batch_id == 1 else 1):
            ledger.pass_on(part, batch_id, handle)


def test_trend_counts_each_record_in_its_hour(spark, scratch, scored):
    model, records, rows = scored
    trend = PredictionTrend(spark, f"{scratch}/trend", model)
    feed(spark, scratch, records, trend.add)
    want = defaultdict(list)
    for r in rows:
        want[r.timestamp.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {r.hour: r for r in trend.hours().collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for hour, of in want.items():
        assert (got[hour].n, got[hour].n_positive) == (len(of), sum(r.prediction for r in of))
        assert got[hour].mean_probability == pytest.approx(sum(r.probability for r in of) / len(of))


def test_accounts_keep_their_newest_record(spark, scratch, scored):
    model, records, rows = scored
    accounts = AccountTable(spark, f"{scratch}/accounts", model)
    feed(spark, scratch, records, accounts.update)
    want = {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.key is not None:
            want[bytes(r.key)] = (r.partition, r.offset, r.timestamp, r.words, r.prediction)
    got = {bytes(r.key): (r.partition, r.offset, r.timestamp, r.words, r.prediction) for r in accounts.newest().collect()}
    assert got == want and len(got) > 20


def test_jobs_agree_with_the_scored_stream(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = topics.score_stream(spark, folder).count()
    assert topics.prediction_trend(spark, folder).agg(F.sum("n")).first()[0] == n
    ranges = topics.topic_offset_ledger(spark, folder).select(
        F.sum(F.expr("last_offset - first_offset + 1")), F.sum("n_copies")).first()
    assert tuple(ranges) == (messages.dedupe_messages(spark, folder).count(),
                             messages.messages(spark, folder).count() - messages.dedupe_messages(spark, folder).count())
    assert topics.account_latest_prediction(spark, folder).count() == messages.messages(spark, folder).filter(
        "topic = 'input' and value is not null").agg(F.count_distinct("key")).first()[0]


def test_ledger_equals_its_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{data_dir}/odd/messages.parquet')")
    got = topics.topic_offset_ledger(spark, f"{data_dir}/odd").collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(topics.TOPIC_OFFSET_LEDGER_SQL).fetchall())
