"""The offset ledger against plain sets, over micro-batches with late copies, gaps and a replay."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rill.sources.kafka import KAFKA_SCHEMA
from rill.streaming import ledger as L


def record(topic, partition, offset):
    return (None, str(offset).encode() if offset % 5 else None, topic, partition, offset, None, 0)


def plain_ranges(received):
    out, counts = [], Counter(received)
    for topic, partition, offset in sorted(counts):
        last = out[-1] if out else None
        extra = counts[topic, partition, offset] - 1
        if last and last[:2] == [topic, partition] and last[3] == offset - 1:
            last[3], last[4] = offset, last[4] + extra
        else:
            out.append([topic, partition, offset, offset, extra])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_each_record_passes_once(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(L, "BLOCK", block)
    rng = random.Random(block)
    places = [(t, p) for t in ("a", "A", "a ") for p in (0, 1)]
    received, passed = [], {}
    ledger = L.OffsetLedger(spark, scratch)
    for batch_id in range(5):
        keys = [(*rng.choice(places), rng.randrange(10 * batch_id, 10 * batch_id + 25)) for _ in range(60)]
        keys += rng.choices(received, k=15) if received else []
        frame = spark.createDataFrame([record(*k) for k in keys], KAFKA_SCHEMA)

        def keep(fresh, at):
            passed[at] = [(r.topic, r.partition, r.offset) for r in fresh.collect()]
            assert all(bytes(r.value or b"") == (str(r.offset).encode() if r.offset % 5 else b"") for r in fresh.collect())
        for _ in range(2 if batch_id == 3 else 1):
            ledger.pass_on(frame, batch_id, keep)
        received += keys
        assert sorted(tuple(r) for r in ledger.ranges().collect()) == plain_ranges(received)
    everything = [k for keys in passed.values() for k in keys]
    assert sorted(everything) == sorted(set(received))


def test_an_unused_ledger_is_empty(spark, scratch):
    assert L.OffsetLedger(spark, scratch).ranges().count() == 0
