"""File streams: exact line numbers, restart without repeats, online SGD, per-batch reports."""

from __future__ import annotations

import math
import os

import pytest

from rill.sources.files import in_parts, number_lines, number_lines_of_file, read_lines, stream_lines
from rill.streaming import runner
from rill.streaming.scoring import linear_scorer, score_line_stream
from rill.streaming.sgd import train_linear_stream


def write(folder, name, lines, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (stamp, stamp))


def test_line_numbers_across_blocks(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 7) for i in range(400)] + ["", "  ", "line 3 x"]
    write(scratch, "big.txt", lines, 1_700_000_000)
    write(scratch, "small.txt", ["a", "", "a"], 1_700_000_100)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        raw = read_lines(spark, scratch)
        assert raw.select("_block").distinct().count() > 5
        got = {(r.file, r.line): r.value for r in number_lines(raw).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = {("big.txt", i + 1): v for i, v in enumerate(lines)}
    want.update({("small.txt", 1): "a", ("small.txt", 2): "", ("small.txt", 3): "a"})
    assert got == want


@pytest.mark.parametrize("split", ["64", "1000000"])
def test_lines_of_one_file_are_numbered_in_one_or_several_tasks(spark, scratch, split):
    lines = [f"line {i}" for i in range(60)] + ["", "line 3"]
    write(scratch, "a.txt", lines, 1_700_000_000)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in zip(keys, (split, "0" if split == "64" else "1000000")):
        spark.conf.set(k, v)
    try:
        raw = read_lines(spark, scratch)
        assert (raw.rdd.getNumPartitions() == 1) == (split != "64")
        got = number_lines_of_file(raw).select("line", "value").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == list(enumerate(lines, 1))


def test_files_of_several_folders_are_scored_side_by_side(spark, scratch):
    folders = [f"{scratch}/in{i}" for i in range(3)]
    def add(k):
        write(folders[k % 3], f"r{k}.txt", ["", f"({k}, [{k},1])", "junk", f"{k},2 {k}"], 1_700_000_000 + k)
    def run():
        scored = score_line_stream(spark, folders, f"{scratch}/out", f"{scratch}/ck", linear_scorer([2.0, 1.0], 0.5, 2),
                                   "file string, line int, y double, prediction double")
        assert {r.n for r in scored.groupBy("stream", "batch_id").agg({"file": "count"}).toDF("s", "b", "n").collect()} == {2}
        return sorted((r.file, r.line, r.y, r.prediction) for r in scored.collect())
    want = lambda n: sorted(row for k in range(n) for row in ((f"r{k}.txt", 2, k, 2.0 * k + 1.5), (f"r{k}.txt", 4, k, k + 4.5)))
    for k in range(5):
        add(k)
    assert run() == want(5)
    add(5)
    add(6)
    assert run() == want(7)


def test_rows_are_dealt_to_bounded_partitions(spark):
    parts = lambda n: in_parts(spark.range(n).coalesce(1), 20).rdd.glom().map(len).collect()
    assert parts(20) == [20]
    assert sum(parts(90)) == 90 and len(parts(90)) == 5 and max(parts(90)) < 30


def brute_sgd(batches, dim):
    w = [0.0] * dim
    out = []
    for pts in batches:
        if pts:
            for t in range(1, 51):
                grad = [0.0] * dim
                for y, x in pts:
                    r = sum(a * b for a, b in zip(w, x)) - y
                    grad = [g + r * xi for g, xi in zip(grad, x)]
                new = [wi - 0.1 / math.sqrt(t) * g / len(pts) for wi, g in zip(w, grad)]
                step = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
                w = new
                if step < 0.001 * max(math.sqrt(sum(a * a for a in w)), 1.0):
                    break
        out.append(list(w))
    return out


def test_online_linear_sgd_stream_matches_brute_force(spark, scratch):
    import random
    rnd = random.Random(2)
    batches = []
    for k in range(3):
        pts = []
        for _ in range(15):
            x = [rnd.gauss(0, 1) for _ in range(4)]
            pts.append((1.5 * x[0] - 0.5 * x[1] + 2 * x[3] + rnd.gauss(0, 0.1), x))
        lines = [f"({y!r}, [" + ",".join(repr(v) for v in x) + "])" for y, x in pts] + ["junk", "", "1,2 3"]
        write(f"{scratch}/reg", f"r{k}.txt", lines, 1_700_000_000 + k)
        batches.append(pts)
    got = train_linear_stream(spark, f"{scratch}/reg", f"{scratch}/s", f"{scratch}/c").orderBy("batch_id").collect()
    want = brute_sgd(batches, 4)
    assert len(got) == 3
    for r, w in zip(got, want):
        assert r.weights == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_stream_writer_sinks_and_inline_rows(spark, scratch):
    from rill.sources.inline import from_rows
    from rill.sources.files import stream_lines
    from rill.streaming.runner import run_available, write_stream
    rows = from_rows(spark, [(1, 0, "a b"), (1, 1, "Vantix")], "id long, label int, words string")
    assert rows.schema.simpleString() == "struct<id:bigint,label:int,words:string>"
    write(f"{scratch}/in", "x.txt", ["one", "two"], 1_700_000_000)
    lines = stream_lines(spark, f"{scratch}/in").select("file", "value")
    run_available(write_stream(lines, "memory", checkpoint=f"{scratch}/ck1", query_name="rill_lines"))
    assert sorted(r.value for r in spark.table("rill_lines").collect()) == ["one", "two"]
    run_available(write_stream(lines, "parquet", checkpoint=f"{scratch}/ck2", path=f"{scratch}/pq"))
    run_available(write_stream(lines, "parquet", checkpoint=f"{scratch}/ck2", path=f"{scratch}/pq"))
    assert spark.read.parquet(f"{scratch}/pq").count() == 2
    run_available(write_stream(lines, "console", checkpoint=f"{scratch}/ck3", num_rows=12))


def test_files_of_a_micro_batch_are_looked_up_in_few_tasks(spark, scratch):
    for i in range(3):
        with open(f"{scratch}/{i}.txt", "w") as f:
            f.write("a\n")
    before, seen = spark.conf.get(runner.LISTING_TASKS), []
    lines = stream_lines(spark, scratch)
    runner.run_available(lines.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").foreachBatch(
        lambda df, batch_id: seen.append((df.count(), int(spark.conf.get(runner.LISTING_TASKS))))))
    assert seen == [(3, 4 * spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(runner.LISTING_TASKS) == before
