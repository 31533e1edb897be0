"""Reshard a corpus so that the fewest bytes move.

Each old shard is cut into a fixed number of blocks by a hash of the document id. From the sizes of
the old shards and the capacities of the new ones, a minimum cost flow says how many bytes go from
where to where; staying costs nothing and moving a byte costs one. Blocks are then chosen to carry
the flows, and only the shards that gain or lose blocks are written anew.

The block table has ``BLOCKS`` rows for each old shard, whatever the size of the corpus, so it and
the solution fit on Spark's driver: half a million rows for a thousand shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heapreplace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.tables import read_table, text_or_empty
from rill.session import new_work_dir

BLOCKS = 512


def minimum_cost_flow(supply: Sequence[int], capacity: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each supply to each capacity so that the fewest leave their place.

    Staying costs nothing and any move costs one for each byte. So the cheapest paths are those that
    stay; once they are full, every path from a surplus to free room costs the same, and none that
    takes bytes back is cheaper. The flow is found in one pass over the shards. The capacities must
    hold the supplies together.
    """
    flow = {(i, i): min(pair) for i, pair in enumerate(zip(supply, capacity)) if min(pair)}
    room = [(j, size - flow.get((j, j), 0)) for j, size in enumerate(capacity) if size > flow.get((j, j), 0)]
    for i, size in enumerate(supply):
        left = size - flow.get((i, i), 0)
        while left:
            j, free = room.pop()
            flow[i, j] = min(left, free)
            left -= flow[i, j]
            if free > flow[i, j]:
                room.append((j, free - flow[i, j]))
    return flow


def choose_blocks(blocks: dict[tuple[int, int], int], capacity: Sequence[int], olds: int) -> dict[tuple[int, int], int]:
    """The new shard of each (old shard, block): its own shard as far as the flow keeps it there,
    then the largest blocks first to where most of the flow or, in the end, most room is left."""
    supply = [0] * olds
    for (old, _), size in blocks.items():
        supply[old] += size
    ways: list[dict[int, int]] = [{} for _ in range(olds)]
    for (i, j), size in minimum_cost_flow(supply, capacity).items():
        ways[i][j] = size
    room, target, rest = list(capacity), {}, []
    for (old, block), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        flow = ways[old]
        to = old if flow.get(old, 0) >= size else max(flow, key=lambda j: (flow[j], -j), default=None)
        if to is None or flow[to] < size:
            rest.append((old, block, size))
            continue
        flow[to] -= size
        room[to] -= size
        target[old, block] = to
    free = [(-size, j) for j, size in enumerate(room)]
    heapify(free)
    for old, block, size in rest:
        taken, to = free[0]
        heapreplace(free, (taken + size, to))
        target[old, block] = to
    return target


def document_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (null: none) and one for its end."""
    return (F.octet_length(text_or_empty(text)) + 1).cast("long")


def reshard(docs: DataFrame, old_shard: Column, olds: int, shares: Sequence[int], path: str, text: str = "text") -> DataFrame:
    """Place ``docs`` in new shards, with the sizes in proportion to ``shares``, and return them
    with the column ``shard``.

    ``old_shard`` is the shard from 0 to ``olds`` - 1 that holds a document now (null: 0). Documents of
    equal or null ``doc_id`` in one shard stay together. Shards that change
    are written under ``path`` as ``shard=<n>`` folders and read from there; the others are read where
    they lie. A column named ``shard`` in ``docs`` is replaced. Sizes come within one block of the shares.
    """
    old = F.coalesce(old_shard, F.lit(0)).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    docs = docs.drop("shard")
    sizes = {(r["old"], r["block"]): r["size"] for r in docs.groupBy(old.alias("old"), block.alias("block"))
             .agg(F.sum(document_bytes(text)).alias("size")).collect()}
    total = sum(sizes.values())
    bounds = [total * sum(shares[:k]) // sum(shares) for k in range(len(shares) + 1)]
    target = choose_blocks(sizes, [b - a for a, b in zip(bounds, bounds[1:])], olds)
    affected = {shard for (was, _), to in target.items() if was != to for shard in (was, to)}
    # An Arrow table becomes a local relation of known size, which Spark broadcasts while it is small.
    table = docs.sparkSession.createDataFrame(pa.table({
        "place": pa.array([i * BLOCKS + b for i, b in target], pa.int64()), "to": pa.array(target.values(), pa.int32())}))
    keyed = docs.withColumn("shard", old.cast("long") * BLOCKS + block)
    placed = keyed.join(table, keyed["shard"] == table["place"]).select(*(keyed[f"`{c}`"] for c in docs.columns), table["to"].alias("shard"))
    if not affected:
        return placed
    moved = placed.filter(F.col("shard").isin(*affected))
    moved.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    schema = placed.select(*docs.columns, "shard").schema
    written = docs.sparkSession.read.schema(schema).parquet(path)
    return written.unionByName(placed.filter(~F.col("shard").isin(*affected)))


def add_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    Rows are numbered inside each of many hashed parts of a shard, after the rows of the parts before.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    parted = rows.withColumn("_part", part)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = parted.groupBy("shard", "_part").agg(F.count("*").alias("n")).select("shard", "_part", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id")) - 1
    return (parted.withColumn("_inside", inside).join(counts, ["shard", "_part"])
            .withColumn("slot", (F.col("_before") + F.col("_inside")).cast("long")).drop("_part", "_inside", "_before"))


def by_source() -> Column:
    """The present layout: documents lie in eight shards by their source, whose sizes differ."""
    return F.pmod(F.xxhash64("source"), F.lit(8))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Move documents from shards by source to eight shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    placed = reshard(docs, by_source(), 8, [1] * 8, new_work_dir(spark, "shards"))
    rows = placed.select("doc_id", document_bytes("text").alias("size"), F.crc32(text_or_empty("text")).alias("text_crc32"), "shard")
    return add_slots(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                  F.lit(None).cast("int").alias("grown_shard"))
