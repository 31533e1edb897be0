"""Every record of a topic once, however late its copies come.

What was seen is kept as ranges of offsets, so the memory grows with the gaps between offsets and not
with the records. A micro-batch is compared with the ranges in blocks of offsets: a block needs the
ranges that start in it and, from the blocks before it, only how far their ranges reach. So a busy
partition of a topic is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rill.sources.kafka import KAFKA_COLUMNS, RECORD_KEY
from rill.streaming.state import StateTable

RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, n_copies bigint"
PLACE = ["topic", "partition"]
#: Offsets that one task looks at together.
BLOCK = 1 << 20


def _with_reach(rows: DataFrame, at: str, end: str) -> DataFrame:
    """Add ``_block``, the block of offset ``at``, and ``_reach``, the largest ``end`` in earlier blocks."""
    rows = rows.withColumn("_block", F.floor(F.col(at) / BLOCK))
    earlier = Window.partitionBy(*PLACE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*PLACE, "_block").agg(F.max(end).alias("_end"))
    return rows.join(blocks.select(*PLACE, "_block", F.max("_end").over(earlier).alias("_reach")), [*PLACE, "_block"])


def seen_offsets(offsets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Those of the distinct ``offsets`` that lie in one of the ranges."""
    # While nothing was seen, this join tells Spark that there is nothing to compute.
    offsets = offsets.join(ranges.select(*PLACE).distinct(), PLACE, "left_semi")
    known = ranges.select(*PLACE, F.col("first_offset").alias("offset"), F.col("last_offset").alias("_last"))
    rows = _with_reach(offsets.unionByName(known, allowMissingColumns=True), "offset", "_last")
    until = Window.partitionBy(*PLACE, "_block").orderBy("offset", F.col("_last").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_until", F.greatest(F.max("_last").over(until), "_reach"))
            .filter("_last is null and offset <= _until").select(*RECORD_KEY))


def unbroken_runs(offsets: DataFrame) -> DataFrame:
    """Distinct ``offsets`` with ``n_copies`` as ranges, none of which reaches beyond a block."""
    block = F.floor(F.col("offset") / BLOCK)
    place = F.row_number().over(Window.partitionBy(*PLACE, "_block").orderBy("offset"))
    return (offsets.withColumn("_block", block).withColumn("_run", F.col("offset") - place).groupBy(*PLACE, "_block", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("n_copies").alias("n_copies"))
            .drop("_block", "_run"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch made into one, with their copies added up."""
    rows = _with_reach(ranges, "first_offset", "last_offset")
    before = Window.partitionBy(*PLACE, "_block").orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.max("last_offset").over(before), "_reach")
    rows = rows.withColumn("_head", F.when(reach.isNull() | (F.col("first_offset") > reach + 1), F.col("first_offset")))
    # A range without a head of its own belongs to the last head before it, in its block or an earlier one.
    earlier = Window.partitionBy(*PLACE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    heads = rows.groupBy(*PLACE, "_block").agg(F.max("_head").alias("_last_head"))
    heads = heads.select(*PLACE, "_block", F.max("_last_head").over(earlier).alias("_earlier_head"))
    rows = rows.withColumn("_own_head", F.max("_head").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.join(heads, [*PLACE, "_block"]).withColumn("_head", F.coalesce("_own_head", "_earlier_head"))
    return (rows.groupBy(*PLACE, "_head").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                              F.sum("n_copies").alias("n_copies")).drop("_head"))


class OffsetLedger:
    """The offsets that a stream has passed on, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.state = StateTable(spark, root, RANGES)

    def pass_on(self, records: DataFrame, batch_id: int, handle: Callable[[DataFrame, int], None]) -> None:
        """Give ``handle`` the records of a micro-batch that none before it had, then enter them."""
        known = self.state.before(batch_id)
        others = [c for c in records.columns if c not in RECORD_KEY]
        distinct = (records.groupBy(*RECORD_KEY).agg(F.first(F.struct(*others)).alias("_rest"), F.count("*").alias("_received"))
                    .select(*RECORD_KEY, "_rest.*", "_received").persist())
        seen = seen_offsets(distinct.select(*RECORD_KEY), known).persist()
        copies = F.col("_received") - F.when(F.col("_seen"), 0).otherwise(1)
        received = distinct.join(seen.withColumn("_seen", F.lit(True)), RECORD_KEY, "left").select(*RECORD_KEY, copies.alias("n_copies"))
        # Merging reads the ranges several times.
        ranges = known.unionByName(unbroken_runs(received)).persist()
        try:
            handle(distinct.join(seen, RECORD_KEY, "left_anti").select(*records.columns), batch_id)
            self.state.write(merged_ranges(ranges), batch_id)
        finally:
            ranges.unpersist()
            seen.unpersist()
            distinct.unpersist()

    def ranges(self) -> DataFrame:
        """The unbroken ranges of offsets seen so far, with the number of copies received in each."""
        return self.state.newest()


def write_each_once(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that gives ``handle`` each record of a topic stream once, in micro-batches.

    The ledger lies beside the checkpoint and belongs to it. ``handle`` must replace what it wrote for a
    batch id, since a batch is replayed if the job stops before it is entered.
    """
    checkpoint = checkpoint.rstrip("/")
    ledger = OffsetLedger(stream.sparkSession, f"{checkpoint}-offsets")
    return (stream.select(*KAFKA_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda records, batch_id: ledger.pass_on(records, batch_id, handle)))
