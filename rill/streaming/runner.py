"""Running streaming queries and writing micro-batches idempotently.

A micro-batch handler writes its output to ``<out>/batch_id=<n>`` with overwrite. When a query
restarts from its checkpoint and replays batch n, the replay replaces that folder instead of
adding to it, so the output holds every input row exactly once. Readers see the output as one
table partitioned by ``batch_id``; a folder appears only when its write job has committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: The setting for the most tasks that look up the files of a micro-batch. By default each of up to 10,000 files has its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

LIMIT_REACHED = "the run has handled the number of micro-batches that it was given"

BatchFn = Callable[[DataFrame, int], DataFrame | None]


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def batch_writer(out_dir: str, fn: BatchFn) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: apply ``fn`` to the batch and write its result, if any."""
    def handle(df: DataFrame, batch_id: int) -> None:
        result = fn(df, batch_id)
        if result is not None:
            write_batch(result, out_dir, batch_id)
    return handle


def read_batches(spark: SparkSession, out_dir: str, schema: str | StructType | None = None) -> DataFrame:
    """The committed output of all micro-batches, with ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(out_dir)


def write_stream(sdf: DataFrame, format: str = "console", checkpoint: str | None = None,
                 path: str | None = None, query_name: str | None = None, num_rows: int = 20,
                 mode: str = "append") -> DataStreamWriter:
    """A stream writer for the console, Parquet or memory sinks, with a checkpoint when given.

    The console sink prints ``num_rows`` rows of each micro-batch, truncated; Parquet is the
    exactly-once file sink; memory keeps the rows in a table named ``query_name`` (tests only).
    """
    writer = sdf.writeStream.format(format).outputMode(mode)
    if format == "console":
        writer = writer.option("numRows", str(num_rows)).option("truncate", "true")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def up_to(handle: Callable[[DataFrame, int], None], batches: int | None) -> Callable[[DataFrame, int], None]:
    """``handle``, but for an end of the run before micro-batch ``batches``, if given.

    That micro-batch is planned and not handled, so the next run on the same checkpoint begins with it.
    """
    def limited(df: DataFrame, batch_id: int) -> None:
        if batches is not None and batch_id >= batches:
            raise RuntimeError(LIMIT_REACHED)
        handle(df, batch_id)
    return limited


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    A limit set with ``up_to`` ends the run earlier. Meanwhile the session looks up files in a few tasks per core.
    """
    spark = SparkSession.active()
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    except StreamingQueryException as error:
        if LIMIT_REACHED not in str(error):
            raise
        return query
    finally:
        spark.conf.set(LISTING_TASKS, before)
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def run_side_by_side(writers: list[DataStreamWriter]) -> None:
    """``run_available`` for several queries at once. If one fails, the others are stopped and its error is raised."""
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_stream(writer: DataStreamWriter, every: str = "5 seconds", timeout_s: float | None = None,
               until_caught_up: bool = False) -> StreamingQuery:
    """Run with a processing-time trigger until stopped, until ``timeout_s`` passes, or (with
    ``until_caught_up``) until everything present at the start has been processed."""
    query = writer.trigger(processingTime=every).start()
    try:
        if until_caught_up:
            query.processAllAvailable()
        elif timeout_s is not None:
            query.awaitTermination(timeout_s)
        else:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def wait_seconds(query: StreamingQuery, seconds: float) -> None:
    """Let a running query serve for ``seconds`` (or until it ends)."""
    deadline = time.monotonic() + seconds
    while query.isActive and time.monotonic() < deadline:
        query.awaitTermination(min(1.0, max(0.0, deadline - time.monotonic())))
