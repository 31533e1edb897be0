"""Text lines from files, batch or streamed, with their file name and 1-based line number.

The text source yields one row per line but no line number. A file can be split into several
blocks read by different tasks, so the number is rebuilt from the file metadata: each block
knows its start offset, and rows of one block arrive contiguously inside one task. The line
number is the row's position in its block plus the line counts of the earlier blocks of the same
file. That needs one small aggregation per (file, block), never a shuffle of the lines' text,
and no file has to fit in one row or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over all cores when the scan yields fewer splits than cores.

    A table stored as one row group is read by one task; CPU-heavy work after the scan (parsing,
    tokenising, hashing) would then use one core. Large inputs already have many splits, and for
    them this is a no-op, so no shuffle is added where the scan is parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_parts(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in at least as many partitions as it takes to hold about ``rows`` rows each.

    For work that keeps a partition in memory in a far larger form than it is stored in.
    """
    parts = -(-df.count() // rows)
    return df.repartition(parts) if df.rdd.getNumPartitions() < parts else df


def _with_source_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of the text files under ``path``: file, file_time and value, not numbered yet."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _with_source_columns(reader.load(path))


def stream_lines(spark: SparkSession, path: str, max_files: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """New text files of a folder as a stream of lines, oldest modification time first.

    Files present at the start are read too, and a checkpointed query reads each file once.
    ``max_files`` caps the files per micro-batch (1 gives one file per batch).
    """
    # Files are taken in modification-time order however old they are, so no age limit applies.
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _with_source_columns(reader.load(path))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as a stream; the socket source cannot replay after a failure."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load())


def number_lines_of_file(lines: DataFrame) -> DataFrame:
    """``number_lines`` for lines of one file, as a micro-batch of one file has them.

    If one task reads the whole file, as with any file of up to one split, the place of a row in the task gives its
    number, and no other pass over the lines is needed.
    """
    if lines.rdd.getNumPartitions() > 1:
        return number_lines(lines)
    return lines.withColumn("line", (F.monotonically_increasing_id() + 1).cast("int")).drop("_block")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line`` number within each file to rows from ``read_lines``.

    Works on a bounded DataFrame, including a micro-batch inside ``foreachBatch``. The row ids
    are recomputed identically by both uses of ``tagged``, because a file scan splits and
    orders its input the same way each time. The block table has one row per file split (128 MB
    by default), so Spark broadcasts it as
    long as its size allows, and the text stays where it is.
    """
    tagged = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = tagged.groupBy("file", "_block").agg(F.min("_row").alias("_first"),
                                                  F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n"))
    numbered = tagged.join(blocks, ["file", "_block"]).withColumn(
        "line", (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int"))
    return numbered.drop("_row", "_first", "_n", "_before", "_block")
