"""Kafka records as bounded tables and unbounded streams.

Two kinds of source give the same seven-column Kafka record schema:

- a live topic, through Spark's ``kafka`` data source (needs the connector on the classpath);
- a dump of records in that schema, stored as Parquet files in a folder, which is what offline
  jobs and tests read. A dump may hold a record more than once (redelivery), so readers remove
  copies by the record's position ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
KAFKA_COLUMNS = [f.name for f in KAFKA_SCHEMA.fields]


def _kafka_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic}


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """Everything a live topic retains, as one bounded table (Kafka batch read)."""
    return (spark.read.format("kafka").options(**_kafka_options(servers, topic))
            .option("startingOffsets", starting).option("endingOffsets", ending).load()
            .select(*KAFKA_COLUMNS))


def stream_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A live topic as an unbounded stream; new records only unless ``starting='earliest'``."""
    reader = (spark.readStream.format("kafka").options(**_kafka_options(servers, topic))
              .option("startingOffsets", starting).option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*KAFKA_COLUMNS)


def _topic_filter(topic: str | list[str] | None) -> Column | None:
    if topic is None:
        return None
    topics = [topic] if isinstance(topic, str) else list(topic)
    return F.col("topic").isin(topics)


def read_record_dump(spark: SparkSession, path: str, topic: str | list[str] | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Records of a Parquet dump in the Kafka schema, copies kept; the topic filter is pushed down."""
    reader = spark.read.schema(KAFKA_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(path)
    cond = _topic_filter(topic)
    return df if cond is None else df.filter(cond)


def stream_record_dump(spark: SparkSession, folder: str, topic: str | list[str] | None = None,
                       file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Records of a folder of Parquet dump files as a stream; each new file is read once."""
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.parquet(folder)
    cond = _topic_filter(topic)
    return df if cond is None else df.filter(cond)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record of a bounded table; copies of a record are equal, so any copy may survive.

    This is a hash aggregation over all columns with a map-side partial step, so copies collapse
    before the shuffle and nothing is sorted. For streams see ``rill.streaming.ledger``.
    """
    return records.distinct()
