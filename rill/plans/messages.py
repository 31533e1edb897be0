"""Named jobs over the Kafka record dump ``messages`` and the labelled table ``train_docs``.

Each job takes the session and the folder holding the Parquet tables and returns a DataFrame.
Jobs that must persist a side table (quarantine) write it under the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import messages as ops
from rill.session import new_work_dir
from rill.sources.files import table
from rill.sources.kafka import KAFKA_COLUMNS, distinct_records

# Every distinct record; copies of a record are equal in all columns.
DEDUPE_MESSAGES_SQL = "SELECT DISTINCT * FROM messages"

# Every distinct record of one topic.
TOPIC_SNAPSHOT_SQL = "SELECT DISTINCT * FROM messages WHERE topic = 'topic-0'"

# Validation of the labelled training table.
LOAD_LABELED_DOCS_SQL = """
SELECT id, label, words,
       coalesce(label IN (0, 1) AND words IS NOT NULL, false) AS valid,
       CASE WHEN label IS NULL THEN 'null_label'
            WHEN label NOT IN (0, 1) THEN 'bad_label'
            WHEN words IS NULL THEN 'null_words' END AS error
FROM train_docs
"""


def messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "messages").select(*KAFKA_COLUMNS)


def decode_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record's position and its payload as UTF-8 text (bad bytes become U+FFFD)."""
    return ops.decode_payload(messages(spark, sf_dir))


def dedupe_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies removed."""
    return distinct_records(messages(spark, sf_dir))


def topic_snapshot_read(spark: SparkSession, sf_dir: str, topic: str = "topic-0") -> DataFrame:
    """Everything one topic retains, as a bounded table of distinct records."""
    return distinct_records(messages(spark, sf_dir).filter(F.col("topic") == topic))


def filter_labeled(spark: SparkSession, sf_dir: str, sep: str = ";") -> DataFrame:
    """Decoded records of the labelled topics that are not null and hold the separator."""
    records = messages(spark, sf_dir).filter(F.col("topic").isin(ops.TRAINING_TOPICS))
    return ops.filter_labeled(ops.decode_payload(records), sep=sep)


def parse_labeled_text(spark: SparkSession, sf_dir: str, keep_rest: bool = False) -> DataFrame:
    """Well-formed labelled records split into an integer label and text, bad labels marked."""
    return ops.parse_labeled(filter_labeled(spark, sf_dir), keep_rest=keep_rest)


def training_snapshot(spark: SparkSession, sf_dir: str, topic: str = "topic-0") -> DataFrame:
    """The usable training rows of one labelled topic, one per distinct record."""
    return ops.training_snapshot(messages(spark, sf_dir), topic)


def bad_record_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unusable labelled-topic records with their reason, written to a quarantine table."""
    path = new_work_dir(spark, "quarantine-records")
    ops.bad_records(messages(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_labeled_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labelled training table with its schema enforced and each row marked valid or not.

    Invalid rows are also written to a quarantine table beside the other working data.
    """
    checked = ops.validate_labeled_docs(table(spark, sf_dir, "train_docs"))
    path = new_work_dir(spark, "quarantine-docs")
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(path)
    return checked
