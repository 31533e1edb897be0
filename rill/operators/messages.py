"""Jobs on Kafka records: decode payloads, keep well-formed labelled records, split them into
label and text, and set aside what a training round cannot use.

All of them are projections and filters over the record table, so they pipeline into the scan
in one stage and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.records import parse_labeled_text as parse_text_expr
from rill.functions.text import decode_utf8
from rill.sources.kafka import distinct_records

TRAINING_TOPICS = ["topic-0", "topic-1"]


def decode_payload(records: DataFrame, out: str = "words",
                   keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """The record's position columns and its payload decoded as UTF-8 text in ``out``."""
    return records.select(*keep, decode_utf8(F.col("value")).alias(out))


def filter_labeled(decoded: DataFrame, col: str = "words", sep: str = ";") -> DataFrame:
    """Rows whose text is not null and holds the separator anywhere."""
    c = F.col(col)
    return decoded.filter(c.isNotNull() & (F.instr(c, sep) > 0))


def parse_labeled(filtered: DataFrame, col: str = "words", sep: str = ";",
                  keep_rest: bool = False) -> DataFrame:
    """Split ``<label><sep><text>`` into label (int), text and error ('bad_label' or null)."""
    parsed = parse_text_expr(F.col(col), sep, keep_rest)
    others = [c for c in filtered.columns if c != col]
    return filtered.select(*others, parsed["label"].alias("label"), parsed["text"].alias("text"),
                           parsed["error"].alias("error"))


def training_rows(records: DataFrame, sep: str = ";") -> DataFrame:
    """Usable training rows of labelled records: (topic, partition, offset, label, text)."""
    decoded = decode_payload(records)
    parsed = parse_labeled(filter_labeled(decoded, sep=sep), sep=sep)
    return parsed.filter(F.col("error").isNull()).drop("error")


def training_snapshot(records: DataFrame, topic: str = "topic-0") -> DataFrame:
    """The training table of one topic: distinct records, decoded, well-formed, label parsed."""
    return training_rows(distinct_records(records.filter(F.col("topic") == topic)))


def bad_records(records: DataFrame, topics: list[str] | None = None, sep: str = ";") -> DataFrame:
    """Distinct labelled-topic records a training round cannot use, with the reason.

    reason is 'null' (tombstone), 'no_separator' (payload lacks the separator, empty included) or
    'bad_label'. With ``training_rows`` it covers every distinct record exactly once.
    """
    topics = topics or TRAINING_TOPICS
    decoded = decode_payload(distinct_records(records.filter(F.col("topic").isin(topics))))
    words = F.col("words")
    label_error = parse_text_expr(words, sep)["error"]
    reason = (F.when(words.isNull(), F.lit("null"))
              .when(F.instr(words, sep) == 0, F.lit("no_separator"))
              .when(label_error.isNotNull(), F.lit("bad_label")))
    return decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def validate_labeled_docs(docs: DataFrame) -> DataFrame:
    """Enforce ``id bigint, label int, words string`` and flag rows a fit cannot use.

    A row is valid when label is 0 or 1 and words is not null; error is the first of
    'null_label', 'bad_label' and 'null_words' that applies.
    """
    typed = docs.select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label"),
                        F.col("words").cast("string").alias("words"))
    error = (F.when(F.col("label").isNull(), F.lit("null_label"))
             .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
             .when(F.col("words").isNull(), F.lit("null_words")))
    return typed.withColumn("error", error).select(
        "id", "label", "words", F.col("error").isNull().alias("valid"), "error")


def usable_labeled_docs(docs: DataFrame) -> DataFrame:
    """Training rows of a labelled document table: label 0 or 1 and words not null."""
    return docs.filter(F.col("label").isin(0, 1) & F.col("words").isNotNull())
