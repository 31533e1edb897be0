"""Quality rules, with lines that many documents of one host share removed.

Lines are normalised (lower case, letters only, single blanks) and hashed, and for each host the
distinct documents that hold a line are counted; exact copies of a text count as one document. A
line above the limit is boilerplate and is removed from the text: a document of which too little is
left is rejected, as is one that fails the rules on length and repetition.

Lines are counted by hashes alone. The text moves once, to meet the hashes of its common lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import WORD, read_table, settled, text_or_empty

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of the rules to ``docs``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. A null or blank text has zero of each."""
    body = text_or_empty(text)
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.trim(x, F.lit(BLANKS))) > 0)
    trimmed = F.trim(body, F.lit(BLANKS))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    windows = F.when(F.size("_hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW)))))
    # Windows in order of their hash stand next to their copies; the places of those that have a
    # copy, in order, then cover five words each, less what they share with the next.
    order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    twice = F.filter(F.transform("_order", lambda w, i: F.when(
        (F.get("_order", i - 1)["h"] == w["h"]) | (F.get("_order", i + 1)["h"] == w["h"]), w["at"])),
        lambda at: at.isNotNull())
    cover = F.aggregate(F.sort_array("_twice"), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")),
                        lambda acc: acc["n"])
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    empty = F.array().cast("array<struct<h:bigint,at:int>>")
    return (docs
            .withColumn("_lines", lines).withColumn("_words", words)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_windows", windows)
            .withColumn("_order", F.when(some, order).otherwise(empty))
            .withColumn("_twice", twice)
            .withColumn("n_repeat_words", F.coalesce(cover, F.lit(0)).cast("long"))
            .drop("_lines", "_words", "_hashes", "_windows", "_order", "_twice"))


def line_hashes(text: Column, host: Column) -> Column:
    """A hash of the host and the normalised line for each line of a text; null for lines without a letter."""
    flat = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\n]+", " "), "\n")
    return F.transform(F.transform(flat, lambda x: F.trim(x)), lambda x: F.when(x != "", F.xxhash64(host, x)))


def text_in_host(text: Column, host: Column) -> tuple[Column, Column]:
    """96 bits that stand for a text of a host."""
    return F.xxhash64(host, text).alias("_a"), F.hash(host, text).alias("_b")


def common_lines(docs: DataFrame, host: str, text: str, min_documents: int) -> DataFrame:
    """The hashes ``_common`` of the lines above the limit, for each text of a host that has any.

    A line is above the limit if more than ``min_documents`` distinct documents of its host hold
    it, however large the host is.
    """
    body = text_or_empty(text)
    found = F.array_compact(F.array_distinct(line_hashes(body, F.col(host))))
    lines = docs.select(*text_in_host(body, F.col(host)), F.explode(found).alias("line")).distinct()
    common = lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") > min_documents).select("line")
    return settled(lines.join(common, "line").groupBy("_a", "_b").agg(F.collect_list("line").alias("_common")))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = 20,
                    max_shared: float = 0.8, min_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """Add the text measures, ``own_text``, ``base_failed``, ``shared_part`` and ``kept`` to ``docs``.

    ``own_text``: the text without the lines above the limit. ``base_failed``: fewer than
    ``min_words`` words, or more than ``max_repeated`` of them in repeated five-word windows.
    ``shared_part``: the part of the words that went with the lines. ``kept``: neither failed nor
    depleted, that is with at most ``max_shared`` of the words gone and ``min_words`` left. Null and
    blank texts fail; a null host is a host.
    """
    body, any_common = text_or_empty(text), F.col("_common").isNotNull()
    a, b = text_in_host(body, F.col(host))
    own = F.array_join(F.array_compact(F.zip_with(
        F.split(body, "\n"), line_hashes(body, F.col(host)),
        lambda line, h: F.when(~F.coalesce(F.array_contains("_common", h), F.lit(False)), line))), "\n")
    left = F.when(any_common, F.regexp_count("own_text", F.lit(WORD))).otherwise(F.col("n_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (text_measures(docs, text).withColumns({"_a": a, "_b": b})
            .join(common_lines(docs, host, text, min_documents), ["_a", "_b"], "left")
            .withColumn("own_text", F.when(any_common, own).otherwise(F.col(text)))
            .withColumn("_left", left)
            .withColumn("base_failed", failed)
            .withColumn("shared_part", F.when(any_common, 1 - F.col("_left") / F.col("n_words")).otherwise(0.0))
            .withColumn("kept", ~F.col("base_failed") & (F.col("_left") >= min_words)
                        & (F.col("n_words") - F.col("_left") <= max_shared * F.col("n_words")))
            .drop("_a", "_b", "_common", "_left"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures, the verdict of the rules and the text without common lines for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept", "shared_part",
                                        F.col("own_text").alias("text"))
