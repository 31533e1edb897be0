"""Column expressions for text: payload decoding, tokens and hashed term counts."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the record formats define it: space, tab, line feed, carriage return,
# form feed and vertical tab (a Java regex character class).
WS = r"[ \t\n\r\f\x0B]"
# The same six characters, for functions that take them one by one.
WS_CHARS = " \t\n\r\f\x0B"

BUCKET_COUNT_TYPE = "array<struct<bucket:int,count:double>>"


# The sequences of two to four bytes that are valid UTF-8, with each byte as the character of its number.
UTF8_SEQUENCE = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
                 r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def decode_utf8(value: Column) -> Column:
    """Bytes to text; valid UTF-8 is kept byte for byte, each other byte becomes U+FFFD.

    Spark's own repair gives a cut-off sequence one mark for all its bytes. Texts with invalid bytes are therefore
    read as one character per byte. A sign that no byte stands for goes behind each valid sequence and in place of
    each other byte; then those behind a sequence are taken away, and the rest become marks.
    """
    text = value.cast("string")
    signed = F.regexp_replace(F.decode(value, "ISO-8859-1"), f"({UTF8_SEQUENCE})|[\x80-\xFF]", "$1\u0100")
    marked = F.regexp_replace(F.regexp_replace(signed, "([\x80-\xFF])\u0100", "$1"), "\u0100", "\xEF\xBF\xBD")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(marked, "ISO-8859-1").cast("string"))


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case, drop trailing white space, split at every single white-space character.

    Leading and inner runs of white space give empty tokens; all-white-space text gives [].
    This is Spark ML's ``Tokenizer``, so a fitted pipeline and this job tokenise alike. Null
    text gives null tokens: the tokenizer call sits inside a CASE, so a predicate the optimizer
    moves ahead of a null filter never feeds it a null.
    """
    tokens = Tokenizer(inputCol=col, outputCol=out).transform(df)
    return tokens.withColumn(out, F.when(F.col(col).isNotNull(), F.col(out)))


def hashed_term_counts(df: DataFrame, tokens: str, out: str = "counts",
                       num_features: int = 1000) -> DataFrame:
    """Token counts in ``num_features`` buckets by Spark ML's ``HashingTF`` hash.

    The bucket of a token is the Murmur3 x86 32-bit hash (seed 42) of its UTF-8 bytes, with a
    non-negative remainder. ``out`` is an array of (bucket, count) for buckets with count > 0.
    Each row is handled on its own, so the job has no shuffle.
    """
    tf = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=num_features)
    # The vector is sparse, with ascending buckets; its own entries are read, never all ``num_features`` slots.
    entries = F.arrays_zip(F.col("_sparse.indices").alias("bucket"), F.col("_sparse.values").alias("count"))
    counted = tf.transform(df).withColumn("_sparse", F.unwrap_udt("_tf")).withColumn(out, entries.cast(BUCKET_COUNT_TYPE))
    return counted.drop("_tf", "_sparse")


def legacy_buckets(tokens: Column, num_features: int = 1000) -> Column:
    """Buckets by the older Murmur3 variant, which is Spark SQL's ``hash`` with seed 42.

    That variant mixes each byte after the last whole 4-byte block on its own, sign-extended.
    """
    return F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(num_features)))


def value_counts(df: DataFrame, values: str, out: str) -> DataFrame:
    """(bucket, count) for each distinct value of an int array column, ascending, per row.

    The array is sorted; a run of equal values is one bucket and its count is the distance to
    the start of the next run. The sorted array and the run starts are materialised as columns
    first, because a lambda that names an expression re-evaluates it for every element.
    O(n log n) per row, without a shuffle.
    """
    s, st = F.col("_sorted"), F.col("_starts")
    n = F.size(s)
    df = df.withColumn("_sorted", F.array_sort(F.col(values)))
    df = df.withColumn("_starts", F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1)))))
    runs = F.transform(st, lambda b, j: F.struct(
        F.get(s, b).alias("bucket"),
        (F.coalesce(F.get(st, j + 1), n) - b).cast("double").alias("count")))
    df = df.withColumn(out, F.when(n > 0, runs).otherwise(F.array().cast(BUCKET_COUNT_TYPE)))
    return df.drop("_sorted", "_starts")


def legacy_term_counts(df: DataFrame, tokens: str, out: str = "counts",
                       num_features: int = 1000) -> DataFrame:
    """As ``hashed_term_counts``, with the older hash the first Spark releases used."""
    df = df.withColumn("_buckets", legacy_buckets(F.col(tokens), num_features))
    return value_counts(df, "_buckets", out).drop("_buckets")
