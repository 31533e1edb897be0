"""Web archives (WARC 1.1): write captures, read records back, assemble transactions.

A capture is a request, a response and a metadata record. The request and the metadata name the
response in ``WARC-Concurrent-To``. A payload that another capture already holds is written as a
revisit record that refers to it. Archives are gzip files on the shared folder; as a record ends
with a blank line, Spark's text writer produces them with that as its line separator.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import read_table, settled, text_or_empty
from rill.session import new_work_dir

END = "\r\n"
#: Most captures in one archive file, and most bytes for pages of average length. A single task reads a file.
CAPTURES_PER_FILE, FILE_BYTES = 2000, 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = {"kind": "WARC-Type", "record_id": "WARC-Record-ID", "concurrent_to": "WARC-Concurrent-To",
           "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}
RECORD = ", ".join(f"{name} string" for name in HEADERS) + ", http_headers string, payload binary"


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of a record without its closing blank line; headers that are null are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(END))).otherwise("") for name, value in headers]
    return F.concat(F.lit("WARC/1.1" + END), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"),
                    F.lit(END + END), block)


def write_captures(pages: DataFrame, path: str, least: int = 100) -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``path``, one capture for every row.

    Of pages with equal payloads of at least ``least`` bytes, those with the smallest ``page_id`` are responses and
    the others revisit the first of them. Rows that share a ``page_id`` are captures of their own; one without an id
    is always a response. A null html is an empty payload, a null url an empty address. Only ids and digests are
    compared between pages; each payload moves once.

    Captures are named after the place of their row, so ``pages`` has to give its rows in the same order each time it
    is read, as tables in files do. Checkpoint it first if it comes out of a shuffle.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", text_or_empty("html").alias("html"),
                        F.regexp_replace(text_or_empty("url"), r"[\x00-\x20]", "").alias("url"))
    digests = settled(rows.select("row", "page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes")))
    average = digests.agg(F.avg("bytes")).first()[0] or 0
    per_file = int(max(1, min(CAPTURES_PER_FILE, FILE_BYTES / max(average, 1))))
    originals = (digests.filter((F.col("bytes") >= least) & F.col("page_id").isNotNull()).groupBy("digest")
                 .agg(F.min(F.struct("page_id", "row")).alias("original"), F.count("*").alias("n")))
    revisits = (digests.join(originals.filter("n > 1"), "digest").filter(F.col("page_id") > F.col("original.page_id"))
                .select("row", "original"))
    name = lambda kind, row, page: F.concat(F.lit(f"<urn:{kind}:"), row.cast("string"), F.lit(":"), page.cast("string"), F.lit(">"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK" + END + "Content-Type: text/html; charset=utf-8" + END + "Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END + END))
    shared = [("WARC-Date", F.lit("2026-01-01T00:00:00Z")), ("WARC-Target-URI", F.col("url"))]
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)
    response = record([("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", name("response", F.col("row"), page)), *shared,
                       ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
                       ("WARC-Refers-To", name("response", F.col("original.row"), F.col("original.page_id"))), ("WARC-Profile", F.when(again, PROFILE)),
                       ("Content-Type", F.lit("application/http;msgtype=response"))],
                      F.when(again, http).otherwise(F.concat(http, F.col("html"))))
    request = record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("request", F.col("row"), page)), *shared,
                      ("WARC-Concurrent-To", name("response", F.col("row"), page)), ("Content-Type", F.lit("application/http;msgtype=request"))],
                     F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END)))
    metadata = record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("metadata", F.col("row"), page)), *shared,
                       ("WARC-Concurrent-To", name("response", F.col("row"), page)), ("Content-Type", F.lit("application/warc-fields"))],
                      F.concat(F.lit("page: "), page, F.lit(END)))
    (rows.join(revisits, "row", "left").select(F.concat_ws(END + END, request, response, metadata).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of an archive, by their stated lengths. Broken trailing data ends the archive."""
    at = 0
    while (start := data.find(b"WARC/1.", at)) >= 0 and (stop := data.find(b"\r\n\r\n", start)) >= 0:
        fields = dict(re.findall(r"\r\n([^:\r\n]+): ?([^\r\n]*)", data[start:stop].decode("utf-8", "replace")))
        size = int(fields.get("Content-Length") or 0)
        block = data[stop + 4:stop + 4 + size]
        at = stop + 4 + size
        http, gap, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("Content-Type", "") else (b"", b"", block)
        yield (*(fields.get(name) for name in HEADERS.values()), http.decode("utf-8", "replace"), payload)


def _parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [*HEADERS, "http_headers", "payload"]
    for batch in files:
        for content in batch["content"]:
            data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
            rows, size = [], 0
            for row in parse_records(data):
                rows.append(row)
                size += len(row[-1])
                if size > 1 << 23:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(_parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit with ``request`` and ``metadata`` nested.

    Records belong to the response that they name in ``concurrent_to``; a capture without a request
    or metadata has null there, and records that name no response in the archives are left out.
    """
    main = F.col("kind").isin("response", "revisit")
    sent = F.col("payload").alias("payload")
    own = {name: F.max(F.when(main, F.col(name))).alias(name) for name in ("kind", "refers_to", "url", "payload_digest", "http_headers", "payload")}
    part = lambda kind: F.max(F.when(F.col("kind") == kind, F.struct("record_id", "http_headers", sent))).alias(
        "request" if kind == "request" else "metadata")
    sizes = F.max(F.when(main, F.octet_length("payload"))).alias("stored_bytes")
    digest = F.max(F.when(main, F.sha2("payload", 256))).alias("stored_digest")
    key = F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to"))
    return (records.withColumn("capture_id", key).groupBy("capture_id")
            .agg(*own.values(), sizes, digest, part("request"), part("metadata")).filter("kind is not null"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and report every capture with its request and metadata.

    The metadata record says which page a capture is of.
    """
    path = new_work_dir(spark, "archives")
    write_captures(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    revisit = F.col("kind") == "revisit"
    return assemble_captures(read_records(spark, path)).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"^page: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.when(revisit, F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1)).otherwise(F.col("stored_bytes").cast("string")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.col("stored_digest")).alias("payload_digest"),
        F.col("kind").alias("record_type"), F.when(revisit, F.regexp_extract("refers_to", r":(-?\d+)>$", 1).try_cast("long")).alias("refers_to"),
        "request", "metadata")
