"""Quality classifier by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text that
resembles the good ones compresses better with the first. The normalised difference of the two
sizes, with the compressed part of the text, becomes a probability through a logistic curve that is
fitted on labelled texts which neither dictionary has seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import read_table

#: Bytes that are compressed at once, so that the dictionary matters throughout a long text.
PIECE = 1024
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    curve: np.ndarray


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def measures(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text the normalised size difference and the compressed part, with their products."""
    tools, rows = (_compressor(good), _compressor(bad)), []
    for text in texts:
        parts = _pieces(text)
        a, b = (sum(len(tool.compress(part)) for part in parts) for tool in tools)
        rows.append(((b - a) / max(a + b, 1), (a + b) / max(2 * sum(map(len, parts)), 1)))
    d, c = np.array(rows, dtype=float).reshape(-1, 2).T
    return np.column_stack([np.ones_like(d), 10 * d, c, 100 * d * d, c * c, 10 * d * c])


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", rows: int = 3000, max_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``rows`` labelled texts of each class, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored). Texts longer than
    ``max_chars`` are left out of the fit, which bounds what Spark's driver holds. Half of the texts
    build the dictionaries, the other half fits the curve.
    """
    pick = F.xxhash64(F.lit("quality"), "doc_id")
    sample = [labels.filter(F.col("quality") == k).select("doc_id", "quality").orderBy(pick, "doc_id").limit(rows) for k in (0, 1)]
    found = (docs.select("doc_id", F.col(text).alias("text")).filter(F.length("text").between(1, max_chars))
             .join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id")
             .select("text", "quality", (pick % 2 == 0).alias("builds")).orderBy("text").toPandas())
    built = []
    for k in (1, 0):
        own = found[found.builds & (found.quality == k)]
        parts = [p for t in own.text for p in _pieces(t)]
        try:
            built.append(zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes())
        except (zstandard.ZstdError, ValueError):  # too few texts to choose from: use them as they are
            built.append(b"".join(parts)[-DICTIONARY_BYTES:] or b"no text")
    rest = found[~found.builds]
    curve = fit_curve(measures(list(rest.text), *built), rest.quality.to_numpy(float))
    return QualityModel(*built, curve)


def quality_score(text: str, model: QualityModel) -> Column:
    """The probability that a text is good; 0 for null and empty texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("")
        p = 1 / (1 + np.exp(-np.clip(measures(list(texts), model.good, model.bad) @ model.curve, -30, 30)))
        return pd.Series(np.where(texts == "", 0.0, p))
    return score(F.col(text))


def held_out(key: Column, parts: int, part: int) -> Column:
    return F.crc32(key.cast("string")) % parts == part


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. Every third document, by checksum of its id, is held out
    of the fit, so labels there measure the accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    out = F.coalesce(held_out(F.col("doc_id"), 3, 1), F.lit(False))
    model = fit_quality(docs, labels.filter(~out))
    return docs.select("doc_id", out.alias("held_out"), quality_score("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
