"""Scoring streams of point lines with fitted models, one file per micro-batch.

Line numbers need the whole micro-batch (see ``rill.sources.files.number_lines``), and some
Spark ML models (one-vs-rest) cannot transform a streaming DataFrame, so scoring runs inside
``foreachBatch`` on the bounded batch and writes ``<out>/batch_id=<n>`` idempotently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import with_labeled_point
from rill.operators.regression import linear_prediction
from rill.sources.files import number_lines, number_lines_of_file, stream_lines
from rill.streaming.runner import batch_writer, read_batches, run_side_by_side


@dataclass(frozen=True)
class PointScorer:
    """``score`` maps the labelled points of a batch, with ``dim`` coordinates each, to the rows to keep."""

    dim: int
    score: Callable[[DataFrame], DataFrame]


def score_line_stream(spark: SparkSession, folder: str | list[str], out_dir: str, checkpoint: str,
                      scorer: PointScorer, schema: str,
                      max_files: int = 1) -> DataFrame:
    """Stream a folder of point files, number the lines and score the valid points of each batch.

    The lines are parsed in the stream itself, whose plan is analysed once. Analysing the parser in every micro-batch
    would take longer than parsing a small file.

    The score of a line depends on no other file. So files that are dealt over several folders are read by one stream
    per folder, all at once, which hides the fixed cost of their micro-batches. A restart needs the same folders in
    the same order.
    """
    number = number_lines_of_file if max_files == 1 else number_lines

    def handle(df: DataFrame, batch_id: int) -> DataFrame:
        return scorer.score(number(df).filter(F.col("error").isNull()))

    folders = {"": folder} if isinstance(folder, str) else {f"/stream={i}": path for i, path in enumerate(folder)}
    run_side_by_side([with_labeled_point(stream_lines(spark, path, max_files), "value", scorer.dim).drop("value").writeStream
                      .foreachBatch(batch_writer(f"{out_dir}{part}", handle))
                      .option("checkpointLocation", f"{checkpoint}{part}") for part, path in folders.items()])
    return read_batches(spark, out_dir, schema + ", batch_id bigint")


def linear_scorer(coefficients: list[float], intercept: float, dim: int) -> PointScorer:
    """(file, line, y, prediction) for the valid labelled points of a batch."""
    def score(points: DataFrame) -> DataFrame:
        return points.select("file", "line", F.col("label").alias("y"),
                             linear_prediction(F.col("features"), coefficients, intercept).alias("prediction"))
    return PointScorer(dim, score)


def one_vs_rest_sql(model, features: str = "features") -> str:
    """SQL for the label of a fitted one-vs-rest model of binary logistic regressions.

    Each class's margin is w.x + b with its model's coefficients, summed in coordinate order;
    the prediction is the class of the largest margin, the lowest class on ties, as the
    one-vs-rest model predicts. One projection replaces one pass over the data per class.
    """
    cands = []
    for k, sub in enumerate(model.models):
        terms = [f"{features}[{i}] * {float(w)!r}D" for i, w in enumerate(sub.coefficients.toArray())]
        margin = f"(({' + '.join(terms)}) + {float(sub.intercept)!r}D)" if terms else f"{float(sub.intercept)!r}D"
        cands.append(f"named_struct('m', -{margin}, 'k', {k})")
    return f"CAST(array_min(array({', '.join(cands)})).k AS DOUBLE)"


def one_vs_rest_scorer(model, dim: int) -> PointScorer:
    """(file, line, label, prediction) of a one-vs-rest model for the valid labelled lines."""
    label_sql = one_vs_rest_sql(model)

    def score(points: DataFrame) -> DataFrame:
        return points.select("file", "line", "label", F.expr(label_sql).alias("prediction"))
    return PointScorer(dim, score)


def classifier_scorer(model, dim: int) -> PointScorer:
    """(file, line, label, prediction) of a Spark ML classifier on vector column ``vec``."""
    def score(points: DataFrame) -> DataFrame:
        vectors = points.withColumn("vec", array_to_vector("features"))
        return model.transform(vectors).select("file", "line", "label", "prediction")
    return PointScorer(dim, score)
