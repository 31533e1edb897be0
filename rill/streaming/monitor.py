"""Online linear regression that is tested on every file before it learns from it.

Each file of labelled points is predicted with the weights left by the files before it and, for comparison, with
those reached after the first file that had valid points. A micro-batch may hold any number of files: one pass
reduces each to its sums of squares, the descents run on those, and a second pass writes all predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.points import valid_labeled_points
from rill.operators.regression import sgd_least_squares_step, squared_loss_stats
from rill.sources.files import number_lines, stream_lines
from rill.streaming.runner import batch_path, read_batches, run_available, write_batch

WEIGHTS = "place bigint, file string, before array<double>, after array<double>, fixed array<double>"
PREDICTED = "place bigint, file string, line int, y double, prediction double, fixed_prediction double"


def dot(weights: str) -> Column:
    """The inner product of ``features`` and a weight column, null without weights."""
    return F.aggregate(F.zip_with("features", weights, lambda x, w: x * w), F.lit(0.0), lambda s, v: s + v)


def monitor_regression(spark: SparkSession, folder: str, root: str, dim: int = 4, max_files: int | None = None) -> DataFrame:
    """(batch_id, file, n, rmse, fixed_rmse) for every file of ``folder``, in order of time and name.

    ``n`` counts the valid lines; the errors are null without any, and ``fixed_rmse`` up to and including the first
    file that has some. Every prediction is kept under ``root``, with the weights around each file.
    """
    def state_before(batch_id: int) -> tuple[int, list[float], list[float] | None]:
        if batch_id == 0:
            return 0, [0.0] * dim, None
        last = spark.read.schema(WEIGHTS).parquet(batch_path(f"{root}/weights", batch_id - 1)).orderBy(F.desc("place")).first()
        return last.place + 1, list(last.after), last.fixed and list(last.fixed)

    def handle(lines: DataFrame, batch_id: int) -> None:
        times = lines.groupBy("file").agg(F.min("file_time").alias("time")).collect()
        points = valid_labeled_points(number_lines(lines), dim).persist()
        try:
            stats = {r.file: r for r in squared_loss_stats(points, dim, by=["file"]).collect()}
            place, weights, fixed = state_before(batch_id)
            rows = []
            for file in [r.file for r in sorted(times, key=lambda r: (r.time, r.file))]:
                before, known = weights, fixed
                if file in stats:
                    weights = sgd_least_squares_step(weights, stats[file].n, list(stats[file].xtx), list(stats[file].xty))
                    fixed = fixed or weights
                rows.append((place, file, before, weights, known, fixed))
                place += 1
            used = spark.createDataFrame(rows, "place bigint, file string, before array<double>, after array<double>, known array<double>, fixed array<double>")
            predicted = points.join(used, "file").select("place", "file", "line", F.col("label").alias("y"), dot("before").alias("prediction"),
                                                         dot("known").alias("fixed_prediction"))
            write_batch(predicted, f"{root}/predictions", batch_id)
            write_batch(used.drop("known").coalesce(1), f"{root}/weights", batch_id)
        finally:
            points.unpersist()

    run_available(stream_lines(spark, folder, max_files).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint"))

    def root_mean_square(prediction: str) -> Column:
        return F.sqrt(F.avg((F.col("y") - F.col(prediction)) * (F.col("y") - F.col(prediction))))
    errors = read_batches(spark, f"{root}/predictions", PREDICTED).groupBy("place").agg(
        F.count("*").alias("n"), root_mean_square("prediction").alias("rmse"), root_mean_square("fixed_prediction").alias("fixed_rmse"))
    return (read_batches(spark, f"{root}/weights", WEIGHTS).join(errors, "place", "left")
            .select(F.col("place").alias("batch_id"), "file", F.coalesce("n", F.lit(0)).alias("n"), "rmse", "fixed_rmse"))
