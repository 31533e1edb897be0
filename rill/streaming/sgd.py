"""Online linear regression by gradient descent on a stream of labelled-point files.

Each micro-batch is reduced to the sufficient statistics of the squared loss (n, X'X, X'y) in one
aggregation; the driver runs the descent on those sums, starting from the previous batch's
weights with the step counter reset. Weights are written to ``<state>/batch_id=<n>``; a replayed
batch starts again from batch n - 1, so a restart does not apply a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rill.operators.points import valid_labeled_points
from rill.operators.regression import sgd_least_squares_step, squared_loss_stats
from rill.sources.files import stream_lines
from rill.streaming.runner import batch_path, read_batches, run_available, write_batch

WEIGHTS_SCHEMA = "file string, weights array<double>"


def train_linear_stream(spark: SparkSession, folder: str, state_dir: str, checkpoint: str,
                        dim: int = 4, max_files: int = 1) -> DataFrame:
    """Weights after every micro-batch (one file each by default): batch_id, file, weights."""
    last: dict[int, list[float]] = {}

    def weights_before(batch_id: int) -> list[float]:
        if batch_id == 0:
            return [0.0] * dim
        if batch_id - 1 in last:
            return last[batch_id - 1]
        try:
            row = spark.read.schema(WEIGHTS_SCHEMA).parquet(batch_path(state_dir, batch_id - 1)).first()
            return list(row.weights)
        except AnalysisException:
            return [0.0] * dim

    def handle(df: DataFrame, batch_id: int) -> None:
        points = valid_labeled_points(df.select("file", "value", F.lit(0).alias("line")), dim, keep=("file",))
        stats = squared_loss_stats(points, dim).first()
        w = weights_before(batch_id)
        if stats is not None and stats.n > 0:
            w = sgd_least_squares_step(w, stats.n, list(stats.xtx), list(stats.xty))
        files = ",".join(sorted(r.file for r in df.select("file").distinct().collect()))
        write_batch(spark.createDataFrame([(files, w)], WEIGHTS_SCHEMA), state_dir, batch_id)
        last.clear()
        last[batch_id] = w

    run_available(stream_lines(spark, folder, max_files).writeStream.foreachBatch(handle)
                  .option("checkpointLocation", checkpoint))
    return read_batches(spark, state_dir).select(F.col("batch_id").cast("long"), "file", "weights")
