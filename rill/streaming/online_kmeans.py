"""Online k-means on file streams, with the model state kept after every training file.

The model is global (k centres), so a keyed state operator would send every point to one task.
Each training file is one batch of the algorithm. A micro-batch of the stream may hold many files
and is handled in ``foreachBatch``:

1. read the state that the micro-batches before it left (or take the initial model);
2. take its files in (modification time, name) order and update the model with one after the other;
3. label each test file with the model after the training file of its name, all in one pass;
4. write the predictions to ``<out>/batch_id=n`` and the states to ``<state>/batch_id=n``, each
   with overwrite.

A replayed micro-batch reads the same previous state and rewrites the same folders, so a restart
from the checkpoint neither loses nor doubles an update. A micro-batch reads only the states of
those before it, which are complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import with_labeled_point
from rill.operators.kmeans import KMeansModel, label_by_file, model_from_df
from rill.sources.files import number_lines, stream_lines
from rill.streaming.arrivals import arrived_files, learn_files
from rill.streaming.runner import read_batches, run_available, write_batch

STATE_COLUMNS = "place bigint, file string, cluster int, center array<double>, weight double"
LABELLED = "file string, line int, label double, cluster int, error string, batch_id bigint"


class KMeansStateStore:
    """The model after each training file, numbered from 0, in one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, initial: KMeansModel):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def earlier(self, batch_id: int) -> DataFrame:
        """The states that the micro-batches before ``batch_id`` left."""
        try:
            return read_batches(self.spark, self.root, f"{STATE_COLUMNS}, batch_id bigint").filter(F.col("batch_id") < batch_id)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{STATE_COLUMNS}, batch_id bigint")

    def before(self, batch_id: int) -> tuple[int, KMeansModel]:
        """The number of files learned before micro-batch ``batch_id``, and the model after them."""
        states = self.earlier(batch_id)
        last = states.agg(F.max("place")).first()[0]
        return (0, self.initial) if last is None else (last + 1, model_from_df(states.filter(F.col("place") == last)))

    def write(self, batch_id: int, place: int, states: list[tuple[str, KMeansModel]]) -> None:
        """Keep the states of a micro-batch; its first file has the number ``place``."""
        rows = [(place + i, file, *row) for i, (file, model) in enumerate(states) for row in model.rows()]
        write_batch(self.spark.createDataFrame(rows, STATE_COLUMNS).coalesce(1), self.root, batch_id)

    def read_all(self) -> DataFrame:
        """(batch_id, file, cluster, center, weight), where each training file is one batch."""
        states = self.spark.read.schema(STATE_COLUMNS).parquet(self.root)
        return states.select(F.col("place").alias("batch_id"), "file", "cluster", "center", "weight")


def train_stream(spark: SparkSession, train_dir: str, initial: KMeansModel, state_dir: str,
                 checkpoint: str, decay: float = 0.0, time_unit: str = "batches", dim: int = 3,
                 max_files: int = 1) -> DataFrame:
    """Learn from a folder of vector files, one update per file; returns the state after every file.

    A micro-batch takes up to ``max_files`` files. A high number saves the fixed costs of micro-batches when files
    are many and small; the states stay the same.
    """
    store = KMeansStateStore(spark, state_dir, initial)

    def handle(lines: DataFrame, batch_id: int) -> None:
        place, model = store.before(batch_id)
        files = arrived_files(lines)
        models = learn_files(lines, files, model, decay, time_unit, dim)
        store.write(batch_id, place, [(r.file, m) for r, m in zip(files, models)])

    lines = stream_lines(spark, train_dir, max_files).withColumn("role", F.lit("training"))
    run_available(lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    return store.read_all()


def train_and_predict(spark: SparkSession, train_dir: str, test_dir: str, initial: KMeansModel,
                      state_dir: str, out_dir: str, checkpoint: str, decay: float = 0.0,
                      time_unit: str = "batches", dim: int = 3, max_files: int = 1) -> DataFrame:
    """Learn from training files and label every test file with the evolving model.

    Both folders are read as file streams, up to ``max_files`` files each per micro-batch, and unioned
    with a ``role`` tag. A test file is labelled with the state after the training file of its name if
    that one has arrived, else with the newest state. Returns (file, line, label, cluster) for
    every valid test line; the table under ``out_dir`` also has the other lines with their
    ``error``.
    """
    store = KMeansStateStore(spark, state_dir, initial)
    train = stream_lines(spark, train_dir, max_files).withColumn("role", F.lit("training"))
    test = stream_lines(spark, test_dir, max_files).withColumn("role", F.lit("test"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        place, model = store.before(batch_id)
        arrived = arrived_files(lines)
        files = [r for r in arrived if r.role == "training"]
        tests = [r.file for r in arrived if r.role == "test"]
        states = [(r.file, m) for r, m in zip(files, learn_files(lines, files, model, decay, time_unit, dim))]
        if tests:
            known = dict(states)
            newest = states[-1][1] if states else model
            late = [file for file in tests if file not in known]
            if late:
                known |= states_of(late, batch_id)
            rows = [(file, *row) for file in tests for row in known.get(file, newest).rows()]
            models = spark.createDataFrame(rows, "file string, cluster int, center array<double>, weight double")
            points = with_labeled_point(number_lines(lines.filter("role = 'test'")), "value", dim)
            write_batch(label_by_file(points, models).select("file", "line", "label", "best.cluster", "error"), out_dir, batch_id)
        store.write(batch_id, place, states)

    def states_of(names: list[str], batch_id: int) -> dict[str, KMeansModel]:
        """The newest state that an earlier micro-batch recorded for each training file of ``names``, if any."""
        wanted = spark.createDataFrame([(name,) for name in names], "file string")
        rows = store.earlier(batch_id).join(wanted, "file").orderBy("place", "cluster").collect()
        found: dict[str, dict[int, list]] = {}
        for r in rows:
            found.setdefault(r.file, {}).setdefault(r.place, []).append((r.cluster, tuple(r.center), r.weight))
        return {file: KMeansModel(*zip(*places[max(places)])) for file, places in found.items()}

    writer = (train.unionByName(test).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    run_available(writer)
    return read_batches(spark, out_dir, LABELLED).filter(F.col("error").isNull()).drop("error")
