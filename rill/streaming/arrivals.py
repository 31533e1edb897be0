"""Online k-means over two file streams in the order in which their files arrive.

A training file updates the model, a test file is labelled with the model as it stands at that moment, whether or
not training data came with it. A micro-batch may hold any number of files. Its training points are shuffled once,
so that the updates, which follow each other, each find the points of their files together. All test lines are
labelled in one pass, with a table that has the model of every test file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import with_labeled_point, with_vector
from rill.operators.kmeans import KMeansModel, fold_batches, label_by_file, model_from_df
from rill.sources.files import number_lines, stream_lines
from rill.streaming.runner import batch_path, read_batches, run_available, up_to, write_batch

MODELS = "place int, role string, file string, cluster int, center array<double>, weight double"
LABELLED = "file string, line int, label double, cluster int, center array<double>, error string"


class ArrivalModels:
    """The models of each micro-batch, one per file, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, initial: KMeansModel):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def before(self, batch_id: int) -> KMeansModel:
        """The model that the micro-batch before ``batch_id`` left; every batch has at least one file."""
        if batch_id == 0:
            return self.initial
        models = self.spark.read.schema(MODELS).parquet(batch_path(self.root, batch_id - 1))
        return model_from_df(models.filter(F.col("place") == models.agg(F.max("place")).first()[0]))

    def write(self, models: list[tuple[int, str, str, KMeansModel]], batch_id: int) -> DataFrame:
        rows = [(place, role, file, *row) for place, role, file, model in models for row in model.rows()]
        write_batch(self.spark.createDataFrame(rows, MODELS), self.root, batch_id)
        return self.spark.read.schema(MODELS).parquet(batch_path(self.root, batch_id))


def arrived_files(lines: DataFrame) -> list[Row]:
    """(role, file, time, n) of a micro-batch by time, then name, training before test; ``n`` counts the lines."""
    files = lines.groupBy("role", "file").agg(F.min("file_time").alias("time"), F.count("*").alias("n")).collect()
    return sorted(files, key=lambda r: (r.time, r.file, r.role != "training"))


def learn_files(lines: DataFrame, files: list[Row], model: KMeansModel, decay: float, time_unit: str, dim: int,
                rejected: str | None = None) -> list[KMeansModel]:
    """The model after each of the training ``files`` of a micro-batch, one update per file in the order given.

    The lines that are no vectors are written to the folder ``rejected``, if given, with their error.
    """
    spark = lines.sparkSession
    places = spark.createDataFrame([(r.file, i) for i, r in enumerate(files)], "file string, batch int")
    parsed = with_vector(lines.filter("role = 'training'").select("file", "value"), "value", dim).select(
        "file", "features", "error", F.when(F.col("error").isNotNull(), F.col("value")).alias("value")).persist()
    try:
        points = parsed.filter("error is null").join(F.broadcast(places), "file")
        models = fold_batches(model, points, [r.n for r in files], decay, time_unit)
        if rejected:
            parsed.filter("error is not null").select("file", "value", "error").write.mode("overwrite").parquet(rejected)
    finally:
        parsed.unpersist()
    return models


def follow_arrivals(spark: SparkSession, train_dir: str, test_dir: str, initial: KMeansModel, root: str,
                    decay: float = 0.0, time_unit: str = "batches", dim: int = 3, max_files: int | None = None,
                    batches: int | None = None) -> DataFrame:
    """Learn from the files of one folder and label those of the other as they arrive.

    ``max_files`` is the number of files that a micro-batch takes from each folder, all by default, and ``batches``
    ends the run early. Another run with the same ``root`` goes on with the next file and the model of the last.

    Returns (file, line, label, cluster, center) for every valid test line. Under ``root``, ``labelled`` also has
    the other test lines and ``rejected`` the other training lines, each with its error, and ``models`` the model
    after every file.
    """
    store = ArrivalModels(spark, f"{root}/models", initial)
    train = stream_lines(spark, train_dir, max_files).withColumn("role", F.lit("training"))
    test = stream_lines(spark, test_dir, max_files).withColumn("role", F.lit("test"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        files = arrived_files(lines)
        model = store.before(batch_id)
        learned = iter(learn_files(lines, [r for r in files if r.role == "training"], model, decay, time_unit, dim,
                                   batch_path(f"{root}/rejected", batch_id)))
        models = []
        for place, r in enumerate(files):
            model = next(learned) if r.role == "training" else model
            models.append((place, r.role, r.file, model))
        tests = with_labeled_point(number_lines(lines.filter("role = 'test'")), "value", dim)
        best = label_by_file(tests, store.write(models, batch_id).filter("role = 'test'"))
        write_batch(best.select("file", "line", "label", "best.cluster", "best.center", "error"), f"{root}/labelled", batch_id)

    run_available(train.unionByName(test).writeStream.foreachBatch(up_to(handle, batches))
                  .option("checkpointLocation", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/labelled", LABELLED).filter("error is null").drop("error", "batch_id")
