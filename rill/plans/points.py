"""Named batch jobs over point lines (``train_points``, ``test_points``, ``reg_lines``).

Point tables hold one row per line of a text file: file, line, value and file_time. Batches
are files, taken in order of file_time and then name.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import points as ops
from rill.operators.cluster_count import compare_cluster_counts
from rill.operators.kmeans import STATE_SCHEMA, KMeansModel, assign, fold_batches, model_from_df, update_from_batch
from rill.operators.regression import (fit_gaussian_glm, fit_least_squares, sgd_least_squares_step,
                                       squared_loss_stats)
from rill.session import new_work_dir
from rill.sources.files import spread, table

DIM = 3
REG_DIM = 4

def lines(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spread(table(spark, sf_dir, name).select("file", "line", "value", "file_time"))


def parse_vectors(spark: SparkSession, sf_dir: str, dim: int = DIM) -> DataFrame:
    """Every training line as a dense vector of ``dim`` elements, or an error."""
    return ops.parse_vectors(lines(spark, sf_dir, "train_points"), dim)


def parse_labeled_points(spark: SparkSession, sf_dir: str, dim: int = DIM) -> DataFrame:
    """Every test line as a label and a dense vector, or an error."""
    return ops.parse_labeled_points(lines(spark, sf_dir, "test_points"), dim)


def training_vectors(spark: SparkSession, sf_dir: str, dim: int = DIM) -> DataFrame:
    return ops.valid_vectors(lines(spark, sf_dir, "train_points"), dim)


def test_vectors(spark: SparkSession, sf_dir: str, dim: int = DIM) -> DataFrame:
    return ops.valid_labeled_points(lines(spark, sf_dir, "test_points"), dim)


def regression_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.valid_labeled_points(lines(spark, sf_dir, "reg_lines"), REG_DIM,
                                    keep=("file", "line", "file_time"))


def point_line_quarantine(spark: SparkSession, sf_dir: str, dim: int = DIM) -> DataFrame:
    """Rejected training and test lines, as written, saved to a quarantine folder."""
    bad = ops.rejected_lines(lines(spark, sf_dir, "train_points"), lines(spark, sf_dir, "test_points"), dim)
    path = new_work_dir(spark, "quarantine-lines")
    bad.write.mode("overwrite").partitionBy("role").parquet(path)
    # The schema is given because no file says it when no line is bad.
    return spark.read.schema(bad.schema).parquet(path).select("role", "file", "line", "value")


def format_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid training vectors written back as ``[x,y,z]`` lines."""
    return ops.format_vectors(training_vectors(spark, sf_dir))


def format_labeled_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid test points written back as ``(label, [x,y,z])`` lines."""
    return ops.format_labeled_points(test_vectors(spark, sf_dir))


def start_model(spark: SparkSession, sf_dir: str) -> KMeansModel:
    return model_from_df(table(spark, sf_dir, "start_centers"))


def kmeans_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest start centre and its squared distance for every valid training point."""
    assigned = assign(training_vectors(spark, sf_dir), start_model(spark, sf_dir))
    return assigned.select("file", "line", "cluster", "distance")


def kmeans_update(spark: SparkSession, sf_dir: str, decay: float = 0.0,
                  time_unit: str = "batches") -> DataFrame:
    """One update of the start model with all valid training points as a single batch."""
    model = update_from_batch(start_model(spark, sf_dir), training_vectors(spark, sf_dir), decay, time_unit)
    return model.to_df(spark)


def file_order(points_lines: DataFrame) -> list[str]:
    """Files in (file_time, name) order: the batch schedule, one entry per file."""
    return [file for file, _ in file_sizes(points_lines)]


def file_sizes(points_lines: DataFrame) -> list[tuple[str, int]]:
    """Files in (file_time, name) order, with their number of lines."""
    rows = points_lines.groupBy("file").agg(F.min("file_time").alias("t"), F.count("*").alias("n")).collect()
    return [(r.file, r.n) for r in sorted(rows, key=lambda r: (r.t, r.file))]


def fold_kmeans_over_files(spark: SparkSession, sf_dir: str, decay: float, time_unit: str) -> KMeansModel:
    """Apply the k-means update once per training file, in file order."""
    raw = lines(spark, sf_dir, "train_points")
    files = file_sizes(table(spark, sf_dir, "train_points"))
    schedule = spark.createDataFrame([(i, file) for i, (file, _) in enumerate(files)], "batch int, file string")
    points = ops.valid_vectors(raw, DIM, keep=("file",)).join(F.broadcast(schedule), "file")
    start = start_model(spark, sf_dir)
    return [start, *fold_batches(start, points, [n for _, n in files], decay, time_unit)][-1]


def kmeans_decay_batches(spark: SparkSession, sf_dir: str, decay: float = 0.5) -> DataFrame:
    """The model after one update per file with the weights discounted once per batch."""
    return fold_kmeans_over_files(spark, sf_dir, decay, "batches").to_df(spark)


def kmeans_decay_points(spark: SparkSession, sf_dir: str, decay: float = 0.99) -> DataFrame:
    """The model after one update per file with the weights discounted once per point."""
    return fold_kmeans_over_files(spark, sf_dir, decay, "points").to_df(spark)


def choose_cluster_count(spark: SparkSession, sf_dir: str, counts: tuple[int, ...] = tuple(range(2, 9)),
                         weight: float = 0.5) -> DataFrame:
    """Cost and silhouette of the training points in 2 to 8 clusters. The centres of the best count, the smallest one
    on ties, are saved as a start model for online k-means."""
    points = training_vectors(spark, sf_dir).select("features").persist()
    try:
        found = compare_cluster_counts(points, list(counts))
    finally:
        points.unpersist()
    best = max(range(len(found)), key=lambda i: (found[i][1], -i), default=None)
    if best is not None:
        start = [(k, mean, weight) for k, mean in enumerate(found[best][0].means)]
        spark.createDataFrame(start, STATE_SCHEMA).coalesce(1).write.parquet(f"{new_work_dir(spark, 'start-model')}/centers")
    rows = [(len(c.means), c.cost, value, i == best) for i, (c, value) in enumerate(found)]
    return spark.createDataFrame(rows, "clusters int, cost double, silhouette double, best boolean")


def minmax_scale_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid training points with each coordinate scaled to [0, 1]."""
    return ops.minmax_scale(training_vectors(spark, sf_dir), dim=DIM).select("file", "line", "scaled")


def one_hot_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid test points with their label as a one-hot vector (last category dropped)."""
    return ops.one_hot_labels(test_vectors(spark, sf_dir)).select("file", "line", "label", "one_hot")


def _split(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    holdout = (F.col("line") % 5) == 0
    vec = points.withColumn("vec", array_to_vector("features"))
    return vec.filter(~holdout), vec.filter(holdout)


def fit_one_vs_rest(train: DataFrame):
    """One logistic model per label. The small L2 term lets the fit of separable classes converge.

    The points are parsed once for all models, and the models are fitted side by side: each iteration is short, so one
    fit alone leaves most cores idle.
    """
    base = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=100, regParam=1e-4)
    points = train.select("vec", "label").persist()
    try:
        return OneVsRest(classifier=base, featuresCol="vec", labelCol="label", parallelism=4).fit(points)
    finally:
        points.unpersist()


def one_vs_rest_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holdout test points (line a multiple of 5) classified by one logistic model per label."""
    train, holdout = _split(test_vectors(spark, sf_dir))
    model = fit_one_vs_rest(train)
    return model.transform(holdout).select("file", "line", "label", "prediction")


def fit_tree(train: DataFrame):
    return DecisionTreeClassifier(featuresCol="vec", labelCol="label", maxDepth=5, seed=3).fit(train)


def decision_tree_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holdout test points classified by one decision tree fitted on the other points."""
    train, holdout = _split(test_vectors(spark, sf_dir))
    return fit_tree(train).transform(holdout).select("file", "line", "label", "prediction")


def linear_regression_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares coefficients (index 0-3) and intercept (index -1) over all valid lines."""
    points = regression_points(spark, sf_dir).persist()
    try:
        model = fit_least_squares(points)
    finally:
        points.unpersist()
    rows = [(i, float(c)) for i, c in enumerate(model.coefficients.toArray())]
    rows.append((-1, float(model.intercept)))
    return spark.createDataFrame(rows, "index int, coefficient double")


def glm_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian GLM coefficients with their standard errors; the intercept has index -1."""
    points = regression_points(spark, sf_dir).persist()
    try:
        model = fit_gaussian_glm(points)
        errors = list(model.summary.coefficientStandardErrors)
    finally:
        points.unpersist()
    rows = [(i, float(c), float(errors[i])) for i, c in enumerate(model.coefficients.toArray())]
    rows.append((-1, float(model.intercept), float(errors[-1])))
    return spark.createDataFrame(rows, "index int, coefficient double, std_error double")


def online_linear_sgd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights after each regression file, by gradient descent that resumes from file to file.

    The squared-loss gradient is linear in the weights, so one aggregation reduces every file to
    its sufficient statistics at once; the per-file descent then runs on 4 x 4 sums.
    """
    raw = lines(spark, sf_dir, "reg_lines")
    order = file_order(raw)
    points = ops.valid_labeled_points(raw, REG_DIM, keep=("file",))
    stats = {r.file: r for r in squared_loss_stats(points, REG_DIM, by=["file"]).collect()}
    w = [0.0] * REG_DIM
    out = []
    for batch_id, name in enumerate(order):
        s = stats.get(name)
        if s is not None:
            w = sgd_least_squares_step(w, s.n, list(s.xtx), list(s.xty))
        out.append((batch_id, name, list(w)))
    return spark.createDataFrame(out, "batch_id bigint, file string, weights array<double>")
