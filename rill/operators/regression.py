"""Regression on labelled points: least squares, a Gaussian GLM and online gradient descent.

The batch fits are Spark ML estimators. The online fits keep a weight vector on the driver
(model-sized) and reduce each batch with Spark aggregations; only sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Online gradient descent settings: step size, iterations per batch and the stopping tolerance.
SGD_STEP = 0.1
SGD_ITERATIONS = 50
SGD_TOLERANCE = 0.001


def _with_vector(points: DataFrame, col: str = "features") -> DataFrame:
    return points.withColumn("_vec", array_to_vector(F.col(col)))


def fit_least_squares(points: DataFrame, label: str = "label", col: str = "features"):
    """Ordinary least squares with intercept and no regularisation (normal equations)."""
    lr = LinearRegression(featuresCol="_vec", labelCol=label, regParam=0.0, solver="normal",
                          fitIntercept=True, standardization=False)
    return lr.fit(_with_vector(points, col))


def fit_gaussian_glm(points: DataFrame, label: str = "label", col: str = "features"):
    """Gaussian family, identity link, intercept, no regularisation."""
    glm = GeneralizedLinearRegression(featuresCol="_vec", labelCol=label, family="gaussian",
                                      link="identity", fitIntercept=True, regParam=0.0)
    return glm.fit(_with_vector(points, col))


def linear_prediction(features: Column, coefficients: list[float], intercept: float) -> Column:
    """intercept + w.x as one expression with literal weights."""
    total = F.lit(float(intercept))
    for i, w in enumerate(coefficients):
        total = total + features[i] * F.lit(float(w))
    return total


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def _converged(old: list[float], new: list[float], tolerance: float) -> bool:
    return _norm([a - b for a, b in zip(new, old)]) < tolerance * max(_norm(new), 1.0)


def squared_loss_stats(points: DataFrame, dim: int, by: list[str] | None = None,
                       label: str = "label", col: str = "features") -> DataFrame:
    """Sufficient statistics of the squared loss: n, X'X (row-major) and X'y, per group.

    The mean gradient of the squared loss at any w is (X'X w - X'y) / n, so one aggregation
    pass replaces one pass per gradient step.
    """
    x = F.col(col)
    xtx = [F.sum(x[i] * x[j]) for i in range(dim) for j in range(dim)]
    xty = [F.sum(x[i] * F.col(label)) for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n"), F.array(*xtx).alias("xtx"), F.array(*xty).alias("xty")]
    return points.groupBy(*(by or [])).agg(*aggs)


def sgd_least_squares_step(w: list[float], n: int, xtx: list[float], xty: list[float],
                           step: float = SGD_STEP, iterations: int = SGD_ITERATIONS,
                           tolerance: float = SGD_TOLERANCE) -> list[float]:
    """Gradient descent on one batch from its sufficient statistics; t restarts at 1."""
    if n == 0:
        return list(w)
    dim = len(w)
    for t in range(1, iterations + 1):
        grad = [(sum(xtx[i * dim + j] * w[j] for j in range(dim)) - xty[i]) / n for i in range(dim)]
        rate = step / math.sqrt(t)
        new = [wi - rate * gi for wi, gi in zip(w, grad)]
        done = _converged(w, new, tolerance)
        w = new
        if done:
            break
    return w


def logistic_gradient(rows: DataFrame, w: list[float], label: str = "label",
                      entries: str = "counts") -> dict[int, float]:
    """The summed gradient sum_i (sigmoid(w.x_i) - y_i) x_i of sparse count rows.

    ``entries`` is an array of (bucket, count). The margin is computed inside each row from the
    literal weights, written as SQL text so that a new weight vector costs one JVM call; the gradient is one aggregation by bucket (at most len(w) groups) with a
    map-side partial step, so the shuffle carries at most len(w) rows per task.
    """
    weights = "array(" + ", ".join(f"{float(v)!r}D" for v in w) + ")"
    margin = f"aggregate({entries}, 0D, (acc, e) -> acc + get({weights}, e.bucket) * e.count)"
    resid = rows.select(F.expr(f"1D / (1D + exp(-({margin}))) - {label}").alias("r"), F.col(entries))
    exploded = resid.select("r", F.inline_outer(entries)).filter(F.col("bucket").isNotNull())
    grads = exploded.groupBy("bucket").agg(F.sum(F.col("r") * F.col("count")).alias("g")).collect()
    return {int(r.bucket): float(r.g) for r in grads}


def sgd_logistic_batch(rows: DataFrame, w: list[float], label: str = "label", entries: str = "counts",
                       step: float = SGD_STEP, iterations: int = SGD_ITERATIONS,
                       tolerance: float = SGD_TOLERANCE) -> list[float]:
    """Gradient descent on one bounded batch of sparse rows, without intercept; t restarts at 1.

    The batch should be persisted by the caller: each step reads it once.
    """
    n = rows.count()
    if n == 0:
        return list(w)
    for t in range(1, iterations + 1):
        grad = logistic_gradient(rows, w, label, entries)
        rate = step / math.sqrt(t)
        new = [wi - rate * grad.get(i, 0.0) / n for i, wi in enumerate(w)]
        done = _converged(w, new, tolerance)
        w = new
        if done:
            break
    return w


def assemble(points: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(points)
