"""Jobs on point lines: parse vectors and labelled points, set aside bad lines, export text.

Input rows carry ``file``, ``line`` and ``value`` (one text line). Parsing is a projection, so
each job is one map-only stage on batch or streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.records import (format_labeled_point, format_vector, with_labeled_point,
                                    with_vector)


def parse_vectors(lines: DataFrame, dim: int = 3, col: str = "value",
                  keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    """``keep`` columns plus features (null when bad) and error (null when good)."""
    return with_vector(lines, col, dim).select(*keep, "features", "error")


def parse_labeled_points(lines: DataFrame, dim: int = 3, col: str = "value",
                         keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    """``keep`` columns plus label, features and error."""
    return with_labeled_point(lines, col, dim).select(*keep, "label", "features", "error")


def where_parsed(parsed: DataFrame, produced: list[str], ok: bool) -> DataFrame:
    """Rows of a parse whose ``error`` is null (``ok``) or set, keeping the parse's columns.

    A plain filter on ``error`` would be pushed below the parse projections with every
    intermediate expression inlined into it, so the scan task would run the parser again in a
    far larger form. The parse outputs pass through a one-row generator first; a filter on a
    generator's output stays above it.
    """
    carried = [c for c in parsed.columns if c not in produced]
    packed = parsed.select(*carried, F.inline_outer(F.array(F.struct(*[F.col(c) for c in produced]))))
    cond = F.col("error").isNull() if ok else F.col("error").isNotNull()
    return packed.filter(cond)


def valid_vectors(lines: DataFrame, dim: int = 3, keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    parsed = parse_vectors(lines, dim, keep=keep)
    return where_parsed(parsed, ["features", "error"], ok=True).drop("error")


def valid_labeled_points(lines: DataFrame, dim: int = 3,
                         keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    parsed = parse_labeled_points(lines, dim, keep=keep)
    return where_parsed(parsed, ["label", "features", "error"], ok=True).drop("error")


def rejected_lines(training: DataFrame, test: DataFrame, dim: int = 3) -> DataFrame:
    """Training and test lines that their parser rejects, as written: (role, file, line, value)."""
    bad_train = where_parsed(with_vector(training, "value", dim), ["features", "error"], ok=False)
    bad_test = where_parsed(with_labeled_point(test, "value", dim), ["label", "features", "error"], ok=False)
    return (bad_train.select(F.lit("training").alias("role"), "file", "line", "value")
            .unionByName(bad_test.select(F.lit("test").alias("role"), "file", "line", "value")))


def format_vectors(points: DataFrame, col: str = "features",
                   keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    """``[x1,...,xn]`` text for each vector."""
    return points.select(*keep, format_vector(F.col(col)).alias("value"))


def format_labeled_points(points: DataFrame, label: str = "label", col: str = "features",
                          keep: tuple[str, ...] = ("file", "line")) -> DataFrame:
    """``(label, [x1,...,xn])`` text for each labelled point."""
    return points.select(*keep, format_labeled_point(F.col(label), F.col(col)).alias("value"))


def minmax_scale(points: DataFrame, col: str = "features", dim: int = 3, out: str = "scaled") -> DataFrame:
    """Scale each coordinate to [0, 1] by its minimum and maximum over all rows; 0.5 if constant.

    The extremes come from one global aggregation (a partial aggregate per task and a single
    row at the end) and are applied as literals, so the data is read twice and never shuffled.
    """
    aggs = []
    for i in range(dim):
        aggs += [F.min(F.col(col)[i]).alias(f"lo{i}"), F.max(F.col(col)[i]).alias(f"hi{i}")]
    ext = points.agg(*aggs).first()
    scaled = []
    for i in range(dim):
        lo, hi = ext[f"lo{i}"], ext[f"hi{i}"]
        x = F.col(col)[i]
        scaled.append(F.lit(0.5) if lo == hi else (x - F.lit(lo)) / F.lit(hi - lo))
    others = [c for c in points.columns if c != col]
    return points.select(*others, F.array(*scaled).alias(out))


def one_hot_labels(points: DataFrame, label: str = "label", out: str = "one_hot") -> DataFrame:
    """Whole non-negative labels as one-hot vectors with C - 1 slots (the last category is all 0).

    C is the largest label plus one, from one global aggregation.
    """
    usable = points.filter((F.col(label) >= 0) & (F.col(label) == F.floor(F.col(label))))
    top = usable.agg(F.max(label)).first()[0]
    size = int(top) if top is not None else 0
    slots = F.sequence(F.lit(0), F.lit(size - 1)) if size else F.array().cast("array<int>")
    return usable.withColumn(out, F.transform(slots, lambda j: (j == F.col(label)).cast("double")))
