"""Parsers and formatters for the record formats, as column expressions.

Each parser returns a struct whose ``error`` field is null on success, so a bad line marks its
own row instead of failing the job or the stream. Everything here is plain Spark SQL (regular
expressions, ``split``, casts and higher-order array functions), so it runs in generated code
on batch and streaming input alike.

Formats:

- labelled text ``<label>;<text>``;
- dense vector ``[x1,...,xn]`` and sparse vector ``(n,[i1,...],[v1,...])`` with 0-based indices;
- labelled point ``(label, vector)`` and the older ``label,x1 x2 ... xn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import WS, WS_CHARS

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. NaN and infinities are not numbers here.
NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The list patterns match brackets only, and each element is checked by itself: a pattern that
# repeats a group needs stack space for every element, which a long line would exhaust.
DENSE = r"^\[([^\[\]]*)\]\z"
SPARSE = rf"^\({WS}*([0-9]+){WS}*,{WS}*\[([^\[\]]*)\]{WS}*,{WS}*\[([^\[\]]*)\]{WS}*\)\z"
LABELED_TUPLE = rf"(?s)^\({WS}*({NUM}){WS}*,(.*)\)\z"
LABELED_OLD = rf"^({NUM}){WS}*,{WS}*([^,\[\]()]+)\z"
# A number as most lines hold it. It is finite whatever its digits are, so it needs no other check.
USUAL = r"-?[0-9]{1,99}(?:\.[0-9]+)?(?:[eE]-[0-9]+)?"
#: The largest dimension for which vectors are matched by one pattern with a part for every element.
USUAL_DIM = 32
# A usable text label: optional white space, sign and digits, an optional fraction, white space.
LABEL = rf"^{WS}*([+-]?[0-9]+)(?:\.[0-9]+)?{WS}*\z"

VECTOR_TYPE = "array<double>"


def _per_context(build):
    """Memoise a Column builder per SparkContext.

    Building a Column costs one JVM round trip per function call, and the parsers use hundreds;
    the result is an unresolved expression that any DataFrame can reuse, so it is built once.
    """
    cache: dict = {}

    def cached(*args):
        from pyspark import SparkContext
        key = (id(SparkContext._active_spark_context),) + args
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]
    return cached


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (the six characters of ``WS`` only)."""
    return F.trim(c, F.lit(WS_CHARS))


def _numbers(list_text: Column) -> Column:
    """Comma-separated decimals (already validated) to an array of doubles; '' gives []."""
    parts = F.split(list_text, ",")
    return F.when(strip_ws(list_text) == "", F.array().cast(VECTOR_TYPE)).otherwise(
        F.transform(parts, lambda p: strip_ws(p).cast("double")))


def _all_match(list_text: Column, element: str) -> Column:
    """Whether a comma-separated list is blank or all its elements match."""
    return (strip_ws(list_text) == "") | F.forall(
        F.split(list_text, ","), lambda p: p.rlike(rf"^{WS}*{element}{WS}*\z"))


def _finite(vec: Column) -> Column:
    return F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def _usual_numbers(text: Column, dim: int, labeled: bool) -> Column:
    """The label, if ``labeled``, and the elements of a dense vector as texts, or null where ``text`` is not written
    as ``[x1,...,xn]`` or ``(label, [x1,...,xn])`` with ``dim`` elements.

    One match settles such lines. The parsers leave all others, good or bad, to their full checks.
    """
    if not 0 < dim <= USUAL_DIM:
        return F.lit(None).cast("array<string>")
    vector = rf"\[{','.join([USUAL] * dim)}\]"
    form = rf"^\({USUAL}, ?{vector}\)\z" if labeled else rf"^{vector}\z"
    return F.split(F.when(text.rlike(form), F.translate(text, "()[] ", "")), ",")


def _doubles(texts: Column, first: int, dim: int) -> Column:
    """``dim`` elements of ``texts`` from ``first`` on as doubles."""
    return F.array(*[F.get(texts, F.lit(first + i)).cast("double") for i in range(min(dim, USUAL_DIM))]).cast(VECTOR_TYPE)


@_per_context
def _vector_stages(col: str, dim: int, features: str, error: str) -> tuple:
    """Column stages of the vector parser (see ``with_vector``)."""
    stages: list = []
    t, kind = F.col("_v_text"), F.col("_v_kind")
    size, idx, vals, dense = F.col("_v_size"), F.col("_v_idx"), F.col("_v_vals"), F.col("_v_dense")
    usual = F.col("_v_usual")
    stages.append({"_v_usual": _usual_numbers(F.col(col), dim, labeled=False)})
    stages.append({"_v_text": strip_ws(F.when(usual.isNull(), F.col(col)))})
    stages.append({"_v_kind": F.when(
        t.rlike(DENSE) & _all_match(F.regexp_extract(t, DENSE, 1), NUM), F.lit("dense")).when(
        t.rlike(SPARSE) & _all_match(F.regexp_extract(t, SPARSE, 2), "[0-9]+")
        & _all_match(F.regexp_extract(t, SPARSE, 3), NUM), F.lit("sparse"))})
    idx_text = F.regexp_extract(t, SPARSE, 2)
    stages.append({
        "_v_dense": _numbers(F.when(kind == "dense", F.regexp_extract(t, DENSE, 1))),
        "_v_size": F.when(kind == "sparse", F.regexp_extract(t, SPARSE, 1)).try_cast("int"),
        "_v_idx": F.when(kind == "sparse", F.when(strip_ws(idx_text) == "", F.array().cast("array<int>"))
                         .otherwise(F.transform(F.split(idx_text, ","), lambda p: strip_ws(p).try_cast("int")))),
        "_v_vals": _numbers(F.when(kind == "sparse", F.regexp_extract(t, SPARSE, 3))),
    })
    sparse_ok = (
        size.isNotNull()
        & (F.size(idx) == F.size(vals))
        & F.forall(idx, lambda i: i.isNotNull() & (i < size))
        & (idx == F.array_sort(F.array_distinct(idx)))
    )
    densified = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.get(vals, F.array_position(idx, i).cast("int") - 1), F.lit(0.0)),
    )
    stages.append({
        "_v_ok": F.when(kind == "sparse", sparse_ok),
        "_v_n": F.when(kind == "dense", F.size(dense)).otherwise(size),
    })
    stages.append({"_v_vec": F.when(kind == "dense", dense).when(
        (kind == "sparse") & F.col("_v_ok") & (size == dim), densified)})
    err = (
        F.when(usual.isNotNull(), F.lit(None))
        .when(t == "", F.lit("blank"))
        .when(kind.isNull(), F.lit("unparsable"))
        .when((kind == "sparse") & ~F.col("_v_ok"), F.lit("bad_sparse_vector"))
        .when(F.col("_v_n") != dim, F.lit("wrong_dimension"))
        .when(~_finite(F.col("_v_vec")), F.lit("not_finite"))
    )
    temps = ("_v_usual", "_v_text", "_v_kind", "_v_dense", "_v_size", "_v_idx", "_v_vals", "_v_ok", "_v_vec", "_v_n")
    final = [F.when(usual.isNotNull(), _doubles(usual, 0, dim)).when(err.isNull(), F.col("_v_vec")).alias(features), err.alias(error)]
    return tuple(stages), temps, (features, error), final


def _apply_stages(df: DataFrame, built: tuple) -> DataFrame:
    """Add every stage's columns in one ``select``, then project the outputs.

    Later stages name earlier ones as lateral column aliases, which the analyzer resolves into
    the same chain of projections; one analysis pass replaces one per stage.
    """
    stages, temps, outs, final = built
    new = [expr.alias(name) for stage in stages for name, expr in stage.items()]
    staged = df.select(*[F.col(c) for c in df.columns], *new)
    keep = [c for c in df.columns if c not in temps and c not in outs]
    return staged.select(*keep, *final)


def with_vector(df: DataFrame, col: str, dim: int, features: str = "features",
                error: str = "error") -> DataFrame:
    """Add ``features`` (array<double>, null when bad) and ``error`` (null when good) for a
    dense or sparse vector text in ``col``.

    Each step is a small projection over named intermediate columns: reusing a Column inside a
    larger one copies its whole expression, so one flat expression would repeat the regular
    expressions many times over. The stages are built once per SparkContext and reused.
    """
    return _apply_stages(df, _vector_stages(col, dim, features, error))


@_per_context
def _labeled_point_stages(col: str, dim: int, label: str, features: str, error: str) -> tuple:
    stages: list = []
    t, kind = F.col("_p_text"), F.col("_p_kind")
    usual = F.col("_p_usual")
    stages.append({"_p_usual": _usual_numbers(F.col(col), dim, labeled=True)})
    stages.append({"_p_text": strip_ws(F.when(usual.isNull(), F.col(col)))})
    stages.append({"_p_kind": F.when(t.rlike(LABELED_TUPLE), F.lit("tuple")).when(
        t.rlike(LABELED_OLD) & F.forall(F.split(F.regexp_extract(t, LABELED_OLD, 2), rf"{WS}+"),
                                        lambda p: p.rlike(rf"^{NUM}\z")), F.lit("old"))})
    old_text = F.when(kind == "old", F.regexp_extract(t, LABELED_OLD, 2))
    stages.append({
        "_p_label": F.when(kind == "tuple", F.regexp_extract(t, LABELED_TUPLE, 1)).when(
            kind == "old", F.regexp_extract(t, LABELED_OLD, 1)).cast("double"),
        "_p_vtext": F.when(kind == "tuple", F.regexp_extract(t, LABELED_TUPLE, 2)),
        "_p_old": F.transform(F.split(old_text, rf"{WS}+"), lambda p: p.cast("double")),
    })
    inner, inner_temps, _, inner_final = _vector_stages("_p_vtext", dim, "_p_tvec", "_p_terr")
    stages.extend(inner)
    stages.append(dict(zip(("_p_tvec", "_p_terr"), inner_final)))
    lab, old = F.col("_p_label"), F.col("_p_old")
    err = (
        F.when(usual.isNotNull(), F.lit(None))
        .when(t == "", F.lit("blank"))
        .when(kind.isNull(), F.lit("unparsable"))
        .when(F.isnan(lab) | (F.abs(lab) == F.lit(float("inf"))), F.lit("bad_label"))
        .when(kind == "tuple", F.col("_p_terr"))
        .when(F.size(old) != dim, F.lit("wrong_dimension"))
        .when(~_finite(old), F.lit("not_finite"))
    )
    ok = err.isNull()
    temps = ("_p_usual", "_p_text", "_p_kind", "_p_label", "_p_vtext", "_p_tvec", "_p_terr", "_p_old") + inner_temps
    vec = F.when(kind == "tuple", F.col("_p_tvec")).otherwise(old)
    final = [F.when(usual.isNotNull(), F.get(usual, F.lit(0)).cast("double")).when(ok, lab).alias(label),
             F.when(usual.isNotNull(), _doubles(usual, 1, dim)).when(ok, vec).alias(features), err.alias(error)]
    return tuple(stages), temps, (label, features, error), final


def with_labeled_point(df: DataFrame, col: str, dim: int, label: str = "label",
                       features: str = "features", error: str = "error") -> DataFrame:
    """Add ``label``, ``features`` and ``error`` for a labelled point text in ``col``."""
    return _apply_stages(df, _labeled_point_stages(col, dim, label, features, error))


def parse_labeled_text(words: Column, sep: str = ";", keep_rest: bool = False) -> Column:
    """struct<label int, text string, error string> for ``<label><sep><text>``.

    Field 0 is the words before the first separator. The text is the words up to the next
    separator (later fields are dropped) or, with ``keep_rest``, all words after the first
    separator. The label is the signed integer part of field 0 when field 0 is a decimal
    surrounded by optional white space; otherwise, when it overflows a 32-bit int, or when it
    is negative, ``error`` is ``bad_label``.
    """
    field0 = F.substring_index(words, sep, 1)
    rest = F.substr(words, F.instr(words, sep) + F.lit(len(sep)))
    text = rest if keep_rest else F.substring_index(rest, sep, 1)
    digits = F.regexp_extract(field0, LABEL, 1)
    value = F.when(field0.rlike(LABEL), digits).try_cast("int")
    bad = value.isNull() | (value < 0)
    return F.struct(F.when(~bad, value).alias("label"), text.alias("text"),
                    F.when(bad, F.lit("bad_label")).alias("error"))


def format_vector(vec: Column) -> Column:
    """``[x1,...,xn]`` with each double written so that it reads back exactly."""
    return F.concat(F.lit("["), F.array_join(F.transform(vec, lambda x: x.cast("string")), ","),
                    F.lit("]"))


def format_number_label(label: Column) -> Column:
    """A label as an integer when it is whole, otherwise as a decimal."""
    # Adding zero turns minus zero into zero.
    return F.when(label == F.rint(label), F.format_string("%.0f", label + F.lit(0.0))).otherwise(label.cast("string"))


def format_labeled_point(label: Column, vec: Column) -> Column:
    """``(label, [x1,...,xn])`` with one space after the first comma."""
    return F.concat(F.lit("("), format_number_label(label), F.lit(", "), format_vector(vec),
                    F.lit(")"))
