"""Record formats: tokens, hashed buckets, labelled text, vectors and labelled points."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rill.functions.records import format_labeled_point, format_vector, parse_labeled_text
from rill.functions.text import hashed_term_counts, legacy_term_counts, tokenize
from rill.operators.points import parse_labeled_points, parse_vectors


def test_tokenize_cases(spark):
    cases = [("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]),
             ("  ", []), ("a,b!\tC\nD", ["a,b!", "c", "d"]), ("x y", ["x y"])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)] + [(99, None)], "id int, text string")
    got = {r.id: r.tokens for r in tokenize(df, "text").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want
    assert got[99] is None


def test_bucket_examples(spark):
    current = {"": 372, "a": 467, "data": 695, "river": 715, "window": 403, "streams": 87}
    legacy = {"": 372, "a": 170, "data": 695, "river": 95, "window": 511, "streams": 345}
    df = spark.createDataFrame([(t, [t]) for t in current], "t string, tokens array<string>")
    cur = {r.t: r.counts for r in hashed_term_counts(df, "tokens").collect()}
    old = {r.t: r.counts for r in legacy_term_counts(df, "tokens").collect()}
    for t in current:
        assert [(e.bucket, e["count"]) for e in cur[t]] == [(current[t], 1.0)]
        assert [(e.bucket, e["count"]) for e in old[t]] == [(legacy[t], 1.0)]


def test_legacy_counts_add_collisions(spark):
    df = spark.createDataFrame([(["a", "b", "a", "", "a"],), ([],)], "tokens array<string>")
    rows = legacy_term_counts(df, "tokens").collect()
    counts = {e.bucket: e["count"] for e in rows[0].counts}
    assert sum(counts.values()) == 5.0 and counts[170] == 3.0
    assert rows[1].counts == []


def test_labeled_text_cases(spark):
    cases = {"1;a;b": (1, "a", None), "1;": (1, "", None), " 1 ;a": (1, "a", None),
             "1.7;a": (1, "a", None), "x;a": (None, "a", "bad_label"), ";a": (None, "a", "bad_label"),
             "99999999999;a": (None, "a", "bad_label"), "-1;a": (None, "a", "bad_label"),
             "0\t;t": (0, "t", None), "+2;z": (2, "z", None)}
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    p = parse_labeled_text(F.col("w"))
    got = {r.w: (r.label, r.text, r.error) for r in df.select("w", p["label"].alias("label"),
                                                             p["text"].alias("text"),
                                                             p["error"].alias("error")).collect()}
    assert got == cases
    rest = df.select(parse_labeled_text(F.col("w"), keep_rest=True)["text"].alias("t")).collect()
    assert "a;b" in {r.t for r in rest}


def test_vector_cases(spark):
    cases = {"[1.0,2.5E-4,-3]": [1.0, 0.00025, -3.0], " [ 1 , 2 , 3 ] ": [1.0, 2.0, 3.0],
             "(3,[0,2],[1.0,2.0])": [1.0, 0.0, 2.0], "(3,[],[])": [0.0, 0.0, 0.0],
             "[1.0, 2.0]": None, "junk": None, "": None, "[NaN,1,2]": None, "[a,b,c]": None,
             "(3,[2,0],[1.0,2.0])": None, "(3,[0,5],[1.0,2.0])": None, "(2,[0],[1.0])": None,
             "# header": None, "[1e999,1,2]": None}
    df = spark.createDataFrame([(k, i) for i, k in enumerate(cases)], "value string, line int")
    got = {r.value: (r.features, r.error) for r in
           parse_vectors(df.withColumn("file", F.lit("f")), keep=("value",)).collect()}
    for text, want in cases.items():
        features, error = got[text]
        assert features == want, text
        assert (error is None) == (want is not None), text


def test_labeled_point_cases(spark):
    cases = {"(2, [1.0,2.0,3.0])": (2.0, [1.0, 2.0, 3.0]), "(1,(3,[0],[4.0]))": (1.0, [4.0, 0.0, 0.0]),
             "1,2.0 3.0 4.0": (1.0, [2.0, 3.0, 4.0]), "(1.0, [1,2,3])": (1.0, [1.0, 2.0, 3.0]),
             "( , [1,2,3])": None, "(x, [1,2,3])": None, "(2,[1,2])": None, "": None,
             "1,2.0 3.0": None}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r for r in parse_labeled_points(df, keep=("value",)).collect()}
    for text, want in cases.items():
        r = got[text]
        if want is None:
            assert r.label is None and r.features is None and r.error is not None, text
        else:
            assert (r.label, r.features, r.error) == (want[0], want[1], None), text


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-3, 7).map(float) | finite, finite, finite, finite), min_size=1, max_size=8))
def test_format_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame([(i, r[0], list(r[1:])) for i, r in enumerate(rows)],
                               "line int, label double, features array<double>")
    lines = df.select("line", format_vector(F.col("features")).alias("v"),
                      format_labeled_point(F.col("label"), F.col("features")).alias("p"))
    back_v = {r.line: r.features for r in parse_vectors(lines.withColumnRenamed("v", "value"),
                                                        keep=("line",)).collect()}
    back_p = {r.line: (r.label, r.features) for r in
              parse_labeled_points(lines.withColumnRenamed("p", "value"), keep=("line",)).collect()}
    for i, r in enumerate(rows):
        assert back_v[i] == list(r[1:])
        assert back_p[i] == (r[0], list(r[1:]))
        assert not any(math.isnan(x) for x in back_v[i])


def test_lines_of_many_numbers_get_an_error_and_the_next_line_parses(spark):
    from rill.functions.records import with_labeled_point, with_vector
    many = ",".join(["1.5"] * 100_000)
    vectors = [f"[{many}]", f"(100000,[{','.join(map(str, range(2000)))}],[{','.join(['1'] * 2000)}])", "[1,2,3]"]
    rows = with_vector(spark.createDataFrame([(v,) for v in vectors], "value string"), "value", 3).collect()
    assert [r.error for r in rows] == ["wrong_dimension", "wrong_dimension", None]
    points = [f"(1, [{many}])", "1," + many.replace(",", " "), "1,1 2 3"]
    rows = with_labeled_point(spark.createDataFrame([(v,) for v in points], "value string"), "value", 3).collect()
    assert [r.error for r in rows] == ["wrong_dimension", "wrong_dimension", None]


def test_only_the_six_white_space_characters_are_stripped(spark):
    from rill.functions.records import strip_ws
    inner = "\u00a0\u001c a \t b\u2003"
    texts = [f" \t\n\r\f\x0B{inner}\x0B\f\r\n\t ", " \t ", "", None]
    stripped = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", strip_ws(F.col("t")).alias("t"))
    assert [r.t for r in stripped.orderBy("i").collect()] == [inner, "", "", None]
    # No regular expression: a line is stripped several times while it is parsed.
    assert "regexp_replace" not in stripped._jdf.queryExecution().toString()


def test_usual_lines_parse_like_the_same_numbers_with_spaces(spark):
    numbers = ["0", "-0", "1.5", "-7.605696729532892", "2.5e-7", "1E-400", "9" * 99, "9" * 400, "1e999", "+1", ".5", "1.", "1 2", "x", ""]
    pairs = [(f"[{a},3]", f"[ {a} , 3 ]", f"({a}, [3,{a}])", f"( {a} , [ 3 , {a} ] )") for a in numbers]
    lines = spark.createDataFrame(pairs, "v string, v2 string, p string, p2 string").withColumn("line", F.monotonically_increasing_id())

    def parsed(parse, col):
        return [tuple(map(str, r)) for r in parse(lines, 2, col, keep=("line",)).orderBy("line").collect()]
    assert parsed(parse_vectors, "v") == parsed(parse_vectors, "v2")
    assert parsed(parse_labeled_points, "p") == parsed(parse_labeled_points, "p2")
