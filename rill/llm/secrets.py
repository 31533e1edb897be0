"""Secret scan: known forms of credentials, and long tokens that pass tests of randomness.

Known forms are found by pattern. Other tokens of twenty characters or more are read in the
encoding that their characters imply (hexadecimal, base32, base36 or base64), and three tests
compare them with a uniform random string in it: a chi-squared test of the characters, a test of
the number of runs in the upper and lower half of the alphabet, and one of the correlation between
neighbours. A token that fails them is not random.

Short words and names joined together can pass, as they are too short for these tests to tell. So
each token that passes is also held against written text, by how many of its neighbouring
characters are pairs that text has. As a long token tells more than a short one, tokens are judged
among those of their length class, and in each the false discovery rate is held (Benjamini and
Hochberg): of the tokens reported as secrets, at most that part is expected to be text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.tables import read_table, settled, text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Alphabets in value order, tried from the narrowest. A token must hold a digit and a letter.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)

#: Pairs of letters that are common in written English, German, French and Spanish.
COMMON_PAIRS = """
    th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea
    ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie
    wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab
    gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da cr cl du ga
    qu ue""".split()
#: The least part of neighbouring characters in names and joined words that are such pairs. In running
#: text it is about 0.8.
TEXT_PAIRS = 0.6
#: The part of random strings that the tests of randomness may reject.
REJECTED = 0.001


def spans(text: Column, pattern: str, least: int = 1, group: int = 0) -> Column:
    """Places of the pattern's leftmost matches that do not overlap, as (start, end, found).

    Counted in code points, end exclusive. Matches whose ``group`` has fewer than ``least``
    characters are dropped after matching, so they still cover their text.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"), gaps.alias("gap"))
    kind = "array<struct<start:int,end:int,found:string,part:string>>"
    placed = F.aggregate(
        F.filter(matches, lambda m: m["found"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("all")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["found"])).alias("at"),
            F.concat(acc["all"], F.array(F.struct(
                (acc["at"] + m["gap"]).alias("start"), (acc["at"] + m["gap"] + F.length(m["found"])).alias("end"),
                m["found"].alias("found"), m["part"].alias("part")))).alias("all")),
        lambda acc: acc["all"])
    kept = F.transform(F.filter(placed, lambda m: F.length(m["part"]) >= least),
                       lambda m: F.struct(m["start"], m["end"], m["found"]))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), kept).otherwise(none)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(token: Column) -> Column:
    """How probable a uniform random string in the token's own encoding is at least as uneven as
    the token: three times the least of three test results, at most 1. Null if the token has no
    encoding: text and numbers."""
    alphabet = F.when(~F.rlike(token, F.lit("[0-9]")) | ~F.rlike(token, F.lit("[A-Za-z]")), None)
    for pattern, letters in ENCODINGS:
        alphabet = alphabet.when(F.rlike(token, F.lit(pattern)), letters)
    n, size = F.length(token).cast("double"), F.length(alphabet).cast("double")
    chars = F.split(token, "")
    codes = F.transform(chars, lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)

    counts = F.transform(F.array_distinct(chars), lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"))
    free = size - 1
    chi = total(F.transform(counts, lambda c: c * c)) * size / n - n
    z_chi = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))

    halves = F.transform(codes, lambda c: F.when(c < size / 2, 0.0).otherwise(1.0))
    high = total(halves)
    mean = 2 * high * (n - high) / n + 1
    pairs = lambda xs, f: total(F.zip_with(F.slice(xs, F.lit(1), F.length(token) - 1), F.slice(xs, F.lit(2), F.length(token) - 1), f))
    runs = pairs(halves, lambda a, b: F.abs(a - b)) + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
    z_runs = F.abs(runs - mean) / spread

    middle = total(codes) / n
    variance = total(F.transform(codes, lambda c: (c - middle) * (c - middle)))
    z_serial = F.abs(pairs(codes, lambda a, b: (a - middle) * (b - middle)) / F.greatest(variance, F.lit(1e-9))) * F.sqrt(n)
    worst = F.least(upper_tail(z_chi), 2 * upper_tail(z_runs), 2 * upper_tail(z_serial))
    return F.when(alphabet.isNotNull(), F.least(3 * worst, F.lit(1.0)))


def text_evidence(token: Column) -> Column:
    """The logarithm of a bound on how probable joined words hold as few common pairs as the token.

    By Chernoff's bound on the binomial distribution. Two digits side by side say nothing. A pair with
    a separator counts as common, a capital after a small letter does not. At least -100.
    """
    chars = F.split(token, "")
    part = lambda start: F.slice(chars, F.lit(start), F.length(token) - 1)
    pairs = F.filter(F.zip_with(part(1), part(2), lambda a, b: F.concat(a, b)), lambda p: ~F.rlike(p, F.lit("^[0-9]{2}$")))
    common = F.filter(pairs, lambda p: F.rlike(p, F.lit("[+/_-]"))
                      | F.lower(p).isin(COMMON_PAIRS) & ~F.rlike(p, F.lit("^[a-z][A-Z]$")))
    n, k = F.size(pairs), F.size(common)
    few = F.when(k > 0, k * F.log(k / (n * TEXT_PAIRS))).otherwise(0.0)
    rest = F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - TEXT_PAIRS)))).otherwise(0.0)
    return F.when(k < n * TEXT_PAIRS, F.greatest(-few - rest, F.lit(-100.0))).otherwise(0.0)


def secret_thresholds(tokens: DataFrame, rate: float) -> DataFrame:
    """Per length class the weakest evidence against text at which a token is a secret.

    ``tokens`` has ``length_class`` and ``evidence`` in steps of a tenth, so the table of ranks stays
    small whatever the number of tokens. Classes without a secret have no row.
    """
    counts = tokens.groupBy("length_class", "evidence").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("length_class")
    rank = F.sum("n").over(by_class.orderBy("evidence"))
    return (counts.withColumn("limit", F.log(rate * rank / F.sum("n").over(by_class)))
            .filter("evidence <= limit").groupBy("length_class").agg(F.max("evidence").alias("secret_to")))


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, end, kind) by start, then kind, in place of the text.

    Kinds are ``assign`` (a name such as password, a sign and a value of six characters or more),
    ``access`` (access key ids), ``hex`` (24 or more hexadecimal digits) and ``random``. Spans of
    the first three may overlap one another; a ``random`` span overlaps none of them. A null text
    counts as empty. ``rate`` is the false discovery rate of ``random`` spans. A column named
    ``secrets`` in ``docs`` is replaced.
    """
    body = text_or_empty(text)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "secrets")]
    known = docs.select(F.struct(*others).alias("_row"), spans(body, ASSIGN, 6, 2).alias("_assign"),
                        spans(body, ACCESS, 20).alias("_access"), spans(body, HEX).alias("_hex"),
                        spans(body, TOKEN).alias("_tokens"))
    fixed = F.concat("_assign", "_access", "_hex")
    free = F.filter("_tokens", lambda t: ~F.exists("_fixed", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    judged = F.filter(F.transform(free, lambda t: F.struct(
        t["start"], t["end"], F.floor(F.log2(t["end"] - t["start"])).cast("int").alias("length_class"),
        F.when(randomness(t["found"]) >= REJECTED, F.ceil(10 * text_evidence(t["found"])) / 10)
        .when(randomness(t["found"]).isNotNull(), 0.0).alias("evidence"))), lambda t: t["evidence"].isNotNull())
    place = lambda xs, k: F.transform(xs, lambda s: F.struct(s["start"], F.lit(k).alias("rank"), s["end"]))
    found = settled(known.withColumn("_fixed", fixed).select(
        "_row", F.concat(*(place(f"_{kind}", k) for k, kind in enumerate(KINDS[:3]))).alias("_known"),
        judged.alias("_judged")))
    limits = secret_thresholds(found.select(F.explode("_judged").alias("t")).select("t.length_class", "t.evidence"), rate)
    # One row with one entry for each length class, at most 31.
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct("length_class", "secret_to"))).alias("_limits"))
    random = F.filter("_judged", lambda t: F.coalesce(t["evidence"] <= F.element_at("_limits", t["length_class"]), F.lit(False)))
    every = F.sort_array(F.concat("_known", place(random, 3)))
    names = F.array(*map(F.lit, KINDS))
    return found.join(F.broadcast(limits), F.lit(True), "left").select("_row", F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind"))).alias("secrets")).select("_row.*", "secrets")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(docs).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter(found, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(found).alias("spans"))
