"""Near-duplicate classes of documents by minwise hashing with darts.

A document is the set of its five-word sequences, however often each occurs. Each sequence owns a
strip as wide as its weight, on which hashed darts arrive one after another; each dart hits one of
the signature's coordinates, and the earliest dart of each coordinate is kept. Two documents agree
in a coordinate with the probability of their weighted Jaccard similarity. All weights are one here,
so this is the similarity of the sets that links are defined by. Throwing stops as soon as all
coordinates are hit, so the work per document is its length plus a constant.

Bands of the signature give buckets. In each bucket every text is compared with the first one, and
the exact similarity of the two sets decides. Those that are not similar stay for the next pass,
with more texts to compare with, until none is left. So a group of near copies of any size costs
one comparison per member, no pair is decided by the signature, and no bucket is capped. Texts that
could be similar to a member that had left by then are compared with it at the end. Equal texts
count as one text throughout, and links are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.licences import words_of
from rill.llm.tables import read_table, settled, text_or_empty

SHINGLE = 5
BANDS, ROWS = 21, 6
COORDINATES = BANDS * ROWS
#: Documents whose darts are in memory at once.
BLOCK = 256
#: 64-bit words of the bitmaps that rule out pairs before their sets are compared; a power of two.
PARITY_WORDS = 16
#: Allowance for rounding where similarities are subtracted.
ROUNDING = 1e-9


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each input bit changes each output bit with probability one half."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of five consecutive words, and the document of each. A document of one to four words
    has one sequence."""
    padded = np.where(lengths > 0, np.maximum(lengths, SHINGLE), 0)
    starts = np.cumsum(padded) - padded
    row = np.zeros(int(padded.sum()) + SHINGLE, dtype=np.uint64)
    row[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(words))] = words
    counts = np.maximum(padded - SHINGLE + 1, 0)
    places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
    out = row[places]
    for k in range(1, SHINGLE):
        out = mix(out + np.uint64(k)) ^ row[places + k]
    return mix(out), np.repeat(np.arange(len(lengths)), counts)


def distinct_pairs(elements: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (element, document) pairs."""
    order = np.lexsort((elements, docs))
    elements, docs = elements[order], docs[order]
    new = np.ones(len(elements), dtype=bool)
    new[1:] = (elements[1:] != elements[:-1]) | (docs[1:] != docs[:-1])
    return elements[new], docs[new]


def dart_signatures(elements: np.ndarray, docs: np.ndarray, weights: np.ndarray, n_docs: int, patience: float = 5.0) -> np.ndarray:
    """The arrival time of the earliest dart for each document and coordinate.

    ``elements``, ``docs`` and ``weights`` are parallel; documents without elements keep infinity.
    Times are rounded to 32 bits, so processors that differ in the last bit of a logarithm agree.
    """
    out = np.full(n_docs * COORDINATES, np.inf, dtype=np.float64)
    mass = np.bincount(docs, weights, n_docs)
    limit = COORDINATES * (np.log(COORDINATES) + patience) / np.maximum(mass, 1e-9)
    # Strips are thrown at in pieces of width one; of the last piece only a part belongs to the element.
    pieces = np.ceil(weights - 1e-12).astype(np.int64)
    number = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    seeds = mix(np.repeat(elements, pieces) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    part, owner = np.repeat(weights, pieces) - number, np.repeat(docs, pieces)
    time, end = np.zeros(len(seeds)), limit[owner]
    while len(seeds):
        seeds = mix(seeds + np.uint64(0xD1B54A32D192ED03))
        time = time - np.log1p(-(seeds >> np.uint64(11)).astype(np.float64) / (1 << 53))
        alive = time < end
        seeds, time, part, owner, end = seeds[alive], time[alive], part[alive], owner[alive], end[alive]
        aim = mix(seeds)
        inside = (aim >> np.uint64(32)).astype(np.float64) / (1 << 32) < part
        coordinate = (aim & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES
        np.minimum.at(out, owner[inside] * COORDINATES + coordinate[inside], time[inside])
    out = out.reshape(n_docs, COORDINATES)
    short = np.isinf(out).any(axis=1) & (mass > 0)
    if short.any():
        mine = short[docs]
        renumbered = np.cumsum(short) - 1
        out[short] = dart_signatures(elements[mine], renumbered[docs[mine]], weights[mine], int(short.sum()), 2 * patience)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    bits = signatures.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + bits[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            column = rows.column(1)
            lengths = np.diff(np.asarray(column.offsets)).astype(np.int64)
            words = np.asarray(column.flatten()).view(np.uint64)
            elements, docs = distinct_pairs(*shingles(words, lengths))
            signature = dart_signatures(elements, docs, np.ones(len(elements)), rows.num_rows)
            keys = band_keys(signature)
            offsets = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["id", "bands"])


def text_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, id) of the bands of ``texts`` (id, text) that more than one text shares."""
    hashed = texts.select("id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    rows = settled(hashed.filter(F.size("words") > 0).mapInArrow(_sign, "id bigint, bands array<bigint>")
                   .select("id", F.explode("bands").alias("bucket")))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    return rows.join(shared, "bucket")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(id, set): the distinct five-word sequences of each text as sorted-free 32-bit hashes."""
    at = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))
    windows = F.transform(at, lambda i: F.hash(*(F.get("words", i + k) for k in range(SHINGLE))))
    return (texts.select("id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
            .select("id", F.array_distinct(windows).alias("set")))


def compared_pairs(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """(id, first, alike) of compared texts, found by comparing the members of each bucket with its
    first one, then those that are not similar to it with the next 4, 16, 64 and so on.

    Pairs whose similarity ``alike`` is below ``2 * similarity - 1`` are left out.
    """
    compared, width = None, 1
    a = sets.select("id", F.col("set").alias("one"))
    b = sets.select(F.col("id").alias("first"), F.col("set").alias("other"))
    while True:
        if width == 1:
            firsts = buckets.groupBy("bucket").agg(F.min("id").alias("first"))
        else:
            place = F.row_number().over(Window.partitionBy("bucket").orderBy("id"))
            firsts = buckets.withColumn("place", place).filter(F.col("place") <= width).select("bucket", F.col("id").alias("first"))
        members = settled(buckets.join(firsts, "bucket").filter("id > first"))
        if members.isEmpty():
            return compared
        scored = members.select("id", "first").distinct().join(a, "id").join(b, "first").select("id", "first", jaccard().alias("alike"))
        near = settled(scored.filter(F.col("alike") >= 2 * similarity - 1 - ROUNDING))
        compared = near if compared is None else compared.unionByName(near)
        found = near.filter(F.col("alike") >= similarity)
        done = members.join(found, ["id", "first"]).select("bucket", "id").unionByName(firsts.select("bucket", F.col("first").alias("id")))
        buckets = settled(members.select("bucket", "id").distinct().join(done.distinct(), ["bucket", "id"], "left_anti"))
        width *= 4


def jaccard() -> Column:
    """The Jaccard similarity of the sets ``one`` and ``other``."""
    both = F.size(F.array_intersect("one", "other"))
    return both / (F.size("one") + F.size("other") - both)


def set_outlines(sets: DataFrame) -> DataFrame:
    """(id, size, held, parity): the size of each set, how many of its elements another set holds
    too, and a bitmap in which each element flips one bit."""
    elements = sets.select("id", F.explode("set").alias("element"))
    alone = (elements.groupBy("element").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
             .groupBy("id").agg(F.count("*").alias("alone")))
    flips = [F.bit_xor(F.expr(f"if((element >> 6 & {PARITY_WORDS - 1}) = {k}, shiftleft(1L, element & 63), 0L)"))
             for k in range(PARITY_WORDS)]
    return (elements.groupBy("id").agg(F.count("*").alias("size"), F.array(*flips).alias("parity")).join(alone, "id", "left")
            .select("id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("held"), "parity"))


def least_difference(one: str, other: str) -> Column:
    """A lower bound for the number of elements that only one of two sets holds, from their bitmaps:
    common elements flip the same bits, so every bit that differs needs an element of its own."""
    bits = [F.bit_count(F.col(one)[k].bitwiseXOR(F.col(other)[k])) for k in range(PARITY_WORDS)]
    return sum(bits[1:], bits[0])


def links_past_firsts(compared: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (id, first) between texts that shared a bucket but were not compared, because one of
    them was already linked to a first text to which the other is not similar.

    Texts that are in the first text's class by other links need no comparison. For the others, three
    bounds leave out pairs that cannot be similar. One minus the similarity is a distance, so by the
    triangle inequality the similarities to the same first text differ by at most
    ``1 - similarity``. Two sets share no more than what either has in common with any other set,
    which decides for most texts before they meet a partner. And bitmaps of two sets differ in no
    more bits than the sets differ in elements, which decides for most pairs of short texts.
    """
    apart = settled(compared.filter(F.col("alike") < similarity)
                    .join(classes, "id", "left").withColumnRenamed("class", "mine")
                    .join(classes.select(F.col("id").alias("first"), F.col("class").alias("theirs")), "first")
                    .filter(~F.col("mine").eqNullSafe(F.col("theirs"))).select("id", "first", "alike"))
    joined = (compared.filter(F.col("alike") >= similarity)
              .join(apart.select("first").distinct(), "first", "left_semi")
              .select("first", F.col("id").alias("inner"), F.col("alike").alias("close")))
    involved = apart.select("id").unionByName(joined.select(F.col("inner").alias("id"))).distinct()
    sizes = settled(set_outlines(sets.join(involved, "id", "left_semi")))
    joined = joined.join(sizes.select(F.col("id").alias("inner"), F.col("size").alias("inner_size"),
                                      F.col("held").alias("inner_held"),
                                      F.col("parity").alias("inner_parity")), "inner")
    smallest = joined.groupBy("first").agg(F.min("inner_size").alias("smallest"))

    def possible(held: Column, other_size: str) -> Column:
        return held * (1 + similarity) + ROUNDING >= similarity * (F.col("size") + F.col(other_size))
    # Sets of that similarity differ in at most this part of their summed sizes.
    most = (1 - similarity) / (1 + similarity)
    hopeful = apart.join(sizes, "id").join(smallest, "first").filter(possible(F.col("held"), "smallest"))
    pairs = (hopeful.join(joined, "first")
             .filter((F.col("close") - F.col("alike") <= 1 - similarity + ROUNDING)
                     & possible(F.least("held", "inner_held"), "inner_size")
                     & (least_difference("parity", "inner_parity") <= most * (F.col("size") + F.col("inner_size")) + ROUNDING))
             .select("id", F.col("inner").alias("first")).distinct())
    return (pairs.join(sets.select("id", F.col("set").alias("one")), "id")
            .join(sets.select(F.col("id").alias("first"), F.col("set").alias("other")), "first")
            .filter(jaccard() >= similarity).select("id", "first"))


def bucket_classes(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """(id, class) of the texts with a similar text in one of their buckets; None if no bucket has
    two texts."""
    compared = compared_pairs(buckets, sets, similarity)
    if compared is None:
        return None
    links = compared.filter(F.col("alike") >= similarity).select("id", "first")
    classes = link_classes(links)
    more = settled(links_past_firsts(compared, classes, sets, similarity))
    return classes if more.isEmpty() else link_classes(links.unionByName(more))


def link_classes(links: DataFrame) -> DataFrame:
    """(id, class) of all linked ids; the class is its smallest id.

    Every pass points each id at the smallest class among its neighbours' and its own, then at that
    one's class, so chains shorten by half or more.
    """
    both = settled(links.select("id", F.col("first").alias("other"))
                   .unionByName(links.select(F.col("first").alias("id"), F.col("id").alias("other"))).distinct())
    classes = settled(both.groupBy("id").agg(F.least("id", F.min("other")).alias("class")))
    while True:
        theirs = classes.select(F.col("id").alias("other"), F.col("class").alias("near"))
        near = both.join(theirs, "other").groupBy("id").agg(F.min("near").alias("near"))
        stepped = classes.join(near, "id").select("id", "class", F.least("class", "near").alias("next"))
        beyond = classes.select(F.col("id").alias("next"), F.col("class").alias("far"))
        new = settled(stepped.join(beyond, "next").select("id", "class", F.least("next", "far").alias("new")))
        changed = not new.filter("new != class").isEmpty()
        classes = new.select("id", F.col("new").alias("class"))
        if not changed:
            return classes


def duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``: the smallest ``doc_id`` of its near duplicates.

    Texts are linked if their sets of five-word sequences (lower case, without punctuation) have a
    Jaccard similarity of at least ``similarity``, and equal texts always; links are transitive. A
    text without words is a class of its own unless equal texts exist; a null text is never linked.
    """
    keyed = docs.select("doc_id", F.sha2(F.col(text), 256).alias("key"))
    same = settled(keyed.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("id")))
    members = settled(keyed.join(same, "key", "left").select("doc_id", F.coalesce("id", "doc_id").alias("id")))
    texts = docs.select(F.col("doc_id").alias("id"), text_or_empty(text).alias("text"))
    buckets = settled(text_buckets(texts).join(members.select("id").distinct(), "id", "left_semi"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    needed = buckets.join(shared, "bucket", "left_semi").select("id").distinct()
    sets = settled(shingle_sets(texts.join(needed, "id", "left_semi")))
    classes = bucket_classes(buckets, sets, similarity)
    if classes is None:
        return members.select("doc_id", F.col("id").alias("class_id"))
    return (members.join(classes, "id", "left")
            .select("doc_id", F.coalesce("class", "id").alias("class_id")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
