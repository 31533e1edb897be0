"""Phrases of two to four words that occur together more often than apart, per language.

The texts are indexed in shards of bounded size. A shard's index sorts all places by the words that
start there, so the occurrences of a phrase are one interval of rows. Each row knows the row of the
next place; read backwards, this is the Burrows-Wheeler step from a word to the one before it. An
interval is extended to the left by that step, for all phrases and all words at once, and to the
right by the words inside it. So every phrase is listed once per shard, with its count.

Most phrases are rare, and moving them all would cost several times the size of the texts. Shards
therefore send hashes first: four bytes and a small count for each phrase. Their sums mark, in a
bitmap of fixed size, which phrases can reach the least count. Only those are then sent as words and
summed exactly. The bitmap saves work and decides nothing: a phrase that it lets through by chance is
left out by its exact count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.near_duplicates import mix
from rill.llm.tables import read_table, settled

LONGEST = 4
#: Text that one index covers, but for texts that are longer themselves.
SHARD_BYTES = 8 << 20
#: Text whose phrase hashes one task sums.
RANGE_BYTES = 32 << 20
#: Size of the bitmap of frequent phrases that every task gets.
FILTER_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK, BREAK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
BLANK[[0x09, 0x20]] = True
BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass(frozen=True)
class Words:
    """The words of some texts: the number of each, the piece of text that it stands in, and for each
    number its language and spelling."""

    numbers: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array, langs: pa.Array) -> Words:
    """Lower-case A to Z, split at punctuation and line ends into pieces, and these at blanks."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    chars = LOWER[np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    begins = ends[:-1][np.diff(ends) > 0]
    breaks = BREAK[chars]
    inside = ~(BLANK[chars] | breaks)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[begins] |= inside[begins]
    places = np.flatnonzero(starts)
    passed = breaks.astype(np.int32)
    passed[begins] += 1
    pieces = np.cumsum(passed, dtype=np.int32)[places]
    letters = chars[inside]
    offsets = np.append((np.cumsum(inside, dtype=np.int64) - 1)[places], len(letters))
    words = pa.Array.from_buffers(pa.large_string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    words = words.dictionary_encode()
    known = langs.fill_null("und").dictionary_encode()
    text = np.searchsorted(ends, places, side="right") - 1
    both = np.asarray(known.indices, dtype=np.int64)[text] * max(len(words.dictionary), 1) + np.asarray(words.indices)
    numbers, pairs = pd.factorize(both)
    lang, word = np.divmod(pairs, max(len(words.dictionary), 1))
    return Words(numbers, pieces, np.asarray(known.dictionary.take(pa.array(lang)), dtype=object),
                 words.dictionary.take(pa.array(word)))


class PhraseIndex:
    """The places of all words, sorted by the four words that start there.

    ``order`` has the place of each row, and ``after`` the row of the place that follows it in the same
    piece, or -1. ``after`` undoes the Burrows-Wheeler step, which goes from a row to that of the word before.
    """

    def __init__(self, numbers: np.ndarray, pieces: np.ndarray):
        rank = numbers.astype(np.int64)
        for ahead in (1, 2):
            later = np.zeros(len(rank), dtype=np.int64)
            later[:-ahead] = np.where(pieces[:-ahead] == pieces[ahead:], rank[ahead:] + 1, 0)
            keys = rank << 32 | later
            self.order = np.argsort(keys, kind="stable")
            ordered = keys[self.order]
            rank = np.empty_like(keys)
            rank[self.order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1])[:len(keys)])
        rows = np.empty_like(self.order)
        rows[self.order] = np.arange(len(rows))
        follows = np.append(pieces[1:] == pieces[:-1], False)[:len(rows)]
        self.after = np.where(follows, np.append(rows[1:], -1)[:len(rows)], -1)[self.order]
        self.first = numbers[self.order]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: a place of every phrase of that length, and its count."""
        turns = np.append(True, self.first[1:] != self.first[:-1])[:len(self.first)]
        new, whole = turns, np.ones(len(turns), dtype=bool)
        for length in range(1, LONGEST + 1):
            if length > 1:
                # A row belongs to word c before phrase W if it starts with c and the next place is in W's interval.
                interval = np.append(np.where(whole, np.cumsum(new), 0), 0)[self.after]
                whole = interval > 0
                new = turns | np.append(True, interval[1:] != interval[:-1])[:len(turns)]
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(new)))
            full = whole[starts]
            yield length, self.order[starts[full]], counts[full]


def phrase_hashes(words: Words, places: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of phrases, equal in all shards."""
    by_word = pd.util.hash_array(np.asarray(words.spellings, dtype=object), categorize=False)
    by_word = mix(by_word + pd.util.hash_array(words.langs, categorize=True) * np.uint64(31))
    out = np.zeros(len(places), dtype=np.uint64)
    for k in range(length):
        out = mix(out + np.uint64(k + 1)) ^ by_word[words.numbers[places + k]]
    return mix(out)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of (text, lang) rows in shards of bounded size."""
    texts, langs, held = [], [], 0
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(0)).fill_null(0), dtype=np.int64))
        cuts = np.flatnonzero(np.diff((held + sizes) // SHARD_BYTES, prepend=held // SHARD_BYTES)) + 1
        at = 0
        for cut in [*cuts.tolist(), None]:
            part = batch.slice(at, None if cut is None else cut - at)
            texts.append(part.column(0))
            langs.append(part.column(1))
            if cut is not None:
                yield split_words(pa.concat_arrays(texts), pa.concat_arrays(langs))
                texts, langs, at = [], [], cut
        held = (held + int(sizes[-1]) if len(sizes) else held) % SHARD_BYTES
    if texts:
        yield split_words(pa.concat_arrays(texts), pa.concat_arrays(langs))


def frequent_phrases(texts: DataFrame, least: int) -> tuple[int, np.ndarray]:
    """The bitmap of phrases (of rows text, lang) whose hashes occur ``least`` times, and the number of its ranges."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 64 + size // RANGE_BYTES
    bits = FILTER_BYTES * 8 // ranges // 8 * 8
    most = min(least, 255)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _shards(batches):
            found = [(phrase_hashes(words, places, length), counts) for length, places, counts
                     in PhraseIndex(words.numbers, words.pieces).phrases()]
            hashes = np.concatenate([h for h, _ in found])
            counts = np.minimum(np.concatenate([c for _, c in found]), most).astype(np.uint8)
            part = ((hashes >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            low, counts, part = hashes[order].astype(np.uint32), counts[order], part[order]
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
            ends = np.append(cuts[1:], len(part))[:len(cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts]), pa.array([low[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], ["part", "hashes", "counts"])

    def summed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["hashes"]), dtype=np.uint32)
        counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.uint8)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        # A sum from ``most`` on counts as frequent, so that counts fit into a byte.
        often = np.add.reduceat(counts[order], starts, dtype=np.int64) >= most
        marks = np.zeros(bits, dtype=bool)
        marks[hashes[starts[often]] % bits] = True
        return pd.DataFrame({"part": [key[0]], "marks": [np.packbits(marks).tobytes()]})

    rows = (texts.mapInArrow(hashed, "part bigint, hashes binary, counts binary")
            .groupBy("part").applyInPandas(summed, "part bigint, marks binary"))
    marks = np.zeros((ranges, bits // 8), dtype=np.uint8)
    for row in rows.toLocalIterator():
        marks[row.part] = np.frombuffer(row.marks, dtype=np.uint8)
    return ranges, marks


def phrase_counts(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, a): how often each phrase of one to four words occurs, if ``least`` times or more.

    One more row per language, with zero words, has the number of all its words. A null language
    counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    ranges, marks = frequent_phrases(texts, least)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        names = ["lang", "phrase", "words", "a"]
        for words in _shards(batches):
            totals = pd.Series(words.langs[words.numbers]).value_counts()
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals.index, pa.string()), pa.array([""] * len(totals), pa.string()),
                 pa.array(np.zeros(len(totals), dtype=np.int32)), pa.array(totals.to_numpy(dtype=np.int64))], names)
            for length, places, counts in PhraseIndex(words.numbers, words.pieces).phrases():
                hashes = phrase_hashes(words, places, length)
                part = (hashes >> np.uint64(32)) % np.uint64(ranges)
                bit = hashes.astype(np.uint32) % (marks.shape[1] * 8)
                kept = (marks[part, bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
                places, counts = places[kept], counts[kept]
                spelled = [words.spellings.take(pa.array(words.numbers[places + k])) for k in range(length)]
                phrase = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.langs[words.numbers[places]], pa.string()), phrase.cast(pa.string()),
                     pa.array(np.full(len(places), length, dtype=np.int32)), pa.array(counts.astype(np.int64))], names)

    rows = texts.mapInArrow(counted, "lang string, phrase string, words int, a bigint")
    return rows.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).filter((F.col("words") == 0) | (F.col("a") >= least))


def _head(n: Column | int) -> Column:
    return F.substring_index("phrase", " ", n) if isinstance(n, int) else F.call_function("substring_index", "phrase", F.lit(" "), n)


def collocations(docs: DataFrame, least: int = 30, covered: float = 0.8, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of two to four words that occur ``least`` times or more, with how firmly they hold together.

    Cut after its first k words, a phrase that occurs ``a`` times falls into parts that occur ``l`` and
    ``r`` times; its score is ``floor(2000000 * a / (l + r))``, a million if the parts never occur apart.
    The weakest cut counts, the first one on ties. ``longer`` is the count of the most frequent phrase
    that has one word more on either side; phrases of which it makes up ``covered`` or more are left
    out, as they are parts of that phrase. Returns lang, phrase, a, l, r, n (words of the language),
    score and longer. A table without words gives no rows.
    """
    counts = settled(phrase_counts(docs, least, text, lang))
    known = counts.filter("words > 0")
    words = F.col("words")
    extended = known.filter("words > 2").select("lang", "a", F.explode(F.array(_head(words - 1), _head(1 - words))).alias("phrase"))
    extended = extended.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = F.lit(round(covered * 100)).cast("decimal(20,0)")
    kept = (known.filter("words > 1").join(extended, ["lang", "phrase"], "left").withColumn("longer", F.coalesce("longer", F.lit(0).cast("long")))
            .filter(F.col("longer") * F.lit(100).cast("decimal(20,0)") < whole * F.col("a")))
    k = F.col("k")
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1)))
            .withColumns({"head": _head(k), "tail": _head(k - words)}))
    parts = known.filter(words < LONGEST)
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
            .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
            .withColumn("score", F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as bigint)")))
    weakest = cuts.groupBy("lang", "phrase", "a", "longer").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    totals = counts.filter("words = 0").select("lang", F.col("a").alias("n"))
    return (weakest.join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "longer"))


def top_collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """The ``top`` firmest phrases of each language of the documents, with their rank."""
    found = collocations(read_table(spark, folder, "documents"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (found.withColumn("rank", place).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "longer"))
