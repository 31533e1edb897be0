"""Benchmark decontamination by q-gram filtering and banded alignment.

Texts and benchmark items are compared as lower-case letters and digits with single blanks. A place
that matches an item of ``m`` characters with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams (the q-gram lemma), all near one diagonal of text position minus
item position. So shared q-grams are counted in overlapping bands of diagonals, bands below the
bound are dropped without loss, and the others are verified by an alignment within the band.

Items too short for that bound are found only where they stand word for word.

Every document is read once where it lies; nothing is shuffled. The benchmark is held by each task
in blocks of bounded size, one pass over the documents for each block. The documents with their marks
are written before the next block is read, so neither a task nor Spark's driver holds two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import read_table, settled

Q = 10
BLANK = 32
#: Powers 1, 2 and 4 of an odd number, modulo 2**64.
POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4)]
#: Characters of text that are compared at once, and of benchmark items that a task holds.
TEXT_BLOCK = 1 << 20
ITEM_BLOCK = 1 << 24
FOUND = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each 16-bit code point the lower-case letter or digit, or a blank."""
    chars = (chr(i) for i in range(1 << 16))
    return np.array([ord(c.lower()[0]) if c.isalnum() else BLANK for c in chars], dtype=np.uint64)


def normalise(text: str, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Normalised characters and the place of each in ``text``; 0 stands at ``breaks``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    wide = codes >= 1 << 16
    chars = _letters()[np.where(wide, 0, codes)]
    chars[wide] = codes[wide]
    if breaks is not None:
        chars[breaks] = 0
    keep = chars != BLANK
    keep[1:] |= chars[:-1] != BLANK
    at = np.flatnonzero(keep)
    return chars[at], at


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ten characters from each place on, from hashes of two, four and eight."""
    if len(chars) < Q:
        return np.empty(0, np.uint64)
    two = chars[:-1] * POWERS[0] + chars[1:]
    four = two[:-2] * POWERS[1] + two[2:]
    eight = four[:-4] * POWERS[2] + four[4:]
    hashes = eight[:-2] * POWERS[1] + two[8:]
    return hashes ^ (hashes >> np.uint64(29))


class Items(NamedTuple):
    """Benchmark items with their q-grams in order of hash."""

    ids: np.ndarray
    chars: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def index_items(rows: list[tuple[int, str]], max_edits: float) -> Items | None:
    """Index (id, text) rows. An item may differ in the part ``max_edits`` of its characters, or in
    fewer if it is so short that the bound on its q-grams would be lost."""
    ids, chars = [], []
    for key, text in rows:
        letters = normalise(text or "")[0]
        letters = letters[:-1] if len(letters) and letters[-1] == BLANK else letters
        if len(letters) >= 2 * Q:
            ids.append(key)
            chars.append(letters)
    if not ids:
        return None
    length = np.array([len(c) for c in chars])
    edits = np.minimum((length * max_edits).astype(int), (length - Q) // Q)
    grams = [gram_hashes(c) for c in chars]
    item = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    seen = np.zeros(1 << 22, dtype=bool)
    seen[every >> np.uint64(42)] = True
    return Items(np.array(ids), chars, edits, length - Q + 1 - edits * Q, every[order], item[order], place[order], seen)


def align(item: np.ndarray, region: np.ndarray, lead: int, band: int) -> tuple[int, int]:
    """The fewest edits between ``item`` and a part of ``region``, and the end of that part.

    The alignment stays in ``band`` diagonals, of which the first ``lead`` lie before the region.
    """
    steps = np.arange(band)
    padded = np.concatenate([np.zeros(lead, region.dtype), region, np.zeros(max(0, len(item) + band - len(region)), region.dtype)])
    cost = np.zeros(band, dtype=np.int64)
    for i, letter in enumerate(item):
        skip = np.append(cost[1:], cost[-1] + 1) + 1
        cost = np.minimum(cost + (padded[i:i + band] != letter), skip)
        cost = np.minimum.accumulate(cost - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), min(max(len(item) + best - lead, 0), len(region))


#: Items of fewer than 2 * Q letters: for each length the ids of the items by their letters.
ShortItems = dict[int, dict[bytes, list[int]]]


def index_short_items(rows: list[tuple[int, str]]) -> ShortItems:
    """Index the (id, text) rows that ``index_items`` leaves out. Items without a letter or digit are in neither."""
    index: ShortItems = {}
    for key, text in rows:
        letters = normalise(text or "")[0]
        letters = letters[:-1] if len(letters) and letters[-1] == BLANK else letters
        letters = letters[1:] if len(letters) and letters[0] == BLANK else letters
        if 0 < len(letters) < 2 * Q:
            index.setdefault(len(letters), {}).setdefault(letters.tobytes(), []).append(key)
    return index


def find_short(chars: np.ndarray, index: ShortItems) -> Iterator[tuple[int, int, int]]:
    """(id, start, end) of each place in normalised characters where an item stands as whole words."""
    edge = np.concatenate([[True], (chars == BLANK) | (chars == 0), [True]])
    starts = np.flatnonzero(edge[:-1])
    for length, items in index.items():
        inside = starts[starts + length <= len(chars)]
        inside = inside[edge[inside + length + 1]]
        weights = np.array([pow(int(POWERS[0]), n, 1 << 64) for n in range(length)], dtype=np.uint64)
        known = np.array([np.sum(np.frombuffer(letters, np.uint64) * weights) for letters in items], dtype=np.uint64)
        hashes = np.zeros(len(inside), np.uint64)
        for n, weight in enumerate(weights):
            hashes += chars[inside + n] * weight
        for start in inside[np.isin(hashes, known)].tolist():
            for key in items.get(chars[start:start + length].tobytes(), ()):
                yield key, start, start + length


def _search(texts: list[str], items: Items | None, short: ShortItems) -> list[list[tuple]]:
    """For each text the best place of each item that it holds, the first of equal ones."""
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    chars, at = normalise("\0".join(texts) + "\0", ends)
    out = _search_long(texts, chars, at, ends, items) if items else [[] for _ in texts]
    seen = set()
    for key, start, end in find_short(chars, short):
        doc = int(np.searchsorted(ends, at[start]))
        if (doc, key) not in seen:
            seen.add((doc, key))
            zero = int(ends[doc - 1]) + 1 if doc else 0
            out[doc].append((int(key), int(at[start]) - zero, int(at[end - 1]) + 1 - zero, 0))
    return out


def _search_long(texts: list[str], chars: np.ndarray, at: np.ndarray, ends: np.ndarray, items: Items) -> list[list[tuple]]:
    hashes = gram_hashes(chars)
    places = np.flatnonzero(items.seen[hashes >> np.uint64(42)])
    first = np.searchsorted(items.grams, hashes[places], "left")
    count = np.searchsorted(items.grams, hashes[places], "right") - first
    found: dict[tuple[int, int], tuple] = {}
    total = int(count.sum())
    if total:
        posting = np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)
        item = items.item[posting]
        longest = max(map(len, items.chars))
        diagonal = np.repeat(places, count) - items.place[posting] + longest
        width = items.edits[item] + 1
        band = diagonal // width
        span = np.int64(len(chars) + 2 * longest + 2)
        keys, hits = np.unique(np.concatenate([item * span + band, item * span + np.maximum(band - 1, 0)]), return_counts=True)
        for key in keys[hits >= items.least[keys // span]]:
            k, begin = int(key // span), int(key % span)
            wide = int(items.edits[k]) + 1
            begin = (begin - 1) * wide - longest
            middle = min(max(begin + 2 * wide + len(items.chars[k]) // 2, 0), len(chars) - 1)
            doc = int(np.searchsorted(ends, at[middle]))
            low = np.searchsorted(at, ends[doc - 1] + 1) if doc else 0
            high = np.searchsorted(at, ends[doc])
            lead = max(low - begin, 0)
            region = chars[begin + lead:max(begin + lead, min(begin + len(items.chars[k]) + 5 * wide, high))]
            edits, end = align(items.chars[k], region, lead, 4 * wide)
            if edits <= items.edits[k] and edits < found.get((doc, k), (items.edits[k] + 1,))[0]:
                begin += lead
                _, back = align(items.chars[k][::-1], region[:end][::-1], wide, 2 * wide + 1)
                zero = int(ends[doc - 1]) + 1 if doc else 0
                found[doc, k] = (edits, int(at[begin + end - back]) - zero, int(at[begin + end - 1]) + 1 - zero)
    out: list[list[tuple]] = [[] for _ in texts]
    for (doc, k), (edits, start, end) in sorted(found.items()):
        out[doc].append((int(items.ids[k]), start, end, edits))
    return out


def _finder(items: Items | None, short: ShortItems):
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        out, block, size = [], [], 0
        for text in texts.fillna(""):
            block.append(text)
            size += len(text)
            if size >= TEXT_BLOCK:
                out += _search(block, items, short)
                block, size = [], 0
        return pd.Series(out + (_search(block, items, short) if block else []), index=texts.index, dtype=object)
    return find


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_edits: float = 0.08,
                  into: str = "passages", least_letters: int = 1) -> DataFrame:
    """Add the column ``into`` to ``docs``: the benchmark items (``item_id``, ``text``) that the text holds.

    An entry has ``item_id``, ``start`` and ``end`` of its best place in characters, and ``edits``.
    At most the part ``max_edits`` of an item's characters differ there. Null and empty texts hold
    none. Items of fewer than twenty letters must stand there as whole words without an edit. As such
    a phrase may well be chance, ``least_letters`` can leave items out that have fewer letters.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK + 1
    none = F.array().cast(FOUND)
    marked = docs.withColumn(into, none)
    searched = False
    for k in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        rows = [(r["item_id"], r["text"]) for r in rows if r["item_id"] is not None]
        items = index_items(rows, max_edits)
        short = {n: found for n, found in index_short_items(rows).items() if n >= least_letters}
        if items is not None or short:
            marked = settled(marked) if searched else marked
            marked = marked.withColumn(into, F.concat(into, _finder(items, short)(F.col(text))))
            searched = True
    return marked


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, folder, "benchmark"))
    # An inner explode would first filter on the size of the array, and search each text twice.
    return marked.select("doc_id", F.explode_outer("passages").alias("p")).filter("p is not null").select("doc_id", "p.*")
