import random
import re
from collections import Counter

import pytest

from rill.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_collocations(rows, least):
    """The same phrases, counted one by one."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang, *words[i:i + n]] += 1
    frequent = {k: a for k, a in counts.items() if a >= least and len(k) > 2}
    inside = {(k[0], *k[i:i + n]) for k, a in frequent.items() for n in range(2, len(k) - 1) for i in range(1, len(k) - n + 1)
              if 100 * a >= 80 * counts[k[0], *k[i:i + n]]}
    out = set()
    for k, a in frequent.items():
        if k not in inside:
            cuts = [(counts[k[:j + 1]], counts[k[0], *k[j + 1:]]) for j in range(1, len(k) - 1)]
            left, right = min(cuts, key=lambda c: 2000000 * a // (c[0] + c[1]))
            out.add((k[0], " ".join(k[1:]), a, left, right, totals[k[0]], 2000000 * a // (left + right)))
    return out


@pytest.mark.parametrize("shard_bytes", [200, C.SHARD_BYTES])
def test_equals_plain_counting(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(C, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "of", "été", " x", "a\x0bb", "Z", "\U0001f600"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ". ", "\n", " new YORK city "]) for _ in range(rng.randrange(40))),
             rng.choice(["en", "de", None, ""]), "clash") for i in range(120)]
    rows += [(None, None, "en", None), (7, "", None, None), (7, "...", "en", None), rows[0], rows[0], (8, "the of " * 3000, "en", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = C.collocations(df, least=6)
    expected = plain_collocations(rows, 6)
    assert len(expected) > 50
    assert {tuple(r)[:7] for r in found.collect()} == expected


def test_no_words_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([(1, None, None, None), (2, " .", "en", None)], SCHEMA)).count() == 0


def test_each_language_is_ranked_to_its_limit(spark, scratch):
    rows = [(i, "one two. three four. three", lang) for i in range(30) for lang in ("en", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = C.top_collocations(spark, scratch, top=1).collect()
    assert sorted(tuple(r)[:8] for r in found) == [(lang, 1, "one two", 30, 30, 30, 150, 1000000) for lang in ("en", "und")]
