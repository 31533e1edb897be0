"""Licence scan by a positional index of rare licence words.

Every template is a short word sequence. Its postings are its words that the fewest documents
hold. A document is searched only where one of those words stands: the position of the word minus
its offset in the template gives the place where the template would begin, and the template's
other words are compared at their relative positions from there. A place counts if enough words
agree and the template's key phrase stands there word for word. In templates longer than their key
phrase words may be added or left out: the place is then counted from the key phrase, and the other
words may stand up to ``SLACK`` words off. Phrases marked ``exact`` need all their words; because
each holds its rarest word, no place is missed.

The scan is one projection per document without a shuffle. Only the document frequencies of the
template words, at most one number per word, come to Spark's driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.tables import read_table, text_or_empty

#: What separates words: ASCII characters other than digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    words: str
    key: str
    exact: bool = False
    #: Words of which none may be among the two that follow.
    barred: tuple[str, ...] = ()


#: How many words a template's words may stand before or after their places.
SLACK = 3

#: Licence phrases in lower-case words; ``key`` is the part that must stand word for word. A licence
#: that texts call by its name or identifier has only that, as the words around it vary.
TEMPLATES = (
    Template("cc-by", "cc by", "cc by", True),
    Template("gpl", "general public license", "general public license", True),
    Template("reserved", "all rights reserved", "all rights reserved", True),
    Template("agpl", "affero general public license", "affero general public license"),
    Template("agpl", "agpl 3 0", "agpl 3 0"),
    Template("agpl", "agplv3", "agplv3"),
    Template("apache-2.0", "apache license", "apache license", barred=("1", "v1")),
    Template("apache-2.0", "apache 2 0", "apache 2 0"),
    Template("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
             "except in compliance with the license"),
    Template("bsd", "bsd license", "bsd license"),
    Template("bsd", "bsd 2 clause", "bsd 2 clause"),
    Template("bsd", "bsd 3 clause", "bsd 3 clause"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
                    "are permitted provided that the following conditions are met",
             "source and binary forms"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-nc", "attribution noncommercial", "attribution noncommercial"),
    Template("cc-by-nd", "cc by nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc-by-sa", "attribution sharealike", "attribution sharealike"),
    Template("cc0", "cc0", "cc0"),
    Template("gpl", "gpl 2 0", "gpl 2 0"),
    Template("gpl", "gpl 3 0", "gpl 3 0"),
    Template("gpl", "gplv2", "gplv2"),
    Template("gpl", "gplv3", "gplv3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation",
             "can redistribute it and or modify it"),
    Template("isc", "isc license", "isc license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
                    "with or without fee is hereby granted", "with or without fee"),
    Template("lgpl", "lesser general public license", "lesser general public license"),
    Template("lgpl", "lgpl 2 1", "lgpl 2 1"),
    Template("lgpl", "lgpl 3 0", "lgpl 3 0"),
    Template("lgpl", "lgplv3", "lgplv3"),
    Template("mit", "mit license", "mit license"),
    Template("mit", "mit licensed", "mit licensed"),
    Template("mit", "license identifier mit", "license identifier mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
                    "this software and associated documentation files", "hereby granted free of charge"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
                    "portions of the software", "copies or substantial portions"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("mpl", "mpl 2 0", "mpl 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text. ``lower`` also changes letters beyond ASCII, which changes
    neither where words end nor whether a word equals one of plain ASCII letters."""
    return F.filter(F.split(F.lower(text), SEPARATOR), lambda w: w != "")


def document_frequency(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the (fixed, small) vocabulary stands."""
    found = F.array_distinct(F.filter(words_of(text_or_empty(text)), lambda w: w.isin(vocabulary)))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in rows}


def _postings(templates, frequency: dict[str, int], anchors: int) -> list[tuple[str, Column]]:
    """One entry per template and rare word: the word, its offset and what to verify."""
    entries = []
    for t in templates:
        words, key = t.words.split(), t.key.split()
        key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))
        for offset in rare[:1 if t.exact else anchors]:
            entries.append((words[offset], F.struct(
                F.lit(words[offset]).alias("word"), F.lit(offset).alias("offset"),
                F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"),
                F.array(*map(F.lit, words)).alias("words"),
                F.array(*map(F.lit, t.barred)).cast("array<string>").alias("barred"),
                F.lit(key_at).alias("key_at"), F.array(*map(F.lit, key)).alias("key"),
                F.lit(0 if words == key else SLACK).alias("slack"))))
    return entries


def scan_licences(docs: DataFrame, text: str = "text", templates=TEMPLATES, anchors: int = 2,
                  min_share: float = 0.8) -> DataFrame:
    """Add ``n_words`` and ``licences``, an array of (label, exact, start, share), to ``docs``.

    ``start`` counts words from 0, back from the key phrase, and may lie before the text if its first
    words are missing; ``share`` is the part of the template's words that stand near
    their places (1.0 for exact phrases), at least ``min_share``. A null text counts as empty and
    has no words and no licences. Columns of the same names in ``docs`` are replaced.
    """
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    postings = _postings(templates, document_frequency(docs, text, vocabulary), anchors)
    rare = sorted({p[0] for p in postings})
    words = F.col("_words")

    steps = F.array(*(F.lit(d) for d in sorted(range(-SLACK, SLACK + 1), key=abs)))
    near = lambda p: F.slice(steps, F.lit(1), 2 * p["slack"] + 1)
    stands = lambda w, at: F.coalesce(F.get(words, at) == w, F.lit(False))

    def begin(hit: Column, p: Column) -> Column:
        """Where the template begins, counted back from the key phrase; null if that isn't near."""
        at = F.transform(near(p), lambda d: hit - p["offset"] + d)
        return F.get(F.filter(at, lambda start: F.forall(
            F.transform(p["key"], lambda w, i: stands(w, start + p["key_at"] + i)), lambda found: found)), F.lit(0))

    def place(start: Column, p: Column) -> Column:
        agree = F.transform(p["words"], lambda w, i: F.exists(near(p), lambda d: stands(w, start + i + d)))
        after = F.array(*(F.get(words, start + F.size(p["words"]) + k) for k in range(2)))
        return F.struct(p["label"].alias("label"), p["exact"].alias("exact"), start.cast("long").alias("start"),
                        (F.size(F.filter(agree, lambda a: a)) / F.size(agree)).alias("share"),
                        (~F.coalesce(F.arrays_overlap(after, p["barred"]), F.lit(False))).alias("free"))

    index = F.array(*(entry for _, entry in postings))
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(rare), i)))
    begins = F.flatten(F.transform(F.col("_hits"), lambda hit: F.transform(
        F.filter(index, lambda p: p["word"] == F.get(words, hit)), lambda p: F.struct(begin(hit, p).alias("start"), p.alias("p")))))
    places = F.transform(F.filter(begins, lambda b: b["start"].isNotNull()), lambda b: place(b["start"], b["p"]))
    kept = F.filter(places, lambda m: m["free"] & (m["share"] >= F.when(m["exact"], 1.0).otherwise(min_share)))
    found = F.array_distinct(F.transform(kept, lambda m: F.struct(
        m["label"].alias("label"), m["exact"].alias("exact"), m["start"].alias("start"),
        m["share"].alias("share"))))
    return (docs.withColumn("_words", words_of(text_or_empty(text)))
            .withColumn("_hits", hits)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("licences", found)
            .drop("_words", "_hits"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("licences")
    base = F.filter(found, lambda m: m["exact"])
    label = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    return scan_licences(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        label(base).alias("base_labels"), label(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda m: m["share"])), F.lit(0.0)).alias("score"))
