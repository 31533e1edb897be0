"""Mix sources to target weights in blocks of a fixed number of words.

The words of each source, in a pseudorandom order of its documents, are packed into blocks of
equal length. Each source has a target, and as many slots of the mix as blocks reach it. Slots are
dealt over the output shards by independent draws, so that the counts of a source over the shards
are multinomial while its total is exact. The n-th slot of a source holds the block that a
pseudorandom permutation of the source's blocks gives for n; each pass through the blocks has a
permutation of its own, so a source that is taken 1.5 times has half its blocks twice.

Everything is keyed by (source, block) or by a fraction of a source, so a source that holds a third
of all words is spread over as many tasks as its size needs. Draws are hashes of the seed, hence
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.tables import WORD, read_table, settled, text_or_empty

#: Parts of a source within which running totals are formed.
PARTS = 1024
#: Parts of the documents of a source that have about the same size.
SIZE_PARTS = 16
#: Slots that one row expands to.
CHUNK = 4096
#: Multipliers of the permutations: primes, of which one at least has no factor in common with the number of blocks.
STEPS = (1_000_003, 998_244_353)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size`` and ``target``.

    Sources by code point, null last, have the ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; what is above goes to the others by weight.
    The final targets are ``least(most * size, weight * level)`` for one common level, which is the
    largest of the levels that follow from filling the sources in the order of limit by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", turn)
    limit = most * F.col("source_size")
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - before) / weight_left
    return (totals.withColumn("level", level)
            .select("source", "source_size", F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target")))


def place_documents(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``first``, the place of the document's first word among its source's words."""
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS))
    rows = sizes.withColumn("part", part)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    ahead = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), ahead.alias("ahead"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (rows.withColumn("inside", inside)
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .withColumn("first", F.col("ahead") + F.col("inside"))
            .drop("part", "inside", "ahead", "_source", "_part"))


def draw_slots(targets: DataFrame, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``source``, ``block`` and the output ``shard``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = (targets.filter(F.col("source_size") > 0).withColumn("blocks", blocks)
               .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
               .withColumn("shards", F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words))
               .filter(F.col("slots") > 0))
    chunks = sources.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / CHUNK)))) \
        .repartition("source", "chunk")
    first = F.col("chunk") * CHUNK
    slots = chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + CHUNK, F.col("slots")) - 1)))
    step = F.when(F.col("blocks") % STEPS[0] != 0, STEPS[0]).otherwise(STEPS[1])
    turn = F.floor(F.col("slot") / F.col("blocks"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source", turn), F.col("blocks"))
    return slots.select("source", F.pmod((F.col("slot") % F.col("blocks")) * step + shift, F.col("blocks")).alias("block"),
                        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.col("shards")).alias("shard"))


def block_pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block that it reaches into: adds ``block``, ``skip`` (words of the
    document before the block) and ``words`` (its words in the block)."""
    last = F.col("first") + F.col("size")
    reach = F.sequence(F.floor(F.col("first") / block_words), F.floor((last - 1) / block_words))
    begin = F.col("block") * block_words
    return (placed.filter(F.col("size") > 0).withColumn("block", F.explode(reach))
            .withColumn("skip", F.greatest(begin - F.col("first"), F.lit(0)))
            .withColumn("words", F.least(last, begin + block_words) - F.greatest(F.col("first"), begin)))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def mix_sources(docs: DataFrame, text: str = "text", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, block_words: int = 128, shard_words: int = 1 << 24, seed: int = 17) -> DataFrame:
    """How often the mix takes each document's words.

    ``docs`` has ``doc_id``, ``source`` and a text; the result has one row per document with
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``first_shard``, the
    first output shard with words of it (null if none). Null and blank texts have size 0 and are not
    taken. ``taken`` is at most ``ceil(most)`` times the size, as a block is used once in each pass.
    """
    sizes = settled(docs.select("doc_id", "source", count_words(text_or_empty(text)).alias("size")))
    targets = settled(source_targets(sizes, weights, share, most))
    uses = draw_slots(targets, block_words, shard_words, seed).groupBy("source", "block") \
        .agg(F.count("*").alias("uses"), F.min("shard").alias("shard"))
    pieces = block_pieces(place_documents(sizes, seed), block_words)
    # Spark takes the slots, expanded from a few rows, for a small table; they grow with the corpus.
    drawn = pieces.join(uses.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "uses", "shard").hint("merge"),
                        F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
    taken = drawn.groupBy("source", "doc_id", "size", "first").agg(
        F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"), F.min("shard").alias("first_shard")).drop("first")
    none = sizes.filter(F.col("size") == 0).select("source", "doc_id", "size", F.lit(0).cast("long").alias("taken"),
                                                    F.lit(None).cast("long").alias("first_shard"))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (taken.unionByName(none).join(known, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "first_shard"))


def document_copies(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``times``, how often to take each document as a whole so that its source comes to its target.

    The documents of a source stand in order of size, longest first, and the number of copies up to
    each place is the source's ratio of target to size times the place, rounded. Neighbours are about
    as long as each other, so what one has too much the next has too little, and the total misses the
    target by about half of the longest document at most.
    """
    part = F.floor(4 * F.log2("size")) * SIZE_PARTS + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SIZE_PARTS))
    rows = sizes.filter("size > 0").withColumn("part", part)
    ahead = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy(F.col("part").desc())
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ratios = targets.filter("source_size > 0").select(F.col("source").alias("_of"), (F.col("target") / F.col("source_size")).alias("ratio"))
    parts = (rows.groupBy("source", "part").agg(F.count("*").alias("n")).withColumn("ahead", ahead)
             .join(ratios, F.col("source").eqNullSafe(F.col("_of")))
             .select(F.col("source").alias("_source"), F.col("part").alias("_part"), "ahead", "ratio"))
    inside = F.row_number().over(Window.partitionBy("source", "part").orderBy(
        F.col("size").desc(), F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    up_to = lambda place: F.floor(F.col("ratio") * place + 0.5)
    place = F.col("ahead") + F.col("inside")
    return (rows.withColumn("inside", inside)
            .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .withColumn("times", (up_to(place) - up_to(place - 1)).cast("int"))
            .select(*sizes.columns, "times"))


def mix_documents(docs: DataFrame, text: str = "text", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix in whole documents: each row of ``docs`` as often as its source's target asks for.

    Targets are those of ``mix_sources``. Rows with an equal ``doc_id`` are taken equally often;
    those without an id or without words are left out.
    """
    sizes = settled(docs.select("doc_id", "source", count_words(text_or_empty(text)).alias("size")))
    copies = document_copies(sizes, settled(source_targets(sizes, weights, share, most)), seed)
    times = copies.groupBy("doc_id").agg(F.max("times").alias("_times")).filter("_times > 0")
    return (docs.join(times, "doc_id").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def mixed_texts(docs: DataFrame, text: str = "text", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, block_words: int = 2048, shard_words: int = 1 << 24, seed: int = 17) -> DataFrame:
    """The mix itself: one row per slot with ``shard``, ``source``, ``block`` and the block's words as ``text``."""
    body = text_or_empty(text)
    sizes = docs.select("doc_id", "source", count_words(body).alias("size"), body.alias("text"))
    targets = settled(source_targets(sizes, weights, share, most))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    pieces = block_pieces(place_documents(sizes, seed).withColumn("text", words), block_words) \
        .select("source", "block", "first", F.slice("text", F.col("skip").cast("int") + 1, F.col("words").cast("int")).alias("text"))
    blocks = pieces.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(
        F.array_join(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("first", "text"))), lambda p: p["text"])), " ").alias("text"))
    return (draw_slots(targets, block_words, shard_words, seed).hint("merge")
            .join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .select("shard", "source", "block", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "first_shard")
