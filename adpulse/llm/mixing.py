"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source's words lie on one axis (documents in a seeded order), cut into
blocks of equal size. Blocks are awarded to sources one after another by the
highest quotient ``target / (2 * awarded + 1)``, which gives every shard of the
mix an integer quota of blocks per source. A source hands out its blocks in the
order of a seeded permutation, to one shard after another until each has its
quota; a source that owes more blocks than it has starts over.

Everything runs on built-in functions. Only document sizes are shuffled, never
texts, and a source's axis is built from many hash buckets, so a source that
holds a third of all documents is spread over as many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import read_corpus, saved

WORD = r"[^\x20\x09-\x0D]+"
# Strides of the block permutation: primes, so that one of them shares no
# factor with a given number of blocks.
STRIDES = (1_000_003, 1_000_033)
BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5,
                   max_repeat: float = 2.0) -> DataFrame:
    """Target words per source.

    ``sizes`` has one row per source: ``source_key`` and ``source_size``. The
    sources in key order get ``weights`` in turn and divide ``share`` times all
    words. A target stops at ``max_repeat`` times the source's size; what it
    leaves is divided again among the others by weight. The windows run over
    one row per source.
    """
    n = F.row_number().over(Window.orderBy("source_key"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(n - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources in the order in which they reach their limit while all fill up
    # at the speed of their weights.
    filling = Window.orderBy("full_at", "source_key")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", max_repeat * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("last_level", F.min(F.when(
                F.col("level") < F.col("full_at"),
                F.struct("full_at", "source_key", "level"))).over(everything)["level"])
            .select("source_key", "source_size",
                    F.when(F.col("level") >= F.col("full_at"), F.col("most"))
                    .otherwise(F.col("weight") * F.col("last_level")).alias("target")))


def shard_quotas(targets: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """Blocks each source gives to each shard of the mix.

    ``targets`` has ``source_key`` and ``target``. The award of all blocks up to
    a shard's end is found by rounding ``target / divisor`` and then awarding
    the few blocks missing by highest quotient (or taking back the surplus by
    lowest), which is the same as awarding all of them one by one. Returns
    ``source_key``, ``shard``, ``quota`` and ``upto`` (the quotas up to this shard); the
    quotas of a shard add up to ``shard_blocks`` (the last shard may be smaller).
    """
    total = targets.agg(F.sum("target").alias("all_words"))
    blocks = F.round(F.col("all_words") / block_words).cast("long")
    ends = (total.where(blocks > 0)
            .select("all_words", blocks.alias("blocks"),
                    F.explode(F.sequence(F.lit(1), F.ceil(blocks / shard_blocks))).alias("shard"))
            .withColumn("upto", F.least("blocks", F.col("shard") * shard_blocks)))
    # One row per shard against one row per source: the size of the result.
    rounded = (targets.join(F.broadcast(ends))
               .withColumn("n", F.floor(F.col("target") * F.col("upto") / F.col("all_words") + 0.5)))
    missing = F.col("upto") - F.sum("n").over(Window.partitionBy("shard"))
    rounded = rounded.withColumn("missing", missing)
    step = F.when(F.col("missing") > 0, 1).otherwise(-1)
    rounds = F.when(F.col("missing") != 0, F.sequence(F.lit(0).cast("long"), F.abs("missing") - 1))
    # The quotient a source's next block would be awarded at, or its last was.
    divisor = F.when(F.col("missing") > 0, 2 * (F.col("n") + F.col("k")) + 1) \
        .otherwise(2 * (F.col("n") - F.col("k")) - 1)
    changes = (rounded.select("*", F.explode(rounds).alias("k"))
               .withColumn("divisor", divisor).where("divisor > 0")
               .withColumn("place", F.row_number().over(Window.partitionBy("shard").orderBy(
                   -step * F.col("target") / F.col("divisor"), "source_key")))
               .where(F.col("place") <= F.abs("missing"))
               .groupBy("shard", "source_key").agg(F.sum(step).alias("change")))
    upto = F.col("n") + F.coalesce("change", F.lit(0))
    before = F.lag(upto, 1, 0).over(Window.partitionBy("source_key").orderBy("shard"))
    return (rounded.join(changes, ["shard", "source_key"], "left")
            .select("source_key", "shard", (upto - before).alias("quota"), upto.alias("upto")))


# Place of block ``b`` among those its source hands out, and how often the mix takes it.
PLACE = "((b * stride + shift) % blocks)"
TURNS = f"(owed div blocks + IF({PLACE} < owed % blocks, 1, 0))"


def _words_taken(block_words: int) -> Column:
    """Words of ``[start, start + size)`` in the source's chosen blocks."""
    return F.expr(f"""
        CASE WHEN size = 0 OR coalesce(owed, 0) = 0 THEN 0L ELSE
        aggregate(sequence(start div {block_words}, (start + size - 1) div {block_words}), 0L,
          (sum, b) -> sum
            + (least(start + size, (b + 1) * {block_words}) - greatest(start, b * {block_words}))
            * {TURNS})
        END""")


def _copies(block_words: int) -> Column:
    """How often the mix takes the block in which the document starts."""
    turns = TURNS.replace("(b *", f"(start div {block_words} *")
    return F.expr(f"CASE WHEN size = 0 THEN 1L ELSE coalesce({turns}, 0L) END")


def _shards(block_words: int) -> Column:
    """The shard of each copy: the first whose quota is not yet filled."""
    place = PLACE.replace("(b *", f"(start div {block_words} *")
    return F.expr(f"""
        CASE WHEN size = 0 OR copies = 0 THEN cast(array() AS array<int>) ELSE
        transform(sequence(0L, copies - 1), k -> 1 + size(filter(quotas, upto -> upto <= {place} + k * blocks)))
        END""")


def _place(seed: int) -> Column:
    """Seeded place of a document in its source; without an id its content decides."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.lit(seed))) \
        .otherwise(F.xxhash64("source", "text", F.lit(seed)))


def mix_sources(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5,
                max_repeat: float = 2.0, block_words: int = 128,
                shards: int = 64, seed: int = 7) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target``
    (both of the document's source), ``taken`` (words taken, repeats counted,
    at most ``max_repeat`` times ``size`` rounded down to whole passes),
    ``copies`` (how often a mix of whole documents has it), ``shards`` (which of the
    mix's ``shards`` equal parts each copy is for; none for documents without words)
    and ``content`` (a hash of source and text).

    A source misses its target by about one block at most. Documents without
    text have size 0 and nothing is taken. Documents without a source form one
    source, the last in order. Repeated rows count as documents of their own.
    An empty table gives an empty result. The same rows, settings and seed give
    the same result however the table is partitioned.
    """
    sized = saved(docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("source", "text").alias("content"), _place(seed).alias("place"),
    ).withColumn("bucket", F.pmod("place", F.lit(BUCKETS))), "mix-sizes")
    buckets = sized.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
    before = (Window.partitionBy("source_key").orderBy("bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = buckets.select("source_key", "bucket",
                             F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))

    targets = saved(source_targets(
        buckets.groupBy("source_key").agg(F.sum("words").alias("source_size")),
        weights, share, max_repeat), "mix-targets")
    blocks = F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
    shard_words = (targets.agg(F.sum("target")).first()[0] or 0) / shards
    # One number per shard and source.
    owed = shard_quotas(targets, block_words, max(1, math.ceil(shard_words / block_words))).groupBy("source_key").agg(
        F.sum("quota").alias("owed"), F.array_sort(F.collect_list("upto")).alias("quotas"))
    plan = (targets.join(owed, "source_key", "left").withColumn("blocks", blocks)
            .withColumn("owed", F.least("owed", F.floor(max_repeat * F.col("blocks"))))
            .withColumn("stride", F.when(F.col("blocks") % STRIDES[0] == 0, STRIDES[1])
                        .otherwise(STRIDES[0]))
            .withColumn("shift", F.pmod(F.xxhash64("source_key", F.lit(seed)), "blocks")))

    within = (Window.partitionBy("source_key", "bucket").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.withColumn("end", F.sum("size").over(within))
            .join(offsets, ["source_key", "bucket"])
            .withColumn("start", F.col("offset") + F.col("end") - F.col("size"))
            .join(plan, "source_key").withColumn("copies", _copies(block_words))
            .select("doc_id", "size", "source_size", "target", _words_taken(block_words).alias("taken"),
                    "copies", _shards(block_words).alias("shards"), "content"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    Documents stay whole: each appears as often as the block in which it starts
    is taken. Long and short ones so have the same chance, and every source
    comes near its target. Documents without words are kept once. Rows that repeat
    id, source and text share the copies of all of them.
    """
    taken = mix_sources(docs, **settings).groupBy("doc_id", "content").agg(
        F.sum("copies").alias("_all"), F.count(F.lit(1)).alias("_rows")).where("_all > 0")
    keyed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("doc_id").alias("_id"),
                        F.xxhash64("source", "text").alias("_content"),
                        F.xxhash64(F.monotonically_increasing_id()).alias("_row"))
    copies = F.expr("cast(_all div _rows + IF(pmod(_row, _rows) < _all % _rows, 1, 0) AS int)")
    return (keyed.join(taken, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_content") == F.col("content")))
            .select("_doc", F.explode(F.array_repeat(F.lit(0), copies)))
            .select("_doc.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from every document when sources weigh 3, 1, 2 in turn."""
    return mix_sources(read_corpus(spark, base, "documents"))
