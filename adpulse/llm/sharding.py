"""Sharding by extendible hashing.

Documents are placed by the leading bits of a hash of their id. All start in
one bucket; only a bucket over the byte limit is split, on the next bit, until
every bucket fits. The directory maps the leading bits to buckets. A bucket is
named by its bits, so adding documents later splits buckets and never moves a
document between unrelated ones.

Only built-in functions are used. Sizes are summed per directory cell first,
and the splitting is decided on these sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tables import read_corpus, saved

# Bits by which the directory is finer than an even split would need, and by
# which it grows where buckets are still too large.
SPARE_BITS = 3
HASH_BITS = 64


def _bits(seed: int):
    """Hash of the id, or of the text where there is none."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.lit(seed))).otherwise(F.xxhash64("text", F.lit(seed)))
    return F.lpad(F.bin(key), HASH_BITS, "0")


def _buckets_of(cells: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """The bucket of every cell: its shortest prefix that needs no split.

    ``bucket`` is NULL where the cell itself is still to be split.
    """
    prefix = F.expr("substring(cell, 1, level)")
    by_level = (cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
                .withColumn("prefix", prefix))
    whole = (by_level.groupBy("prefix")
             .agg(F.sum("bytes").alias("total"), F.min("low").alias("first"),
                  F.max("high").alias("last"))
             .where((F.col("total") <= max_bytes) | (F.col("first") == F.col("last")))
             .select("prefix", F.col("total").alias("shard_bytes")))
    return (by_level.join(whole, "prefix", "left").groupBy("cell")
            .agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                              F.struct("level", "prefix", "shard_bytes"))).alias("bucket")))


def shard_directory(keyed: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Directory of the buckets for rows of ``bits`` and ``bytes``.

    Returns the directory (``cell``, ``buckets``: the buckets that share the
    cell) and the number of bits its cells have.
    """
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    depth = first_depth = max(1, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS
    found, rest = None, keyed
    while True:
        cells = (rest.withColumn("cell", F.substring("bits", 1, depth)).groupBy("cell")
                 .agg(F.sum("bytes").alias("bytes"), F.min("bits").alias("low"),
                      F.max("bits").alias("high")))
        cells = saved(_buckets_of(cells, depth, max_bytes), "shard-cells")
        done = cells.where("bucket IS NOT NULL").select(
            F.substring("cell", 1, first_depth).alias("cell"), "bucket")
        found = done if found is None else found.unionByName(done)
        open_cells = cells.where("bucket IS NULL").select("cell")
        if depth >= HASH_BITS or open_cells.isEmpty():
            break
        # A cell that is still too large holds few documents: it is a small
        # part of a shard, so its rows are few.
        rest = rest.join(open_cells, F.substring("bits", 1, depth) == F.col("cell"), "left_semi")
        depth = min(HASH_BITS, depth + SPARE_BITS)
    return saved(found.groupBy("cell").agg(F.collect_set("bucket").alias("buckets")),
                 "shard-directory"), first_depth


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20, seed: int = 11) -> DataFrame:
    """``docs`` with the shard of every row.

    Adds ``shard`` (the leading hash bits that name it, empty for a single
    shard), ``shard_bytes`` (UTF-8 bytes of all its texts) and ``n_bytes`` (of
    the row's own text; 0 for NULL), replacing columns of these names. No shard
    is larger than ``max_bytes``, except where one document alone is: it gets a
    shard of its own. Rows that repeat an id always share a shard, and so do rows
    without an id that repeat a text. An empty table gives an empty result.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keyed = saved(docs.select(_bits(seed).alias("bits"), n_bytes.alias("bytes")), "shard-sizes")
    directory, depth = shard_directory(keyed, max_bytes)
    own = [F.col("_doc")[c].alias(c) for c in docs.columns
           if c.lower() not in ("shard", "shard_bytes", "n_bytes")]
    placed = docs.select(F.struct(*docs.columns).alias("_doc"), _bits(seed).alias("_bits"),
                         n_bytes.alias("n_bytes"))
    bucket = F.expr("filter(buckets, b -> startswith(_bits, b.prefix))[0]")
    return (placed.join(directory, F.substring("_bits", 1, depth) == F.col("cell"))
            .withColumn("_bucket", bucket)
            .select(*own, "n_bytes", F.col("_bucket.prefix").alias("shard"),
                    F.col("_bucket.shard_bytes").alias("shard_bytes")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document, at most 64 MB of text each."""
    return shard_documents(read_corpus(spark, base, "documents")).select(
        "doc_id", "n_bytes", "shard", "shard_bytes")
