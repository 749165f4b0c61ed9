"""From raw documents to training shards.

The stages run in order. Each takes the documents that the one before it kept
and returns documents again; the last adds the shard of each. Every result is
written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import contamination
from adpulse.llm.mixing import mixed_documents
from adpulse.llm.near_duplicates import drop_near_duplicates
from adpulse.llm.sharding import shard_documents
from adpulse.llm.tables import read_corpus, saved
from adpulse.llm.toxicity import drop_toxic, fit


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that resemble those labelled as toxic."""
    return drop_toxic(docs, fit(docs, read_corpus(spark, base, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item.

    Only the text decides, so its hash stands for the id: ids may repeat or be
    missing.
    """
    text_hash = F.xxhash64("text")
    found = contamination(docs.select(text_hash.alias("doc_id"), "text"), read_corpus(spark, base, "benchmark"))
    hashes = saved(found.where("contaminated").select(F.col("doc_id").alias("text_hash")).distinct(), "benchmark-texts")
    return docs.join(hashes, text_hash == hashes["text_hash"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out whole documents until sources have their weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MB."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` of the folder ``base``."""
    docs = read_corpus(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), f"stage-{name.replace(' ', '-')}")
    return docs
