"""Exact search for the highest inner products by histograms of all scores.

Every score of a query falls into one of 1,024 equal ranges. The counts of all
tasks, added up, show in which range the query's k-th highest score lies; that
range is divided again, until it holds a single value. A last pass then returns
the scores above this value and, of those equal to it, the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.segments import unpack
from adpulse.llm.tables import read_corpus, saved
from adpulse.llm.vector_blocks import build_blocks, pairs

# Binary digits of a score that one histogram settles.
DIGITS = 10
# Queries scored at a time, which bounds the scores in memory.
AT_ONCE = 256
COUNTS = pa.schema([("block", pa.int64()), ("nth", pa.int32()), ("low", pa.int64()), ("need", pa.int64()),
                    ("slot", pa.int32()), ("n", pa.int64())])
COUNTS_DDL = "block long, nth int, low long, need long, slot int, n long"
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
FOUND_DDL = "query_id long, vec_id long, score long"


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exactly: in floating point while no sum can pass 2^53."""
    reach = lambda x: float(np.abs(x).max(initial=0))
    if reach(queries) * reach(vectors) * queries.shape[1] < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per pair of blocks and group of queries: the queries' state, the ids and the scores."""
    for batch in batches:
        for row in batch.to_pylist():
            if row["dim"] != row["q_dim"]:
                continue
            ids, q_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
            x, q = (unpack(row[c])[0].reshape(-1, row["dim"]) for c in ("vectors", "q_vectors"))
            state = np.array([(s["nth"], s["low"], s["need"]) for s in row["q_state"]], np.int64)
            for at in range(0, len(state), AT_ONCE):
                nth, low, need = state[at:at + AT_ONCE].T
                yield row["q_block"], nth, low[:, None], need[:, None], q_ids[nth], ids, scores(q[nth], x)


def _count(shift: int, digits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histograms of the scores from ``low`` on, in ranges of ``2 ** shift``.

    Ranges below the one in which a block alone reaches the wanted number can't
    hold the value looked for, and are not sent.
    """
    slots = 1 << digits
    for block, nth, low, need, q_ids, ids, score in _scored(batches):
        slot = (score - low) >> shift
        counted = (slot >= 0) & (slot < slots) & (ids != q_ids[:, None])
        slot += np.arange(len(nth))[:, None] * slots
        n = np.bincount(slot[counted], minlength=len(nth) * slots).reshape(-1, slots)
        above = n[:, ::-1].cumsum(axis=1)[:, ::-1] - n
        row, slot = np.nonzero((n > 0) & (above < need))
        yield pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(block, pa.int64()), len(row)), pa.array(nth[row].astype(np.int32)), pa.array(low[row, 0]),
            pa.array(need[row, 0]), pa.array(slot.astype(np.int32)), pa.array(n[row, slot])], schema=COUNTS)


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores above the k-th value, and as many equal to it as are still wanted."""
    for _, _, low, need, q_ids, ids, score in _scored(batches):
        other = ids != q_ids[:, None]
        equal = (score == low) & other
        row, col = np.nonzero((score > low) & other | equal & (equal.cumsum(axis=1) <= need))
        yield pa.RecordBatch.from_arrays([pa.array(q_ids[row]), pa.array(ids[col]), pa.array(score[row, col])], schema=FOUND)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; components become whole numbers by
    ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a row is never found for its own id.
    With fewer candidates than ``k``, all are returned. ``build_blocks`` says which
    rows take part; vectors only meet others of as many dimensions.
    """
    blocks, asked = build_blocks(vectors, scale, block_rows), build_blocks(queries, scale, block_rows)
    longest = max((df.agg(F.max("longest")).first()[0] or 0) for df in (blocks, asked))
    # All scores lie from -2 ** left to 2 ** left, as no product passes the squared lengths.
    left = int(longest).bit_length() + 1
    state = asked.select("block", F.transform(
        F.sequence(F.lit(0), (F.length("ids") / 8).cast("int") - 1),
        lambda i: F.struct(i.alias("nth"), F.lit(-(1 << left)).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))).alias("state"))
    left += 1
    higher = Window.partitionBy("block", "nth").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    while left:
        digits = min(DIGITS, left)
        left -= digits
        counts = (pairs(blocks, asked.join(state, "block")).mapInArrow(partial(_count, left, digits), COUNTS_DDL)
                  .groupBy("block", "nth", "low", "need", "slot").agg(F.sum("n").alias("n")))
        found = (counts.withColumn("above", F.coalesce(F.sum("n").over(higher), F.lit(0))).where("above < need")
                 .groupBy("block", "nth").agg(F.min(F.struct("slot", "above", "low", "need")).alias("at")))
        state = saved(found.groupBy("block").agg(F.collect_list(F.struct(
            "nth", (F.col("at.low") + F.shiftleft(F.col("at.slot").cast("long"), left)).alias("low"),
            (F.col("at.need") - F.col("at.above")).alias("need"))).alias("state")), "score-ranges")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(blocks, asked.join(state, "block")).mapInArrow(_select, FOUND_DDL)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_top_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth id."""
    vectors = read_corpus(spark, base, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))
