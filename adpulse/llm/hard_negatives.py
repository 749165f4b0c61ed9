"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, found without multiplying
(the method of the Four Russians). For every eight dimensions of an anchor, a
table holds the sums of all 256 subsets of its components. A candidate is kept as
bit planes: one byte has the same binary digit of its eight components, and so
names the subset to add. Sums of a plane are doubled and the next plane added.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.segments import pack, unpack
from adpulse.llm.tables import saved
from adpulse.llm.vector_blocks import build_blocks, pairs

# Anchors scored at a time, which bounds tables and scores in memory.
AT_ONCE = 64
POSITIVE_DDL = "block long, nth int, anchor_id long, vec_id long, score long"
POSITIVE = pa.schema([("block", pa.int64()), ("nth", pa.int32()), *((n, pa.int64()) for n in ("anchor_id", "vec_id", "score"))])
NEGATIVE_DDL = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
NEGATIVE = pa.schema([(c.split()[0], pa.int64()) for c in NEGATIVE_DDL.split(", ")])
# Subset of eight components that a byte names.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def bit_planes(x: np.ndarray) -> bytes:
    """Whole-number vectors as bit planes, the sign's first: a byte per eight dimensions and row."""
    digits = max(int(x.max(initial=0)), -1 - int(x.min(initial=0))).bit_length() + 1
    planes = [np.packbits(((x >> p) & 1).astype(np.uint8), axis=1, bitorder="little").T for p in reversed(range(digits))]
    return pack(np.array([digits, len(x)]), np.array(planes, np.uint8).ravel())


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions and byte: the sum of that subset, for every anchor."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    return np.stack([SUBSETS @ group.T for group in np.split(padded, padded.shape[1] // 8, axis=1)])


def lookup_scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates (planes x groups x rows)."""
    tables = subset_sums(anchors)
    if np.abs(anchors).sum(axis=1).max() * 2.0 ** len(planes) < 2 ** 31:
        tables = tables.astype(np.int32)
    total = np.zeros((planes.shape[2], len(anchors)), tables.dtype)
    for nth, plane in enumerate(planes):
        total <<= 1
        for table, byte in zip(tables, plane):
            # The highest digit counts negatively.
            (np.add if nth else np.subtract)(total, table[byte], out=total)
    return total.T.astype(np.int64)


def best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest allowed scores of every row, ties to the first."""
    many = np.flatnonzero(np.count_nonzero(allowed, axis=1) > 4 * k)
    if len(many):
        s = np.where(allowed[many], score[many], np.iinfo(np.int64).min)
        allowed[many] &= s >= np.partition(s, -k, axis=1)[:, [-k]]
    row, col = np.nonzero(allowed)
    order = np.lexsort((col, -score[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first]


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["dim"] != row["q_dim"]:
                continue
            ids, labels, q_ids, q_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "q_ids", "q_labels"))
            (digits, rows), planes = unpack(row["vectors"])
            planes, anchors = planes.reshape(digits, -1, rows), unpack(row["q_vectors"])[0].reshape(-1, row["dim"])
            for at in range(0, len(anchors), AT_ONCE):
                some = slice(at, at + AT_ONCE)
                same = labels == q_labels[some, None]
                yield row, at, q_ids[some], ids, same, lookup_scores(anchors[some], planes)


def _positives(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, at, anchor_ids, ids, same, score in _scored(batches):
        r, c = best(score, same & (ids != anchor_ids[:, None]), k)
        yield pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(row["q_block"], pa.int64()), len(r)), pa.array((r + at).astype(np.int32)),
            pa.array(anchor_ids[r]), pa.array(ids[c]), pa.array(score[r, c])], schema=POSITIVE)


def _negatives(k: int, least_percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, at, anchor_ids, ids, same, score in _scored(batches):
        of = np.array([(p["nth"] - at, p["vec_id"], p["score"]) for p in row["q_positives"]
                       if at <= p["nth"] < at + len(anchor_ids)], np.int64).reshape(-1, 3)
        for some in np.array_split(of, -(-len(of) // AT_ONCE) or 1):
            nth, positive, bar = some.T
            s = score[nth]
            # The smallest score allowed, without a product that could pass 64 bits.
            least = np.array([-(-int(b) * least_percent // 100) for b in bar], np.int64)
            r, c = best(s, ~same[nth] & (s >= least[:, None]) & (s <= bar[:, None]), k)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
                anchor_ids[nth[r]], positive[r], bar[r], ids[c], s[r, c])], schema=NEGATIVE)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, block_rows: int = 1024) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Both tables have ``vec_id``, ``embedding`` and ``label``; components become
    whole numbers by ``floor(scale * x)``. The ``positives`` of an anchor are the
    other rows of its label with the highest inner products. The ``negatives`` of
    a positive are the highest rows of other labels that score no more than it and
    at least ``least_percent`` percent of it. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive that no row comes near
    has no rows. ``build_blocks`` says which rows take part.
    """
    blocks = build_blocks(vectors, scale, block_rows, labelled=True, encode=bit_planes)
    asked = build_blocks(anchors, scale, block_rows, labelled=True)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = saved(pairs(blocks, asked).mapInArrow(partial(_positives, positives), POSITIVE_DDL)
                   .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= positives)
                   .groupBy("block").agg(F.collect_list(F.struct("nth", "vec_id", "score")).alias("positives")), "positives")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (pairs(blocks, asked.join(chosen, "block")).mapInArrow(partial(_negatives, negatives, least_percent), NEGATIVE_DDL)
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
