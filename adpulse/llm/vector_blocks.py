"""Vectors of whole numbers in blocks, and every pair of a block and a query block.

Exact searches compare a stated set of queries with all vectors. Both are packed
into blocks, and Spark deals the pairs of blocks to tasks; numpy works inside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.segments import pack
from adpulse.llm.tables import saved

BLOCK = pa.schema([("dim", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("labels", pa.binary()),
                   ("vectors", pa.binary())])
BLOCK_DDL = "dim int, longest double, ids binary, labels binary, vectors binary"
# Squared lengths stay below this, and so does every score.
MOST = 2.0 ** 62


def flat(x: np.ndarray) -> bytes:
    return pack(x.ravel())


def _pack(scale: int, block_rows: int, encode: Callable[[np.ndarray], bytes]):
    def block(parts: list) -> pa.RecordBatch:
        ids, labels, x = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(ids)
        x = x[order]
        return pa.RecordBatch.from_pylist([{
            "dim": x.shape[1], "longest": float(np.square(x, dtype=np.float64).sum(axis=1).max()), "ids": ids[order].tobytes(),
            "labels": labels[order].tobytes(), "vectors": encode(x)}], BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                x = np.floor(scale * batch.column("embedding").take(pa.array(rows)).flatten()
                             .to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, dim)
                fits = np.square(x).sum(axis=1) < MOST
                parts = waiting.setdefault(dim, [])
                parts.append((ids[rows][fits], labels[rows][fits], x[fits].astype(np.int64)))
                while sum(len(p[0]) for p in parts) >= block_rows:
                    ids_, labels_, x_ = (np.concatenate(c) for c in zip(*parts))
                    yield block([(ids_[:block_rows], labels_[:block_rows], x_[:block_rows])])
                    parts[:] = [(ids_[block_rows:], labels_[block_rows:], x_[block_rows:])]
        for parts in waiting.values():
            if sum(len(p[0]) for p in parts):
                yield block(parts)
    return run


def build_blocks(vectors: DataFrame, scale: int, block_rows: int = 1024, labelled: bool = False,
                 encode: Callable[[np.ndarray], bytes] = flat) -> DataFrame:
    """Blocks of ``vectors`` (``vec_id``, ``embedding``, ``label`` if ``labelled``), sorted by id.

    A component x becomes ``floor(scale * x)``. No part take rows with a NULL id
    or label, and vectors that are NULL or empty, hold NULL or a non-finite
    number, or are so long that scores would not fit 64 bits. Of rows that repeat
    an id, the one with the smallest vector stands for all.
    """
    label = F.col("label") if labelled else F.lit(0)
    infinite, x = F.lit(float("inf")), F.col("embedding").cast("array<double>")
    # NaN counts as the largest number. Beside a NULL, array_contains gives NULL or true, and the row goes.
    usable = (vectors.select(F.col("vec_id").cast("long"), "embedding", label.cast("long").alias("label")).dropna()
              .where((F.array_min(x) > -infinite) & (F.array_max(x) < infinite) & ~F.array_contains(x, infinite)))
    once = usable.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
    packed = once.select("vec_id", "row.embedding", "row.label").mapInArrow(_pack(scale, block_rows, encode), BLOCK_DDL)
    return saved(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def pairs(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block beside every query block, whose columns get the prefix ``q_``.

    Blocks are dealt to slices once; the queries, the smaller side, go to each slice.
    """
    slices = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.select([F.col(c).alias(f"q_{c}") for c in queries.columns])
    return (blocks.withColumn("slice", F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int")).repartition(slices, "slice")
            .join(asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).repartition(slices, "slice"), "slice")
            .drop("slice"))
