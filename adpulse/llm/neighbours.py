"""Approximate nearest neighbours by largest inner product: a hash-prefix forest.

Vectors are indexed in blocks. A block has several trees; a tree is the sorted
array of its vectors' long hash strings (signs of random projections). A query
descends every tree to its longest matching prefix and then ascends in all
trees at once. Candidates that share its prefixes are compared exactly, and the
ascent ends when many more of them no longer change the nearest. So a query
among clusters meets few vectors, and one among vectors without any structure
meets nearly all: there is nothing to prune by. Queries that climb to the roots
are compared with all vectors together.

Hash strings tell angles. For inner products, the mean of the block is taken
off its vectors, which changes no order, and each gets one more coordinate that
brings it to the length of the longest; the largest inner product then has the
smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import read_corpus, saved

INDEX_SCHEMA = "dim int, ids binary, vectors binary, hashes binary, places binary"
QUERY_SCHEMA = "dim int, ids binary, vectors binary"
INDEX = pa.schema([("dim", pa.int32()), *((n, pa.binary()) for n in ("ids", "vectors", "hashes", "places"))])
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"
BITS = 32
# Share of a block's rows beyond which picking them out costs more than comparing all at once.
ALL_SHARE = 0.4
# Queries that travel together, and those of them that are compared with all rows in one product.
QUERY_ROWS = 256
PRODUCT_ROWS = 64


def planes(dim: int, trees: int, seed: int) -> np.ndarray:
    """Random projections: ``dim + 1`` coordinates by ``trees * BITS`` signs."""
    return np.random.default_rng([seed, dim]).standard_normal((dim + 1, trees * BITS))


def hash_strings(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Hash string of every vector in every tree, first bit highest."""
    bits = (vectors @ signs > 0).reshape(len(vectors), -1, BITS)
    return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.uint32)


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors that take part, one pair per number of dimensions."""
    ids, vectors = batch.column("vec_id"), batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for dim in np.unique(sizes[sizes > 0]):
        rows = pa.array(np.flatnonzero(sizes == dim))
        flat = pc.list_flatten(vectors.take(rows)).to_numpy(zero_copy_only=False)
        x = flat.astype(np.float64).reshape(-1, dim)
        ok = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1) & ids.take(rows).is_valid().to_numpy(zero_copy_only=False)
        if ok.any():
            yield pc.fill_null(ids.take(rows), 0).to_numpy()[ok], x[ok]


def _build(trees: int, block_rows: int, copies: int, seed: int):
    def block(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, x = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        _, same = np.unique(x.view(np.dtype((np.void, x.shape[1] * 8))).ravel(), return_inverse=True)
        by_copy = np.argsort(same, kind="stable")
        # Rows that repeat id and vector are one.
        first = np.r_[True, (np.diff(same[by_copy]) != 0) | (np.diff(ids[by_copy]) != 0)]
        once = np.sort(by_copy[first])
        ids, x, same = ids[once], x[once], same[once]
        # Of equal vectors only the smallest ids can be among the nearest.
        by_copy = np.argsort(same, kind="stable")
        runs = np.flatnonzero(np.r_[True, np.diff(same[by_copy]) > 0])
        nth = np.arange(len(ids)) - np.repeat(runs, np.diff(np.r_[runs, len(ids)]))
        keep = np.sort(by_copy[nth < copies])
        ids, x = ids[keep], x[keep]
        centred = x - x.mean(axis=0)
        norm = np.linalg.norm(centred, axis=1)
        lifted = np.c_[centred, np.sqrt(np.maximum(norm.max() ** 2 - norm ** 2, 0))]
        hashes = hash_strings(lifted, planes(x.shape[1], trees, seed)).T
        places = np.argsort(hashes, axis=1, kind="stable").astype(np.int32)
        return pa.RecordBatch.from_pylist([{
            "dim": x.shape[1], "ids": ids.tobytes(), "vectors": x.tobytes(),
            "hashes": np.take_along_axis(hashes, places, 1).tobytes(),
            "places": places.tobytes()}], INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for ids, x in usable(batch):
                parts = waiting.setdefault(x.shape[1], [])
                parts.append((ids, x))
                if sum(len(p[0]) for p in parts) >= block_rows:
                    yield block(waiting.pop(x.shape[1]))
        for parts in waiting.values():
            yield block(parts)
    return run


def build_forest(vectors: DataFrame, k: int = 20, trees: int = 32, block_rows: int = 1 << 15,
                 seed: int = 3) -> DataFrame:
    """Forest over all usable rows of ``vectors`` (``vec_id``, ``embedding``).

    One row per block of about ``block_rows`` vectors: ids, vectors, and per
    tree the sorted hash strings with the vectors they belong to. Rows that
    repeat id and vector count once. Of equal vectors in a block the ``k + 1``
    smallest ids are kept; no search for up to ``k`` neighbours can return another.
    """
    blocks = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_build(trees, block_rows, k + 1, seed), INDEX_SCHEMA)
    return saved(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "forest")


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, x in usable(batch):
            starts = range(0, len(ids), QUERY_ROWS)
            yield pa.RecordBatch.from_arrays([
                pa.array([x.shape[1]] * len(starts), pa.int32()),
                *(pa.array([np.ascontiguousarray(v[i:i + QUERY_ROWS]).tobytes() for i in starts], pa.binary()) for v in (ids, x))],
                ["dim", "ids", "vectors"])


class Block:
    """A block of the forest, opened for searches."""

    def __init__(self, row: dict, trees: int, seed: int):
        self.ids, self.dim = np.frombuffer(row["ids"], np.int64), row["dim"]
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, self.dim)
        self.hashes = np.frombuffer(row["hashes"], np.uint32).reshape(trees, -1).astype(np.int64)
        self.places = np.frombuffer(row["places"], np.int32).reshape(trees, -1).astype(np.intp)
        self.signs = planes(self.dim, trees, seed)
        self.repeated = bool((np.diff(self.ids) == 0).any())
        self.longest = np.linalg.norm(self.vectors, axis=1).max()

    def prefix_ranges(self, queries: np.ndarray) -> np.ndarray:
        """First and last entry of every tree that share a query's prefix, for each
        number of bits left off its end: (bits, query, tree, 2)."""
        asked = hash_strings(np.c_[queries, np.zeros(len(queries))], self.signs).astype(np.int64)
        found = np.empty((BITS + 1, *asked.shape, 2), np.int64)
        rest = (1 << np.arange(BITS + 1)[:, None]) - 1
        for t, sorted_hashes in enumerate(self.hashes):
            found[:, :, t, 0] = np.searchsorted(sorted_hashes, asked[:, t] & ~rest, "left")
            found[:, :, t, 1] = np.searchsorted(sorted_hashes, asked[:, t] | rest, "right")
        return found

    def _best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` highest scores, ties to the smaller id; an id with equal scores counts once."""
        keep = np.arange(len(rows))
        if len(rows) > k and not self.repeated:
            keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        keep = keep[np.lexsort((self.ids[rows[keep]], -scores[keep]))]
        if self.repeated:
            again = (np.diff(self.ids[rows[keep]]) == 0) & (np.diff(scores[keep]) == 0)
            keep = keep[np.r_[True, ~again][:len(keep)]]
        return keep[:k]

    def _climb(self, query: np.ndarray, own_id: int, ranges: np.ndarray, k: int, first: int,
               changes: int) -> tuple[np.ndarray, np.ndarray, int] | None:
        """The ascent below the roots; None if it has to meet a good part of all rows."""
        entries = (ranges[..., 1] - ranges[..., 0]).sum(axis=1)
        seen = self.ids == own_id
        rows, scores, compared, wanted = np.zeros(0, int), np.zeros(0), 0, first
        while (cut := int(np.searchsorted(entries, wanted))) < BITS:
            near = np.zeros(len(seen), bool)
            for places, (low, high) in zip(self.places, ranges[cut].tolist()):
                near[places[low:high]] = True
            new = np.flatnonzero(near & ~seen)
            if compared + len(new) > ALL_SHARE * len(seen):
                return None
            seen |= near
            both = np.concatenate([rows, new]), np.concatenate([scores, self._scores(new, query)])
            best = self._best(*both, k)
            changed = int((best >= len(rows)).sum())
            settled = len(best) == k and changed <= changes and 0 < compared <= 2 * len(new)
            rows, scores, compared = both[0][best], both[1][best], compared + len(new)
            if settled:
                return rows, scores, compared
            wanted = 2 * int(entries[cut])
        return None

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Equal vectors score the same in every block, which a matrix product does not promise."""
        return np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)

    def _from_roots(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Nearest of all rows. One matrix product finds those that can be among them, up to its rounding."""
        products, found = queries @ self.vectors.T, []
        slack = 4 * self.dim * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * self.longest
        for query, own_id, product, off in zip(queries, own_ids, products, slack):
            others = self.ids != own_id
            rows = np.flatnonzero(others)
            if len(rows) > k and not self.repeated:
                product[~others] = -np.inf
                rows = np.flatnonzero(others & ~(product < np.partition(product, -k)[-k] - off))
            scores = self._scores(rows, query)
            best = self._best(rows, scores, k)
            found.append((rows[best], scores[best], int(others.sum())))
        return found

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, first: int,
               changes: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """``ascend`` for many queries; those that reach the roots are compared together."""
        ranges = self.prefix_ranges(queries)
        found = [self._climb(q, own, ranges[:, j], k, first, changes) for j, (own, q) in enumerate(zip(own_ids, queries))]
        at_root = [j for j, f in enumerate(found) if f is None]
        for i in range(0, len(at_root), PRODUCT_ROWS):
            some = at_root[i:i + PRODUCT_ROWS]
            for j, nearest_rows in zip(some, self._from_roots(queries[some], own_ids[some], k)):
                found[j] = nearest_rows
        return found

    def ascend(self, query: np.ndarray, own_id: int, ranges: np.ndarray, k: int, first: int,
               changes: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Rows and scores of the nearest found, and how many rows were compared.

        ``ranges`` are the query's of ``prefix_ranges``. Every step goes up until twice
        as many entries share the prefixes. The ascent ends after a step that
        compared half as many rows as all before and changed at most ``changes`` of ``k``,
        or at the roots, where all rows are compared.
        """
        return (self._climb(query, own_id, ranges, k, first, changes)
                or self._from_roots(query[None], np.array([own_id]), k)[0])


def _search(k: int, trees: int, first: int, changes: int, seed: int):
    """Each block comes before the queries that were sent to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["hashes"] is not None:
                    block = Block(row, trees, seed)
                    continue
                ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                found = block.search(queries, ids, k, first, changes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(block.ids[np.concatenate([f[0] for f in found])]),
                    pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])
    return run


def nearest(forest: DataFrame, queries: DataFrame, k: int = 20, trees: int = 32,
            first: int = 400, changes: int = 1, seed: int = 3) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``queries``.

    ``trees`` and ``seed`` must be those of the forest. In each block a query starts
    with ``first`` tree entries and goes on as ``Block.ascend`` says; a smaller
    ``changes`` finds more and compares more.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product in
    double precision), ties to the smaller id; a row is no neighbour of its own
    id. Vectors that are NULL, zero or hold NULL or a non-finite number take no
    part; vectors are only compared with others of as many dimensions.

    Queries are a stated set that meets every block. Spark sends them to the
    blocks, where they pass by a few hundred at a time.
    """
    packed = queries.select(F.col("vec_id").cast("long"), "embedding").distinct().mapInArrow(_pack_queries, QUERY_SCHEMA)
    sent = saved(packed, "vector-queries").join(forest.select("block", "dim"), "dim")
    both = forest.unionByName(sent, allowMissingColumns=True)
    found = (both.repartition("block").sortWithinPartitions("block", F.col("hashes").isNull())
             .mapInArrow(_search(k, trees, first, changes, seed), FOUND_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = read_corpus(spark, base, "embeddings")
    return nearest(build_forest(vectors), vectors.where("vec_id % 20 = 0"))
