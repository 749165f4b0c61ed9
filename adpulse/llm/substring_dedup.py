"""Exact removal of repeated passages with prefix-partitioned suffix trees.

Every word of the corpus starts a suffix. Suffixes that start with the same
words belong to the same subtree of the corpus' suffix tree, so the tree can be
built in groups: a group takes the suffixes of one prefix, and a prefix that
too many suffixes share is lengthened by a word until its groups fit a task.

Only nodes at least ``length`` words deep are of interest, so a suffix ends
there, and below its prefix it is kept as the hash of its words. Suffixes that
meet in such a node start the same passage; longer repeats are chains of them.
Of a passage that several documents have, the one with the smallest id keeps it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.near_duplicates import _mix
from adpulse.llm.segments import pack, segments, texts, unpack, word_hashes
from adpulse.llm.tables import read_corpus, saved

# Share of a segment's suffixes from which on a prefix is reported as frequent.
FREQUENT = 0.002
# Rows without an id come last.
NO_ID = (1 << 63) - 1
SEGMENT_BYTES = 8 << 20
# Text per part of the tree at most, on average.
PART_BYTES = 32 << 20


def _suffixes(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a segment, and row and position of each suffix that is
    at least ``length`` words long."""
    words = [t.split() for t in texts(batch)]
    n = np.array([len(w) for w in words], np.int64)
    row, position = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return word_hashes(words), row, np.where(position <= n[row] - length, position, -1)


def _frequent(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches, max_bytes=SEGMENT_BYTES):
            words, _, position = _suffixes(batch, length)
            at = np.flatnonzero(position >= 0)
            least, prefix = max(2, FREQUENT * len(at)), _mix(words[at])
            for depth in range(1, length):
                distinct, group, n = np.unique(prefix, return_inverse=True, return_counts=True)
                many = n >= least
                if not many.any():
                    break
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[many].view(np.int64)), pa.array(n[many])], ["prefix", "n"])
                at = at[many[group]]
                prefix = _mix(prefix[many[group]] + words[at + depth])
    return run


def frequent_prefixes(docs: DataFrame, length: int, group_size: int) -> np.ndarray:
    """Sorted hashes of the prefixes that more than ``group_size`` suffixes share.

    There is at most one for every ``group_size`` suffixes and word of depth.
    """
    counts = docs.mapInArrow(_frequent(length), "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > group_size).select("prefix").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _group(words: np.ndarray, at: np.ndarray, frequent: np.ndarray, length: int) -> np.ndarray:
    """Hash of each suffix' shortest prefix that is not frequent."""
    prefix = _mix(words[at])
    open_ = np.flatnonzero(np.isin(prefix, frequent)) if len(frequent) else np.zeros(0, int)
    for depth in range(1, length):
        if not len(open_):
            break
        prefix[open_] = _mix(prefix[open_] + words[at[open_] + depth])
        open_ = open_[np.isin(prefix[open_], frequent)]
    return prefix


def _deal(frequent: np.ndarray, length: int, parts: int) -> Callable:
    """Packed lists of suffixes for every part of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches, max_bytes=SEGMENT_BYTES):
            words, row, position = _suffixes(batch, length)
            at = np.flatnonzero(position >= 0)
            if not len(at):
                continue
            passage = np.zeros(len(at), np.uint64)
            for i in range(length):
                passage = _mix(passage + words[at + i])
            part = (_group(words, at, frequent, length) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else int)
            order = np.argsort(passage)
            order = order[np.argsort(part[order], kind="stable")]
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            ids, keys = batch.column("id").to_numpy(), batch.column("text_hash").to_numpy()
            for p in np.flatnonzero(np.diff(cuts)):
                mine = order[cuts[p]:cuts[p + 1]]
                docs, doc = np.unique(row[at[mine]], return_inverse=True)
                # Steps between sorted hashes, byte by byte: the high bytes are zero.
                steps = np.diff(passage[mine], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
                place = position[at[mine]].astype(np.uint32).view(np.uint8).reshape(-1, 4)
                yield pa.RecordBatch.from_pydict({"part": [int(p)], "data": [pack(
                    ids[docs], keys[docs], doc.astype(np.uint16), steps.T.ravel(), place.T.ravel())]})
    return run


def _part_by_part(work: Callable) -> Callable:
    """``work`` on the packed lists of one part at a time, so that a task that was
    dealt several parts needs the memory of one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist()):
                lists.setdefault(part, []).append(data)
        while lists:
            yield from work([unpack(x) for x in lists.popitem()[1]])
    return run


def _repeats(lists: list[list[np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Starts of passages that a document with a smaller id has too, in packed
    lists by bucket of the document."""
    first = np.cumsum([0, *(len(x[0]) for x in lists)])
    ids, keys = (np.concatenate([x[i] for x in lists]) for i in (0, 1))
    doc = np.concatenate([x[2] + f for x, f in zip(lists, first)]).astype(np.int32)
    whole = lambda x, size, kind: np.ascontiguousarray(x.reshape(size, -1).T).view(kind).ravel()
    passage = np.concatenate([np.cumsum(whole(x[3], 8, np.uint64)) for x in lists])
    place = np.concatenate([whole(x[4], 4, np.uint32) for x in lists])
    del lists
    order = np.argsort(passage)
    passage, doc, place = passage[order], doc[order], place[order]
    node = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    keeper = np.repeat(np.minimum.reduceat(ids[doc], node), np.diff(np.r_[node, len(doc)]))
    again = np.flatnonzero(ids[doc] > keeper)
    home = (_mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    again = again[np.argsort(home[doc[again]], kind="stable")]
    homes, start = np.unique(home[doc[again]], return_index=True)
    for h, found in zip(homes, np.split(again, start[1:])):
        docs, owner = np.unique(doc[found], return_inverse=True)
        yield pa.RecordBatch.from_pydict({"part": [int(h)], "data": [pack(
            ids[docs], keys[docs], owner.astype(np.uint32), place[found])]})


def _by_document(lists: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per document from the lists that all parts made for its bucket."""
    first = np.cumsum([0, *(len(x[0]) for x in lists)])
    ids, keys = (np.concatenate([x[i] for x in lists]) for i in (0, 1))
    same = np.unique(np.stack([ids, keys], axis=1), axis=0, return_inverse=True)
    documents, number = same[0], same[1].ravel()
    doc = np.concatenate([number[x[2] + f] for x, f in zip(lists, first)])
    place = np.concatenate([x[3] for x in lists])
    order = np.argsort(doc, kind="stable")
    ends = np.cumsum(np.bincount(doc, minlength=len(documents)))
    starts = [place[order[a:b]].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends)]
    for i in range(0, len(documents), 1000):
        yield pa.RecordBatch.from_arrays([
            pa.array(documents[i:i + 1000, 0]), pa.array(documents[i:i + 1000, 1]),
            pa.array(starts[i:i + 1000], pa.binary())], ["id", "text_hash", "starts"])


def _without_repeats(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches):
            rows = []
            for text, found in zip(texts(batch), batch.column("starts").to_pylist()):
                words, spans = text.split(), []
                if found:
                    starts = np.unique(np.frombuffer(found, np.uint32)).astype(int)
                    change = np.bincount(starts, minlength=len(words) + 1) \
                        - np.bincount(starts + length, minlength=len(words) + 1)
                    edge = np.flatnonzero(np.diff(np.r_[0, np.cumsum(change) > 0, 0]))
                    spans = edge.reshape(-1, 2).tolist()
                kept, at = [], 0
                for a, b in spans:
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), joined.decode(), spans))
            n, removed, kept_text, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept_text, pa.string()), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "n_words", "n_removed", "kept_text", "spans"])
    return run


def remove_repeats(docs: DataFrame, length: int = 13, group_size: int = 1_000_000) -> DataFrame:
    """``docs`` without the passages that documents with smaller ids have.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    divided by ASCII white space. A word goes if it lies in a run of ``length``
    words that also occurs in a document with a smaller id; runs are looked up
    in the texts as given, not in what is left of them.

    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words
    that stay, joined by one space) and ``spans`` (removed word ranges). Texts
    that are NULL, empty or shorter than ``length`` words stay as they are.
    Repeats within a document and among rows of one id stay. Rows without an id
    count as the last documents and keep what they share with each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").alias("text_hash"), "text")
    frequent = frequent_prefixes(rows, length, group_size)
    # Parts of equal size however much text there is: each must fit a task.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    repeats = saved(rows.mapInArrow(_deal(frequent, length, parts), "part bigint, data binary")
                    .repartition(parts, "part")
                    .mapInArrow(_part_by_part(lambda x: _repeats(x, parts)), "part bigint, data binary"), "repeats")
    starts = repeats.repartition(parts, "part").mapInArrow(_part_by_part(_by_document), "id bigint, text_hash bigint, starts binary")
    return (rows.join(starts, ["id", "text_hash"], "left").select("doc_id", "text", "starts")
            .mapInArrow(_without_repeats(length), "doc_id bigint, n_words bigint, n_removed bigint, "
                        "kept_text string, spans array<array<int>>"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words left in every document once repeated passages of 13 words go."""
    return remove_repeats(read_corpus(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
