"""Benchmark decontamination with a distributed positional inverted index.

The index keeps, for every segment of documents, each term with the positions
at which it occurs. A phrase is found from its rarest term: that term's
positions, adjusted by its offset in the phrase, are intersected with the
adjusted positions of the other terms. The index is a table and serves any
number of test sets.

Segments are independent, so nothing is shuffled, and a term that a third of
all documents contain is one more entry per segment. The test set is sent to
the segments in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.segments import segments, texts
from adpulse.llm.tables import read_corpus, saved

# Bytes that end a word: ASCII other than letters and digits.
SPLIT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
INDEX_SCHEMA = ("segment string, doc_ids array<bigint>, n_words array<int>, terms binary, "
                "counts binary, positions binary")
FOUND_SCHEMA = ("segment string, row int, doc_id bigint, n_words int, "
                "spans array<struct<start:int,end:int>>, items array<string>")


def index_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words of a UTF-8 text."""
    return text.lower().translate(SPLIT).split()


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    for number, batch in enumerate(segments(batches)):
        words = [index_words(t) for t in texts(batch)]
        n_words = np.array([len(w) for w in words], np.int32)
        # One position stays free after each document: no phrase runs across.
        position = np.arange(n_words.sum(), dtype=np.int32) + np.repeat(
            np.arange(len(words), dtype=np.int32), n_words)
        flat = np.empty(len(position), object)
        flat[:] = list(chain.from_iterable(words))
        codes, terms = pd.factorize(flat)
        codes = codes.astype(np.uint16 if len(terms) < 1 << 16 else np.int32)
        counts = np.bincount(codes, minlength=len(terms)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "segment": [f"{task.partitionId()}-{number}"], "doc_ids": [batch.column("doc_id").to_pylist()],
            "n_words": [n_words], "terms": [b" ".join(terms)], "counts": [counts.tobytes()],
            "positions": [position[np.argsort(codes, kind="stable")].tobytes()]},
            schema=pa.schema([
                ("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                ("n_words", pa.list_(pa.int32())), ("terms", pa.binary()),
                ("counts", pa.binary()), ("positions", pa.binary())]))


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of all words of ``docs`` (``doc_id``, ``text``).

    One row per segment of about 2 MB of text: its documents in order with
    their word counts, its terms (joined by a space), and for every term the
    number and the list of its positions in the segment (32-bit integers).
    """
    return saved(docs.select(F.col("doc_id").cast("long"), "text")
                 .mapInArrow(_index_segments, INDEX_SCHEMA), "positional-index")


class Phrases:
    """The distinct phrases of a block of test items, ready for lookup."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = index_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).update(
                    [] if item is None else [item])
        self.terms = sorted({t for phrase in owners for t in phrase})
        number = {t: i for i, t in enumerate(self.terms)}
        self.phrases = [np.array([number[t] for t in p]) for p in owners]
        self.items = [sorted(x) for x in owners.values()]
        # Of shorter phrases the last term is repeated, which asks nothing new.
        self.table = np.array([[*p, *[p[-1]] * (window - len(p))] for p in self.phrases],
                              np.int64).reshape(len(owners), window)


def _occurrences(phrase: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Starts of the phrase, from the adjusted positions of its rarest term."""
    rarest = min(range(len(phrase)), key=lambda j: len(lists[phrase[j]]))
    starts = lists[phrase[rarest]] - rarest
    for j in sorted(range(len(phrase)), key=lambda j: len(lists[phrase[j]])):
        if j != rarest and len(starts):
            there = lists[phrase[j]]
            at = np.searchsorted(there, starts + j)
            starts = starts[(at < len(there)) & (there[np.minimum(at, len(there) - 1)] == starts + j)]
    return starts


def _near_occurrences(phrase: np.ndarray, lists: list[np.ndarray], slop: int,
                      first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in which each word of the phrase is at most ``slop`` words off its
    place, seen from the rarest one.

    ``first`` and ``end`` bound the documents; a range lies within one of them.
    """
    rarest = min(range(len(phrase)), key=lambda j: len(lists[phrase[j]]))
    anchor = lists[phrase[rarest]].astype(np.int64)
    doc = np.searchsorted(first, anchor, "right") - 1
    low, high = first[doc], end[doc]
    there = np.ones(len(anchor), bool)
    for j, term in enumerate(phrase):
        if j != rarest:
            place = anchor + (j - rarest)
            there &= np.searchsorted(lists[term], np.maximum(place - slop, low)) \
                < np.searchsorted(lists[term], np.minimum(place + slop + 1, high))
    start = anchor - rarest
    return np.maximum(start, low)[there], np.minimum(start + len(phrase), high)[there]


def _search(block, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = block.value
        for batch in batches:
            for row in batch.to_pylist():
                n_words = np.array(row["n_words"], np.int64)
                first = np.cumsum(n_words + 1) - n_words - 1
                place = {t: i for i, t in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
                counts = np.frombuffer(row["counts"], np.int32)
                ends = np.cumsum(counts)
                positions = np.frombuffer(row["positions"], np.int32)
                codes = [place.get(t, -1) for t in wanted.terms]
                lists = [positions[ends[c] - counts[c]:ends[c]] if c >= 0 else positions[:0]
                         for c in codes]
                present = np.array([c >= 0 for c in codes], bool)
                spans = [[] for _ in n_words]
                items = [set() for _ in n_words]
                for k in np.flatnonzero(present[wanted.table].all(axis=1)) if len(codes) else ():
                    phrase = wanted.phrases[k]
                    if slop:
                        starts, ends_at = _near_occurrences(phrase, lists, slop, first, first + n_words)
                    else:
                        starts = _occurrences(phrase, lists)
                        ends_at = starts + len(phrase)
                    for s, e, d in zip(starts, ends_at, np.searchsorted(first, starts, "right") - 1):
                        spans[d].append({"start": int(s - first[d]), "end": int(e - first[d])})
                        items[d].update(wanted.items[k])
                yield pa.RecordBatch.from_pydict({
                    "segment": [row["segment"]] * len(n_words), "row": range(len(n_words)),
                    "doc_id": row["doc_ids"], "n_words": row["n_words"], "spans": spans,
                    "items": [sorted(x) for x in items]}, schema=pa.schema([
                        ("segment", pa.string()), ("row", pa.int32()), ("doc_id", pa.int64()),
                        ("n_words", pa.int32()), ("spans", pa.list_(pa.struct(
                            [("start", pa.int32()), ("end", pa.int32())]))),
                        ("items", pa.list_(pa.string()))]))
    return run


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                 block_bytes: int = 16 << 20) -> DataFrame:
    """Occurrences of the items' phrases in every document of the index.

    ``items`` has ``item_id`` and ``text``. Its phrases are all runs of
    ``window`` words; an item with fewer words is one phrase. With ``slop`` 0
    phrases must match exactly, otherwise each word may be up to that many
    words away from its place beside the rarest one, in the same document. Returns one row per document:
    ``doc_id``, ``n_words``, ``spans`` (matched word ranges) and ``items``.

    The items come to Spark's driver one block of ``block_bytes`` at a time.
    """
    spark = index.sparkSession
    blocks, block, size = [], [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")) \
            .toLocalIterator():
        block.append((item, bytes(text or b"")))
        size += len(block[-1][1])
        if size >= block_bytes:
            blocks.append(spark.sparkContext.broadcast(Phrases(block, window)))
            block, size = [], 0
    if block or not blocks:
        blocks.append(spark.sparkContext.broadcast(Phrases(block, window)))
    found = None
    for b in blocks:
        part = index.mapInArrow(_search(b, slop), FOUND_SCHEMA)
        found = part if found is None else found.unionByName(part)
    if len(blocks) > 1:
        found = found.groupBy("segment", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return found.select("doc_id", "n_words", "spans", "items")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of every document repeats the test items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    matched phrase), ``n_items`` (items with a match), ``items_sha256`` (of
    their ids, sorted as text, joined by commas) and ``contaminated``.

    A text that is NULL or without words has no match, and such an item is in
    no document. Items without an id match but are not listed. Repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    words = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["end"] - 1))))
    return find_phrases(build_index(docs), items, window).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size(words).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item."""
    return contamination(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
