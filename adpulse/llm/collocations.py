"""Collocations: phrases whose words occur together more often than apart.

Texts are tidied once: A-Z in lower case, one space between words, a line feed
where a phrase may not go on. Prefix polynomials over the bytes then give the
fingerprint of every phrase without cutting it out (Rabin-Karp). Fingerprints are
counted over all chunks of text together with pointers to where they occur. Those
that are frequent are looked up in the text; the phrases found there are counted
by their wording, so that a collision costs a look and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.segments import pack, segments, texts, unpack
from adpulse.llm.tables import read_corpus, saved

SPACE, BREAK = 32, 10
# Characters that end a piece of text, and those that separate its words.
TIDY = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
                       b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20
# Sorts that the fingerprints of a chunk are spread over.
SORTS = 8
# Words of a chunk that are fingerprinted at a time.
STRETCH = 1 << 17

CHUNKS = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.binary())])
LISTS = pa.schema([("size", pa.int32()), ("part", pa.int64()), ("chunk", pa.int64()), ("found", pa.binary())])
PLACES = pa.schema([("chunk", pa.int64()), ("size", pa.int32()), ("places", pa.binary())])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def tidy(text: bytes) -> np.ndarray:
    """Bytes of the words, each followed by a space, or a line feed where its piece ends."""
    a = np.frombuffer(b"\n" + text.translate(TIDY) + b"\n", np.uint8)
    gap = (a == SPACE) | (a == BREAK)
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    out = a[~gap | np.r_[False, ~gap[:-1]]]
    breaks = np.cumsum(a == BREAK, dtype=np.int32)
    last = breaks[np.r_[starts[1:], len(a)] - 1] > breaks[ends - 1]
    out[np.cumsum(ends - starts + 1) - 1] = np.where(last, BREAK, SPACE)
    return out


def _chunks(max_bytes: int):
    """Tidied texts of one language each; at most ``max_bytes`` wait in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size = lambda lang: sum(map(len, waiting[lang]))

        def chunk(lang: str) -> pa.RecordBatch:
            words = np.concatenate(waiting.pop(lang))
            n = int(np.count_nonzero((words == SPACE) | (words == BREAK)))
            return pa.RecordBatch.from_pylist([{"lang": lang, "n_words": n, "words": pack(words)}], CHUNKS)

        for batch in segments(batches):
            of = batch.column("lang").dictionary_encode()
            text = np.array(texts(batch), object)
            for i, lang in enumerate(of.dictionary.to_pylist()):
                words = tidy(b"\n".join(text[of.indices.to_numpy(zero_copy_only=False) == i]))
                if len(words):
                    waiting.setdefault(lang, []).append(words)
            while waiting and sum(map(size, waiting)) >= max_bytes:
                yield chunk(max(waiting, key=size))
        for lang in list(waiting):
            yield chunk(lang)
    return run


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """Fingerprints of all phrases of a tidied text.

    ``before[i]`` and ``after[i]`` are the prefix polynomials at the start and the
    end of word ``i``, modulo 2^64; ``shift[i]`` moves a difference to power 0.
    """

    def __init__(self, text: np.ndarray, lang: str):
        self.ends = np.flatnonzero((text == SPACE) | (text == BREAK))
        self.starts = np.r_[0, self.ends[:-1] + 1]
        self.last = text[self.ends] == BREAK
        self.salt = pd.util.hash_array(np.array([lang], object), categorize=False)[0]
        up, down = _powers(BASE, BLOCK + 1), _powers(pow(BASE, -1, 1 << 64), BLOCK + 1)
        prefix, self.shift = np.empty((2, len(self.ends)), np.uint64), np.empty(len(self.ends), np.uint64)
        total, scale, back = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
        for at in range(0, len(text), BLOCK):
            part = text[at:at + BLOCK]
            sums = np.r_[np.uint64(0), np.cumsum(part * up[:len(part)])] * scale + total
            for k, where in enumerate((self.starts, self.ends)):
                a, b = np.searchsorted(where, [at, at + len(part)])
                prefix[k, a:b] = sums[where[a:b] - at]
                if not k:
                    self.shift[a:b] = down[where[a:b] - at] * back
            total, scale, back = sums[-1:], scale * up[len(part)], back * down[len(part)]
        self.before, self.after = prefix

    def phrases(self, size: int, bits: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all phrases of ``size`` words."""
        whole = np.ones(max(0, len(self.ends) - size + 1), bool)
        for i in range(size - 1):
            whole &= ~self.last[i:i + len(whole)]
        # In place: a text has millions of words, and each array of them takes eight bytes a word.
        x = self.after[size - 1:][whole]
        x -= self.before[:len(whole)][whole]
        x *= self.shift[:len(whole)][whole]
        x += self.salt
        x ^= x >> np.uint64(32)
        x *= np.uint64(BASE)
        x ^= x >> np.uint64(29)
        x >>= np.uint64(64 - bits)
        return np.flatnonzero(whole), x


def fingerprints(text: np.ndarray, edges: np.ndarray, lang: str, size: int, bits: int) -> np.ndarray:
    """For each word of a tidied text the fingerprint of the ``size`` words from it on.

    ``edges`` holds -1 and the ends of all words. Where no phrase starts, all bits
    are set. The text is taken in stretches, as fingerprints don't depend on the
    place: at work they need many times the room that they take in the end.
    """
    out = np.full(len(edges) - 1, ~np.uint64(0))
    for at in range(0, len(out), STRETCH):
        last = min(at + STRETCH + size - 1, len(out))
        first, x = Fingerprints(text[edges[at] + 1:edges[last] + 1], lang).phrases(size, bits)
        out[at + first] = x
    return out


def alike(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` on are those from ``b`` on, eight at a time.

    ``text`` must go on for eight bytes after the last of them.
    """
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = length == other
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        left = length[open_] - at
        differ = eight[a[open_] + at] ^ eight[b[open_] + at]
        short = left < 8
        differ[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
        same[open_[differ != 0]] = False
        open_, at = open_[(differ == 0) & (left > 8)], at + 8
    return same


def _planes(x: np.ndarray) -> np.ndarray:
    """Numbers byte by byte, all first bytes together: they compress better."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).ravel()


def _numbers(x: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(x.reshape(np.dtype(kind).itemsize, -1).T).ravel().view(kind)


def _lists(max_words: int, parts: int, bits: int):
    """Distinct phrases of a chunk: fingerprint, count and the first word of one occurrence.

    Fingerprints are sorted a few parts at a time, so that a task holds little besides
    the text, where its words end and one fingerprint for each.
    """
    width = np.uint64((1 << bits) // parts + 1)

    def listed(row: dict) -> Iterator[pa.RecordBatch]:
        text = np.r_[unpack(row.pop("words"))[0], np.zeros(8, np.uint8)]
        ends = np.flatnonzero((text == SPACE) | (text == BREAK))
        edges = np.r_[-1, ends].astype(np.int32 if len(text) < 1 << 31 else np.int64)
        del ends
        for size in range(1, max_words + 1):
            prints = fingerprints(text, edges, row["lang"], size, bits)
            for some in np.array_split(np.arange(parts + 1, dtype=np.uint64)[:-1], min(parts, SORTS)):
                bounds = np.r_[some, some[-1] + np.uint64(1)] * width
                first = np.flatnonzero((prints >= bounds[0]) & (prints < bounds[-1]))
                x = prints[first]
                order = np.argsort(x)
                x, first = x[order], first[order]
                again = np.flatnonzero(x[1:] == x[:-1])
                start = edges[first] + 1
                length = edges[first + size] - start
                same = alike(text, start[again], start[again + 1], length[again], length[again + 1])
                new = np.ones(len(x), bool)
                new[again[same] + 1] = False
                runs = np.flatnonzero(new)
                n = np.diff(np.r_[runs, len(x)]).astype(np.uint32)
                x, first = x[runs], first[runs].astype(np.uint32)
                cuts = np.searchsorted(x, bounds)
                for part, a, b in zip(some, cuts, cuts[1:]):
                    if b > a:
                        yield pa.RecordBatch.from_pylist([{
                            "size": size, "part": int(part), "chunk": row["chunk"],
                            "found": pack(*(_planes(v[a:b]) for v in (x, n, first)))}], LISTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                # What one chunk took is free again before the next is unpacked.
                yield from listed(batch.slice(i, 1).to_pylist()[0])
    return run


def _frequent(min_count: int):
    """Of the phrases in one part, those whose fingerprints are frequent, chunk by chunk."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["chunk", "size", "found"]).to_pylist()
        found = [[_numbers(v, kind) for v, kind in zip(unpack(r["found"]), (np.uint64, np.uint32, np.uint32))] for r in rows]
        x, code = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        total = np.bincount(code, np.concatenate([f[1] for f in found]).astype(np.float64), len(x))
        often, at, out = total[code] >= min_count, 0, []
        for r, (x, n, first) in zip(rows, found):
            keep, at = often[at:at + len(x)], at + len(x)
            if keep.any():
                out.append({"chunk": r["chunk"], "size": r["size"], "places": pack(_planes(first[keep]), _planes(n[keep]))})
        return pa.Table.from_pylist(out, PLACES)
    return run


def _cut_out(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Stretches of a text as strings."""
    ends = np.cumsum(length)
    taken = text[np.repeat(start - (ends - length), length) + np.arange(ends[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(taken))


def _wording(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that a chunk's pointers lead to, with their counts."""
    for batch in batches:
        for row in batch.to_pylist():
            text, = unpack(row["words"])
            ends = np.flatnonzero((text == SPACE) | (text == BREAK))
            starts = np.r_[0, ends[:-1] + 1]
            for found in row["found"]:
                first, n = (_numbers(v, np.uint32) for v in unpack(found["places"]))
                start = starts[first]
                length = ends[first + found["size"] - 1] - start
                # Slices of up to 4 MB of text; cutting out takes 24 bytes for each.
                cuts = np.searchsorted(np.cumsum(length), np.arange(0, length.sum() + (1 << 22), 1 << 22))
                for a, b in zip(cuts, np.r_[cuts[1:], len(first)]):
                    if b > a:
                        yield pa.RecordBatch.from_arrays([
                            pa.repeat(row["lang"], b - a), _cut_out(text, start[a:b], length[a:b]),
                            pa.repeat(pa.scalar(found["size"], pa.int32()), b - a), pa.array(n[a:b].astype(np.int64))], schema=PHRASES)


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, chunk_bytes: int = 1 << 25,
                     part_words: int = 1 << 22, bits: int = 48) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` (words joined by one space), ``size`` (its
    words), ``n`` (occurrences, overlaps included) and ``lang_words`` (all word
    occurrences of the language). A NULL ``lang`` counts as ``und``; NULL and
    empty texts have no words; rows that repeat count as often as they occur.

    Fingerprints are dealt to parts of about ``part_words`` words of input, and a
    chunk sends each fingerprint once, however often its phrase occurs. With fewer
    ``bits``, fingerprints take less room and more phrases are looked up in vain.
    """
    chunks = saved(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
                   .mapInArrow(_chunks(chunk_bytes), ddl(CHUNKS))
                   .select(F.monotonically_increasing_id().alias("chunk"), "*"), "chunks")
    lang_words = chunks.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
    parts = -(-(chunks.agg(F.sum("n_words")).first()[0] or 1) // part_words)
    places = (chunks.select("chunk", "lang", "words").mapInArrow(_lists(max_words, parts, bits), ddl(LISTS))
              .groupBy("size", "part").applyInArrow(_frequent(min_count), ddl(PLACES))
              .groupBy("chunk").agg(F.collect_list(F.struct("size", "places")).alias("found")))
    return (chunks.join(places, "chunk").select("lang", "words", "found").mapInArrow(_wording, ddl(PHRASES))
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .join(lang_words, "lang"))


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10,
                 inside_percent: int = 50, **sizes: int) -> DataFrame:
    """The ``top`` phrases of each language whose parts most belong together.

    A phrase of 2 to ``max_words`` words that occurs ``a`` times is cut where its
    score ``floor(1000000 * a * a / (l * r))`` is lowest (ties: the first cut);
    ``l`` and ``r`` are the occurrences of the two parts. A phrase is left out when
    a longer one holds it and occurs at least ``inside_percent`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Ties go to the more frequent phrase, then to the
    smaller in byte order. ``sizes`` go to ``frequent_phrases``, which says how
    missing and odd input counts.
    """
    known = saved(frequent_phrases(docs, max_words, min_count, **sizes), "phrases")
    longer = known.where("size > 1")
    word = F.split("phrase", " ")
    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    part = lambda name: known.select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    cut = (cut.withColumns({"l_phrase": F.array_join(F.slice(word, F.lit(1), F.col("k")), " "),
                            "r_phrase": F.array_join(F.slice(word, F.col("k") + 1, F.col("size")), " ")})
           .join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"])
           .withColumns({"over": F.lit(1000000).cast("decimal(7,0)") * wide("n") * wide("n"), "under": wide("l") * wide("r")})
           .withColumn("score", F.expr("over div under")))
    scored = (cut.groupBy("lang", "phrase", "n", "lang_words")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    # Every shorter phrase inside a phrase, from each first word.
    inner = (longer.where("size > 2")
             .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - length + 1)")))
             .groupBy("lang", F.array_join(F.slice(word, F.col("first"), F.col("length")), " ").alias("phrase"))
             .agg(F.max("n").alias("around")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("n")))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
                    "best.l", "best.r", F.col("lang_words").alias("n"), "best.score"))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return collocations(read_corpus(spark, base, "documents"))
