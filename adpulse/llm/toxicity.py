"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents gives the terms that tell the classes
apart and the examples to compare with. Documents and examples are TF-IDF
vectors over these terms. The examples lie in an inverted index whose postings
are cut into blocks with the largest weight of each; blocks that cannot hold a
nearer example than those found are skipped, so the nearest examples are
exact. They vote by distance, and the votes are calibrated on the examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.decontamination import index_words
from adpulse.llm.segments import segments, texts
from adpulse.llm.tables import read_corpus, saved

# Besides whole words, their first bytes are terms: inflected forms of a word
# are rare one by one. A final dot marks a term as the beginning of a word.
STEMS = (4, 5, 6)
SCORE_SCHEMA = "doc_id bigint, score double, evidence array<bigint>"
BLOCK = 64


def terms_of(word: bytes) -> list[bytes]:
    """Terms of a word: itself and its beginnings."""
    return [word, *(word[:n] + b"." for n in STEMS if len(word) > n)]


class Terms:
    """Numbers of the known terms of words; remembers the words it has seen."""

    def __init__(self, terms: list[bytes]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.seen: dict[bytes, tuple[int, ...]] = {}

    def of(self, word: bytes) -> tuple[int, ...]:
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) >= 500_000:  # bounds memory, not the result
                self.seen.clear()
            found = self.seen[word] = tuple(
                self.number[t] for t in terms_of(word) if t in self.number)
        return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in segments(batches):
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(texts(batch), batch.column("label").to_pylist()):
            seen[label].update({t for w in set(index_words(text)) for t in terms_of(w)})
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.binary()), *(pa.array([seen[i][t] for t in terms], pa.int64()) for i in (0, 1))],
            ["term", "clean", "toxic"])


def telling_terms(examples: DataFrame, n_terms: int) -> list[bytes]:
    """The terms whose presence says most about the label.

    ``examples`` has ``text`` and ``label``. Terms are ranked by the
    log-likelihood ratio of their counts among both classes.
    """
    n = {r[0]: r[1] for r in examples.groupBy("label").count().collect()}
    clean, toxic = float(n.get(0, 0)), float(n.get(1, 0))
    counts = examples.mapInArrow(_count_terms, "term binary, clean bigint, toxic bigint") \
        .groupBy("term").agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b")).where("a + b >= 3")
    part = lambda x, expected: F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / expected)).otherwise(0.0)
    both, rows = F.col("a") + F.col("b"), max(clean + toxic, 1.0)
    ranked = counts.withColumn("gain", part("a", both * clean / rows) + part("b", both * toxic / rows))
    # With few examples no term can say much: half of what a perfect one says is enough.
    least = min(12.0, toxic * np.log(rows / max(toxic, 1.0)) / 2)
    # Only terms commoner among toxic examples: texts without any are clean.
    return [bytes(r[0]) for r in ranked.where(F.col("b") * clean > 2 * F.col("a") * toxic)
            .where(F.col("gain") >= least).orderBy(F.desc("gain"), "term").limit(n_terms).select("term").collect()]


class ExampleIndex:
    """Block-max inverted index of the examples' TF-IDF vectors."""

    def __init__(self, terms: list[bytes], idf: np.ndarray, examples: list[tuple[int, int, bytes]],
                 k: int = 15):
        self.terms, self.idf, self.k = Terms(terms), idf, k
        rows = [(doc, label, self.vector(text)) for doc, label, text in sorted(examples)]
        with_terms = [r for r in rows if len(r[2][0])]
        without = [r[1] for r in rows if not len(r[2][0])]
        self.ids = np.array([r[0] for r in with_terms], np.int64)
        self.labels = np.array([r[1] for r in with_terms], float)
        self.base = (sum(without) + 0.5) / (len(without) + 10)
        n, t = len(with_terms), np.concatenate([[0], *(r[2][0] for r in with_terms)])[1:].astype(int)
        w = np.concatenate([[0.0], *(r[2][1] for r in with_terms)])[1:]
        row = np.repeat(np.arange(n), np.array([len(r[2][0]) for r in with_terms], int))
        order = np.lexsort((row, t))
        self.row, self.weight = row[order], w[order]
        self.blocks = -(-n // BLOCK)
        cell = t[order] * max(self.blocks, 1) + self.row // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(terms) * max(self.blocks, 1) + 1))
        self.most = np.zeros(len(terms) * max(self.blocks, 1))
        np.maximum.at(self.most, cell, self.weight)
        self.most = self.most.reshape(len(terms), max(self.blocks, 1))
        self.cache: dict[tuple, tuple[float, list[int]]] = {}
        self.bins = None
        self._calibrate(with_terms)

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights, of length 1 in total."""
        found: Counter = Counter()
        seen = self.terms.seen
        for word, n in Counter(index_words(text)).items():
            known = seen.get(word)
            for i in self.terms.of(word) if known is None else known:
                found[i] += n
        t = np.array(sorted(found), int)
        w = (1 + np.log([found[i] for i in t])) * self.idf[t] if len(t) else np.zeros(0)
        return t, w / max(np.sqrt((w * w).sum()), 1e-12)

    def _cosines(self, t: np.ndarray, w: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Cosines of the examples in the ``wanted`` blocks; 0 elsewhere."""
        score = np.zeros(len(self.ids))
        for i, x in zip(t, w):
            at = slice(self.start[i * self.blocks], self.start[(i + 1) * self.blocks])
            here = wanted[self.row[at] // BLOCK]
            score[self.row[at][here]] += x * self.weight[at][here]
        return score

    def nearest(self, t: np.ndarray, w: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples, ties to the first.

        The block with the highest bound gives a first ``k``; then only blocks
        whose bound reaches the last of these are looked at.
        """
        if not self.blocks:
            return np.zeros(0, int), np.zeros(0)
        bound = w @ self.most[t]
        score = self._cosines(t, w, np.arange(self.blocks) == bound.argmax())
        if skip >= 0:
            score[skip] = 0
        least = np.sort(score)[-self.k] if len(score) >= self.k else 0.0
        score = self._cosines(t, w, bound >= least - 1e-9)
        if skip >= 0:
            score[skip] = 0
        rows = np.flatnonzero((score > 0) & (score >= least - 1e-9))
        rows = rows[np.lexsort((rows, -score[rows].round(9)))[:self.k]]
        return rows, score[rows]

    def _vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic neighbours, each weighing one over its distance."""
        weight = 1 / (1.05 - scores)
        return float((weight @ self.labels[rows] + self.base) / (weight.sum() + 1))

    def _calibrate(self, examples: list) -> None:
        """Map votes to the share of toxic examples with such a vote."""
        votes = np.array([self._vote(*self.nearest(*r[2], skip=i)) for i, r in enumerate(examples)])
        edges = np.linspace(0, 1, 11)
        at = np.clip(np.digitize(votes, edges) - 1, 0, 9)
        middle = (edges[:-1] + edges[1:]) / 2
        seen = np.bincount(at, minlength=10)
        share = (np.bincount(at, self.labels, 10) + 2 * middle) / (seen + 2)
        self.bins = middle, np.maximum.accumulate(share)

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """Probability that the text is toxic, and the examples that say so."""
        t, w = self.vector(text)
        if not len(t):
            return self.base, []
        key = (t.tobytes(), w.tobytes())
        if key not in self.cache:
            if len(self.cache) >= 10_000:
                self.cache.clear()
            rows, scores = self.nearest(t, w)
            self.cache[key] = (float(np.interp(self._vote(rows, scores), *self.bins)) if len(rows) else self.base,
                               self.ids[rows].tolist())
        return self.cache[key]


def _document_frequency(terms: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, n = Terms(terms), np.zeros(len(terms) + 1, np.int64), 0
        for batch in segments(batches):
            for text in texts(batch):
                seen[list({i for w in set(index_words(text)) for i in known.of(w)})] += 1
                n += 1
        seen[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])
    return run


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, n_terms: int = 2000) -> ExampleIndex:
    """Learn from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or
    1; other values and NULL are left out). At most ``max_examples`` documents
    are used as examples, chosen by a hash of their id, half of them toxic if
    there are as many. Inverse document frequencies are those of all ``docs``.
    Without labels of both classes every score is the base rate.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit("example"))
    half = max_examples // 2
    chosen = known.where("label = 1").orderBy(order, "doc_id").limit(half) \
        .unionByName(known.where("label = 0").orderBy(order, "doc_id").limit(half))
    # Few short rows: at most max_examples ids and labels.
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxic-examples")
    terms = telling_terms(examples, n_terms)
    counts = docs.select("text").mapInArrow(_document_frequency(terms), "term bigint, n bigint") \
        .groupBy("term").agg(F.sum("n").alias("n")).collect()
    df = np.ones(len(terms) + 1)
    for r in counts:
        df[r["term"]] = r["n"]
    sample = [(r[0], r[1], b" ".join(r[2])) for r in examples.mapInArrow(
        _only(terms), "doc_id bigint, label int, terms array<binary>").collect()]
    return ExampleIndex(terms, np.log(1 + df[-1] / np.maximum(df[:-1], 1)), sample)


def _only(terms: list[bytes]):
    """Of each example's words, those that give a known term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(terms)
        for batch in segments(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("label").cast(pa.int32()),
                pa.array([[w for w in index_words(t) if known.of(w)] for t in texts(batch)], pa.list_(pa.binary()))],
                ["doc_id", "label", "terms"])
    return run


def score_documents(docs: DataFrame, model: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest
    examples) of every row of ``docs``.

    Only the text counts. A text that is NULL, empty or without any telling
    term gets the share of toxic ones among such examples.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches):
            scored = [sent.value.score(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ExampleIndex, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches):
            yield batch.filter(pa.array([sent.value.score(t)[0] < threshold for t in texts(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a quarter of all ids is held out of training."""
    docs, labels = read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, labels.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
