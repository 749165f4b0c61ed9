"""Katz back-off language model that scores every document of a corpus.

Probabilities of word pairs come from Good-Turing discounted counts. The mass
taken off a context goes to the words never seen after it, in proportion to
their discounted single-word probabilities, with a back-off weight that makes
each context add up to exactly one. Words never seen at all share one class.

Documents are worked in segments, and words in parts by their hash. Three
exchanges do the work, each of packed lists instead of one row per token:

1. The distinct word pairs of each segment go to the part of their second word,
   which adds up how often pairs and words occur in training.
2. What each part knows about a context goes to the part of that context, which
   gives the back-off weights.
3. Counts and weights return to their segments, which score their own texts.

No list grows with the number of parts: a segment gets one count for each of
its distinct words and pairs, in the order in which it sent them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from adpulse.llm.segments import pack, segments, texts, unpack, word_hashes
from adpulse.llm.tables import read_corpus

# Values that stand for the start and the end of a text among word hashes.
START, END = np.uint64(1), np.uint64(2)
# Lists name up to so many words by short codes, the most frequent of so many
# running words. This changes their size alone; counts always cover all texts.
SHORTHAND_WORDS, SHORTHAND_SAMPLE = 65_000, 300_000
LIST_SCHEMA = "part bigint, kind string, segment bigint, data binary"
LIST = pa.schema([("part", pa.int64()), ("kind", pa.string()), ("segment", pa.int64()), ("data", pa.binary())])
SCORE_SCHEMA = ("doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, "
                "base_score double, score double")


def _by_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word: equal ranges of its hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _split(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, with the places where it does, in order."""
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def _small(values: np.ndarray) -> np.ndarray:
    """Whole numbers of 0 or more in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _planes(values: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**32, all their low bytes first: mostly small ones compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel()


def _from_planes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class Shorthand:
    """Short codes for the hashes of some frequent words; others are written out.

    It only makes lists shorter: any choice of words gives the same results.
    """

    def __init__(self, words: list[str]):
        frequent = word_hashes([[w.encode() for w in words]])
        self.hashes = np.r_[START, frequent[frequent > END]]
        self._order = np.argsort(self.hashes)
        self._sorted = self.hashes[self._order]

    def write(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        known = self._sorted[at] == hashes
        return _planes(np.where(known, self._order[at] + 1, 0)), hashes[~known]

    def read(self, codes: np.ndarray, others: np.ndarray) -> np.ndarray:
        codes = _from_planes(codes)
        hashes = self.hashes[np.maximum(codes, 1) - 1]
        hashes[codes == 0] = others
        return hashes


class Pairs:
    """The distinct word pairs of one segment.

    ``token`` numbers the words of texts of ``n`` tokens, one text after another;
    0 is the start. ``word`` and ``context`` are those of each pair, ``times`` how
    often it occurs in trained texts, ``of_token`` the pair of each token. The pair
    (start, start) comes first, though no text has it. ``asks`` tells which words
    begin pairs that trained texts here lack: only those can need a back-off weight.
    """

    def __init__(self, token: np.ndarray, n: np.ndarray, trained: np.ndarray, vocabulary: int):
        context = np.r_[0, token[:-1]].astype(np.int64)
        context[np.cumsum(n)[:-1]] = 0
        keys, pair = np.unique(np.r_[0, token * np.int64(vocabulary) + context], return_inverse=True)
        self.word, self.context, self.of_token = keys // vocabulary, keys % vocabulary, pair[1:]
        self.times = np.bincount(self.of_token, np.repeat(trained, n), len(keys)).astype(np.int64)
        self.asks = np.zeros(vocabulary, bool)
        self.asks[self.context[self.times == 0]] = True


def _pairs(shorthand: Shorthand, parts: int) -> Callable:
    """The texts of each segment as word numbers, and its distinct pairs by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(segments(batches, max_bytes=6 << 20)):
            words = [t.lower().split() for t in texts(batch)]
            n = np.array([len(w) + 1 for w in words])
            trained = np.array(batch.column("trained").to_pylist(), bool)
            token = np.full(n.sum(), END)
            token[np.delete(np.arange(len(token)), np.cumsum(n) - 1)] = np.maximum(word_hashes(words), END + np.uint64(1))
            # Words are numbered by falling frequency, after the start and the end.
            hashes, token, times = np.unique(np.r_[START, token], return_inverse=True, return_counts=True)
            order = np.r_[0, 1, 2 + np.argsort(-times[2:], kind="stable")]
            hashes, token = hashes[order], np.argsort(order)[token[1:]]
            pairs, part = Pairs(token, n, trained, len(hashes)), _by_part(hashes, parts)
            ids = batch.column("doc_id")
            rows = [{"part": task + number, "kind": "documents", "segment": task + number, "data": pack(
                ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), trained, n,
                _planes(token), _planes(part))}]
            followed = np.bincount(pairs.word, minlength=len(hashes))
            for (p, mine), (_, at) in zip(_split(part), _split(part[pairs.word])):
                rows.append({"part": p, "kind": "pairs", "segment": task + number, "data": pack(
                    *shorthand.write(hashes[mine]), _small(followed[mine]), pairs.asks[mine],
                    *shorthand.write(hashes[pairs.context[at]]), _small(pairs.times[at]))})
            yield pa.RecordBatch.from_pylist(rows, LIST)
    return run


class Counted:
    """The pairs of one part with their training counts.

    ``word``, ``context`` and ``n_pair`` describe the distinct pairs, ``n_word`` the
    distinct words. Per list received, ``asked`` has the words whose weight it needs
    and ``replies`` gives the counts of its words and pairs in the order of the list.
    """

    def __init__(self, shorthand: Shorthand, lists: Sequence[bytes]):
        self.asked, self._followed, word, context, times = [], [], [], [], []
        for codes, others, followed, asks, context_codes, other_contexts, n in map(unpack, lists):
            words = shorthand.read(codes, others)
            self.asked.append(words[asks])
            self._followed.append(followed)
            word.append(np.repeat(words, followed))
            context.append(shorthand.read(context_codes, other_contexts))
            times.append(n)
        word, context, times = map(np.concatenate, (word, context, times))
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        new_word = np.r_[True, word[1:] != word[:-1]]
        new_pair = new_word | np.r_[True, context[1:] != context[:-1]]
        first, times = np.flatnonzero(new_pair), times[order].astype(np.int64)
        self.n_pair = np.add.reduceat(times, first)
        self.n_word = np.add.reduceat(times, np.flatnonzero(new_word))
        self.word, self.context = (np.cumsum(new_word) - 1)[first], context[first]
        self._pair = np.empty(len(order), np.int64)
        self._pair[order] = np.cumsum(new_pair) - 1

    def replies(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        end = 0
        for followed in self._followed:
            ends = end + np.cumsum(followed, dtype=np.int64)
            pair, end = self._pair[end:ends[-1]], int(ends[-1])
            yield self.n_word[self.word[self._pair[ends - 1]]], self.n_pair[pair]


def _histogram(shorthand: Shorthand) -> Callable:
    """How many words (1) and pairs (2) have each training count."""
    def run(rows: Iterator[Row]) -> Iterator[tuple[tuple[int, int], int]]:
        lists: dict[int, list[bytes]] = {}
        for r in rows:
            if r.kind == "pairs":
                lists.setdefault(r.part, []).append(bytes(r.data))
        while lists:
            counted = Counted(shorthand, lists.popitem()[1])
            for order, n in ((1, counted.n_word), (2, counted.n_pair)):
                for count, times in zip(*np.unique(n[n > 0], return_counts=True)):
                    yield (order, int(count)), int(times)
    return run


class Discount:
    """Good-Turing discounted counts.

    The numbers of items with each count follow a line in log-log space
    (Gale and Sampson's smoothing); ``r`` becomes ``r * (1 + 1/r) ** (slope + 1)``,
    which is below ``r`` for every count. With too few counts for a line the
    slope is -1.5.
    """

    def __init__(self, counts: dict[int, int]):
        r = np.array(sorted(counts), float)
        self.slope = -1.5
        if len(r) > 2:
            before, after = np.r_[0, r[:-1]], np.r_[r[1:], 2 * r[-1] - r[-2]]
            density = np.array([counts[int(x)] for x in r]) * 2 / (after - before)
            self.slope = min(np.polyfit(np.log(r), np.log(density), 1)[0], -1.05)

    def __call__(self, n: np.ndarray) -> np.ndarray:
        n = np.maximum(n, 1)
        return n * (1 + 1 / n) ** (self.slope + 1)


class Model:
    """What all parts of the table need to know: totals and discounts."""

    def __init__(self, histogram: dict[tuple[int, int], int]):
        words = {r: n for (order, r), n in histogram.items() if order == 1}
        self.tokens = sum(r * n for r, n in words.items())
        self.vocabulary = sum(words.values())
        self.word, self.pair = Discount(words), Discount({r: n for (o, r), n in histogram.items() if o == 2})
        r = np.array(list(words), float)
        kept = float((self.word(r) * np.array(list(words.values()))).sum()) if words else 0.0
        # All words never seen are one class, which gets what the others lost.
        self.unseen = 1 - kept / self.tokens if self.tokens else 1.0

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, self.word(n) / max(self.tokens, 1), self.unseen)


def _count_pairs(model: Model, shorthand: Shorthand, parts: int) -> Callable:
    """Counts for each segment, and what each part knows about contexts."""
    def run(rows: Iterator[Row]) -> Iterator[tuple]:
        lists: dict[int, list[tuple[int, bytes]]] = {}
        for r in rows:
            if r.kind == "pairs":
                lists.setdefault(r.part, []).append((r.segment, bytes(r.data)))
        while lists:  # one part in memory at a time
            part, received = lists.popitem()
            yield from count(part, *zip(*received))

    def count(part: int, owners: tuple[int, ...], lists: tuple[bytes, ...]) -> Iterator[tuple]:
        c = Counted(shorthand, lists)
        for owner, (n_word, n_pair) in zip(owners, c.replies()):
            yield owner, "counts", owner, pack(np.array([part]), _small(n_word), _small(n_pair))
        # The words of this part are also the contexts whose weights it will know.
        yield part, "asked", 0, pack(np.array(owners), np.array([len(w) for w in c.asked]),
                                     *shorthand.write(np.concatenate(c.asked)))
        seen = np.flatnonzero(c.n_pair)
        if not len(seen):
            return
        seen = seen[np.argsort(c.context[seen], kind="stable")]
        contexts, first, followers = np.unique(c.context[seen], return_index=True, return_counts=True)
        n_pair, n_word = c.n_pair[seen], c.n_word[c.word[seen]]
        # Two counts say all about a context with one follower here; others send sums.
        one, more = followers == 1, followers > 1
        sums = [np.add.reduceat(x, first)[more] for x in (n_pair, model.pair(n_pair), model.word_probability(n_word))]
        single = n_pair[first[one]], n_word[first[one]]
        owner = _by_part(contexts, parts)
        of_one, of_more = dict(_split(owner[one])), dict(_split(owner[more]))
        for p in of_one | of_more:
            a, b = (x.get(p, np.zeros(0, np.int64)) for x in (of_one, of_more))
            yield p, "contexts", 0, pack(*shorthand.write(np.r_[contexts[one][a], contexts[more][b]]),
                                         *(_small(x[a]) for x in single), *(x[b] for x in sums))
    return run


def backoff_weights(total: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Weight of the lower order in contexts followed ``total`` times.

    ``kept`` is the sum of their discounted counts, ``lower`` that of the
    single-word probabilities of the words that follow.
    """
    return (1 - kept / total) / np.maximum(1 - lower, 1e-12)


def _weigh(model: Model, shorthand: Shorthand) -> Callable:
    """Back-off weights (log10) of the contexts that each segment asked for.

    A context never seen in training has 0. Lists of other kinds pass through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            mine = pc.is_in(batch.column("kind"), pa.array(["contexts", "asked"]))
            rows += batch.filter(mine).to_pylist()
            yield batch.filter(pc.invert(mine))
        key, total, kept, lower = np.zeros(1, np.uint64), np.ones(1), np.zeros(1), np.zeros(1)
        known = [unpack(r["data"]) for r in rows if r["kind"] == "contexts"]
        if known:
            contexts, figures = [], []
            for codes, others, n_pair, n_word, *sums in known:
                contexts.append(shorthand.read(codes, others))
                single = n_pair, model.pair(n_pair), model.word_probability(n_word)
                figures.append([np.r_[a, b] for a, b in zip(single, sums)])
            key, group = np.unique(np.concatenate(contexts), return_inverse=True)
            total, kept, lower = (np.bincount(group, np.concatenate(x)) for x in zip(*figures))
        weight = np.log10(backoff_weights(total, kept, lower))
        for r in rows:
            if r["kind"] == "asked":
                owners, sizes, *words = unpack(r["data"])
                words = shorthand.read(*words)
                at = np.minimum(np.searchsorted(key, words), len(key) - 1)
                found = np.split(np.where(key[at] == words, weight[at], 0), np.cumsum(sizes)[:-1])
                for owner, weights in zip(owners.tolist(), found):
                    yield pa.RecordBatch.from_pylist([{"part": owner, "kind": "weights", "segment": owner, "data": pack(
                        np.array([r["part"]]), weights)}], LIST)
    return run


def _score(model: Model) -> Callable:
    """Scores of the documents of one segment."""
    def run(table: pa.Table) -> pa.Table:
        rows = {k: [] for k in ("documents", "counts", "weights")}
        for r in table.to_pylist():
            rows[r["kind"]].append(unpack(r["data"]))
        ids, named, trained, n, token, part = rows["documents"][0]
        token, part = _from_planes(token), _from_planes(part)
        pairs = Pairs(token, n, trained, len(part))

        def received(kind: str, field: int, of: np.ndarray, places: np.ndarray) -> np.ndarray:
            """One figure from all parts, put back where ``places`` (of parts ``of``) were."""
            values = np.concatenate([x[field] for x in sorted(rows[kind], key=lambda x: x[0][0])])
            out = np.zeros(len(of), values.dtype)
            out[places[np.argsort(of[places], kind="stable")]] = values
            return out

        pair_part = part[pairs.word]
        n_word = received("counts", 1, part, np.arange(len(part)))
        n_pair = received("counts", 2, pair_part, np.arange(len(pair_part)))
        weight = received("weights", 1, part, np.flatnonzero(pairs.asks))
        # A word begins as many pairs as it has occurrences, an end none, and
        # the start as many as there are ends.
        begun = n_word.astype(np.int64)
        begun[:2] = begun[1], 0
        log_pair = np.where(n_pair > 0, np.log10(model.pair(n_pair) / np.maximum(begun[pairs.context], 1)),
                            np.log10(model.word_probability(n_word))[pairs.word] + weight[pairs.context])
        total = lambda x: np.add.reduceat(x, np.cumsum(n) - n)
        base = total(np.log10(n_word + 0.1)[token]) - n * np.log10(model.tokens + 0.1 * (model.vocabulary + 1))
        return pa.table({
            "doc_id": pa.array(ids, mask=~named), "trained": trained, "n_tokens": n,
            "n_known": total((n_word > 0).astype(np.int64)[token]), "base_score": base, "score": total(log_pair[pairs.of_token])})
    return run


def score_texts(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Log10 probability of every text under a model of the trained ones.

    ``docs`` has ``doc_id``, ``text`` and ``trained`` (whether to learn from the
    row). Tokens are the lower-cased (A-Z) words between ASCII white space and
    one end per text, so an empty or NULL text is a single end.

    Returns per row ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words, 0.1 added to each
    count) and ``score`` (this model). Without any trained text every token is
    of the unseen class. Repeated rows count as texts of their own.

    ``parts`` is the number of parts of the words, by default two for each
    shuffle partition; a part must fit a task's memory.
    """
    spark = docs.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("trained", F.lit(False)).alias("trained"))
    some = (rows.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
            .where("length(word) BETWEEN 1 AND 40").take(SHORTHAND_SAMPLE))
    shorthand = Shorthand([w for w, _ in Counter(r.word for r in some).most_common(SHORTHAND_WORDS)])
    # Three jobs read this exchange. As one RDD its shuffled lists are kept;
    # queries would make them each time.
    lists = rows.mapInArrow(_pairs(shorthand, parts), LIST_SCHEMA).repartition("part").rdd
    model = Model(lists.mapPartitions(_histogram(shorthand)).reduceByKey(int.__add__, 8).collectAsMap())
    counts = spark.createDataFrame(lists.mapPartitions(_count_pairs(model, shorthand, parts)), LIST_SCHEMA)
    documents = spark.createDataFrame(lists.filter(lambda r: r.kind == "documents"), LIST_SCHEMA)
    return (counts.repartition("part").mapInArrow(_weigh(model, shorthand), LIST_SCHEMA).unionByName(documents)
            .groupBy("segment").applyInArrow(_score(model), SCORE_SCHEMA)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long")))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents by a model that has not seen a tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_corpus(spark, base, "documents").select("doc_id", "text", (~held_out).alias("trained"))
    return score_texts(docs).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
