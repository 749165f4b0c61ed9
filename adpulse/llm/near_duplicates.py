"""Near-duplicate documents by SetSketch registers.

The set of word shingles of a document is summarised by registers: each holds
the smallest of the set's hash values under its own hash function, rounded to
an exponential scale and cut to one byte. Documents that agree in all registers
of a band share a bucket. The full sets decide which of them are linked; where
pairs are left to compare, a joint likelihood over all registers first dismisses
those that cannot be similar enough.

No group is expanded into all its pairs. Documents with equal sets count as
one. Each bucket compares its documents with two others only: its centre, the
document that shares most buckets with others, and its hub, the weightiest
centre nearby, which a whole group of buckets has in common. What documents
have more or less than the hub then tells which of them can still be linked:
without a common difference, two documents are at least as far apart as their
differences add up to. So only documents that differ from the hub in the same
way, or hardly at all, are compared with each other, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.segments import pack, segments, texts, unpack, word_hashes
from adpulse.llm.tables import read_corpus, saved
from adpulse.operators.components import link_components

# 50 bands of 6 registers: a pair with similarity 0.8 agrees in no band once in
# four million times.
BANDS, ROWS = 50, 6
REGISTERS = BANDS * ROWS
# One register step is a factor of BASE; LOWEST steps lie above a hash value of 1.
BASE, LOWEST = 1.08, 40
FACTORS = np.random.default_rng(5).integers(0, 1 << 31, REGISTERS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
# Pairs are dismissed when similarities below the threshold are exp(16) times
# likelier than any above it.
DOUBT = 16.0
SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, item bigint, registers binary"
# Sizes of two sets and of what they share; for a hub, what only b has.
COMPARED_SCHEMA = "a bigint, b bigint, hub boolean, n_a bigint, n_b bigint, common bigint, extra array<int>"
# Groups with more pairs than this for each of their documents get a centre of
# their own before pairs are compared.
PAIRS_EACH = 20
# Slots of the bitmaps that tell whether a difference occurs twice (2 MB a bitmap).
SLOT_BITS, SLICES = 24, 64
SEEN = pa.schema([("slice", pa.int32()), ("seen", pa.binary())])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(documents: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word shingles of each text.

    Words are lower-cased (A-Z only) and divided by ASCII white space. A text
    of fewer than ``size`` words is one shingle, a text without words none.
    """
    words = [t.lower().split() for t in documents]
    hashed, sets, at = word_hashes(words), [], 0
    for w in words:
        h = hashed[at:at + len(w)]
        at += len(w)
        n = min(size, len(h))
        x = np.full(len(h) - n + 1 if n else 0, n, np.uint64)
        for i in range(n):
            x = _mix(x + h[i:len(h) - n + 1 + i])
        sets.append(np.unique(x))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set. Those of a union are the larger of each register."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 256):
        np.minimum(least, (x[i:i + 256] * FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(LOWEST - np.log(exponential) / np.log(BASE), 0, 255).astype(np.uint8)


def _agreement(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
                   least: float) -> np.ndarray:
    """Whether a similarity of ``least`` is still plausible, pair by pair.

    The likelihood of a similarity follows from how many registers of ``a`` are
    larger, smaller or equal, given both set sizes.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    most = np.minimum(u / v, v / u)
    similarity = most * np.linspace(0, 1, 101)
    up = np.clip(_agreement(np.maximum(u - v * similarity, 0)), 1e-4, 1)
    down = np.clip(_agreement(np.maximum(v - u * similarity, 0)), 1e-4, 1)
    log = larger * np.log(up) + smaller * np.log(down) \
        + (a.shape[1] - larger - smaller) * np.log(np.clip(1 - up - down, 1e-4, 1))
    high = np.where(similarity >= np.minimum(least, most), log, -np.inf).max(axis=1)
    return (most[:, 0] >= least - 1e-9) & (high >= log.max(axis=1) - DOUBT)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments(batches):
            sets = shingle_sets(texts(batch), size)
            # Equal sets have equal items; the sizes go into the hash.
            item = np.array([_mix(np.uint64(len(s)) + _mix(s).sum()) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(item), pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "item", "registers"])
    return run


def _plausible(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                    for c in ("ra", "rb"))
            n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
            ok = np.concatenate([may_be_similar(a[i:i + 1000], b[i:i + 1000], n_a[i:i + 1000], n_b[i:i + 1000], least)
                                 for i in range(0, len(a), 1000)]) if len(a) else np.zeros(0, bool)
            yield batch.select(["a", "b"]).filter(pa.array(ok))
    return run


def _compare(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments([batch], "tb", 1 << 20):
                rows, last, a = [], None, None
                for ta, tb, hub in zip(texts(part, "ta"), texts(part, "tb"), part.column("hub").to_pylist()):
                    if ta != last:
                        last, a = ta, shingle_sets([ta], size)[0]
                    b = shingle_sets([tb], size)[0]
                    more = b[~np.isin(b, a, assume_unique=True)]
                    rows.append((len(a), len(b), len(b) - len(more),
                                 more.astype(np.uint32).view(np.int32) if hub else None))
                n_a, n_b, common, extra = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("a", "b", "hub")), *(pa.array(c, pa.int64()) for c in (n_a, n_b, common)),
                     pa.array(extra, pa.list_(pa.int32()))], ["a", "b", "hub", "n_a", "n_b", "common", "extra"])
    return run


def _compared(pairs: DataFrame, candidates: DataFrame, size: int, name: str) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``hub``) with the sizes of their sets and of what they share."""
    text = lambda x: candidates.select(F.col("item").alias(x), F.col("text").alias(f"t{x}"))
    return saved(pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "hub", "ta", "tb")
                 .mapInArrow(_compare(size), COMPARED_SCHEMA), name)


def _centred(members: DataFrame) -> DataFrame:
    """Pairs of each document (``b``) with the centre and the hub (``a``) of each of its buckets.

    ``members`` has ``bucket`` and ``item``. The centre is the document whose
    buckets have most members, the hub the weightiest centre that any document
    of the bucket has in one of its buckets.
    """
    counted = members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket")
    weight = counted.groupBy("item").agg(F.sum("n").alias("weight"))
    centres = members.join(weight, "item").groupBy("bucket").agg(F.max(F.struct("weight", "item")).alias("centre"))
    placed = saved(members.join(centres, "bucket"), "near-centres")
    hubs = placed.join(placed.groupBy("item").agg(F.max("centre").alias("hub")), "item") \
        .groupBy("bucket").agg(F.max("hub").alias("centre"))
    pairs = lambda df, hub: df.select(F.col("centre.item").alias("a"), F.col("item").alias("b"), F.lit(hub).alias("hub"))
    return (pairs(placed, False).unionByName(pairs(members.join(hubs, "bucket"), True))
            .where("a != b").groupBy("a", "b").agg(F.max("hub").alias("hub")))


def _within_reach(shared: str, percent: int) -> str:
    """SQL: whether x and y, with ``shared`` common differences, can be linked.

    What both have of the hub is bounded by what each lacks of it.
    """
    apart = f"(x.more + y.more - 2 * ({shared}) + abs(x.less - y.less))"
    return f"(x.n_b + y.n_b - {apart}) * {100 + percent} >= {2 * percent} * (x.n_b + y.n_b)"


def _slots(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """How many differences each row has, and the slot of every difference from its hub."""
    n = pc.fill_null(batch.column("extra").value_lengths(), 0).to_numpy(zero_copy_only=False)
    hub = np.repeat(batch.column("a").to_numpy().view(np.uint64), n)
    extra = batch.column("extra").flatten().to_numpy(zero_copy_only=False).view(np.uint32)
    return n, (_mix(hub + _mix(extra.astype(np.uint64))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bitmaps of a task's slots: those met, and those met again."""
    once, again = np.zeros((2, 1 << SLOT_BITS), bool)
    for batch in batches:
        slots, n = np.unique(_slots(batch)[1], return_counts=True)
        again[slots[(n > 1) | once[slots]]] = True
        once[slots] = True
    for i, (o, a) in enumerate(zip(*(np.packbits(x).reshape(SLICES, -1) for x in (once, again)))):
        if o.any():
            yield pa.RecordBatch.from_pylist([{"slice": i, "seen": pack(o, a)}], SEEN)


def _seen_again(table: pa.Table) -> pa.Table:
    once = again = np.uint8(0)
    for seen in table.column("seen").to_pylist():
        o, a = unpack(seen)
        once, again = once | o, again | a | (once & o)
    return pa.Table.from_pylist([{"slice": table.column("slice")[0].as_py(), "seen": pack(again)}], SEEN)


def _shared_differences(placed: DataFrame) -> DataFrame:
    """``placed`` without the differences that only one document of a hub has.

    Most edits occur in one document. The bitmaps have a fixed size; where two
    differences meet in a slot, both stay, and the exact comparison drops them.
    """
    again = np.zeros((SLICES, (1 << SLOT_BITS) // 8 // SLICES), np.uint8)
    for row in placed.select("a", "extra").mapInArrow(_seen, "slice int, seen binary") \
            .groupBy("slice").applyInArrow(_seen_again, "slice int, seen binary").collect():
        again[row["slice"]], = unpack(row["seen"])
    sent = placed.sparkSession.sparkContext.broadcast(again.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, slots = _slots(batch)
            keep = (sent.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
            ends = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(n)]].astype(np.int32)
            extra = pa.ListArray.from_arrays(pa.array(ends), batch.column("extra").flatten().filter(pa.array(keep)))
            yield batch.set_column(batch.schema.get_field_index("extra"), "extra", extra)
    return placed.mapInArrow(run, placed.schema)


def _unsettled(compared: DataFrame, labels: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What is left to compare among documents of one hub.

    Returns pairs (``a``, ``b``) of different components that hardly differ from
    their hub, and the groups (``a``, ``extra``, ``b``, ...) of documents that have
    the same shingle more than it, where they are of different components.
    """
    placed = (compared.where("hub").join(labels, F.col("b") == F.col("item"), "left")
              .select("a", "b", "n_b", (F.col("n_b") - F.col("common")).alias("more"),
                      (F.col("n_a") - F.col("common")).alias("less"), F.coalesce("label", "b").alias("label"), "extra"))
    labels_of = [F.min("label").alias("low"), F.max("label").alias("high")]
    placed = saved(placed.join(placed.groupBy("a").agg(*labels_of).where("low < high").select("a"), "a"), "near-placed")
    # Documents that differ from the hub by as many shingles are one class.
    kinds = placed.groupBy("a", "n_b", "more", "less").agg(*labels_of)
    near = (kinds.alias("x").join(kinds.alias("y"), F.expr(
        "x.a = y.a AND (x.more, x.less) <= (y.more, y.less) AND least(x.low, y.low) < greatest(x.high, y.high) AND "
        + _within_reach("0", percent)))
        .selectExpr("x.a AS hub", "x.more AS more_x", "x.less AS less_x", "y.more AS more_y", "y.less AS less_y"))
    end = lambda x: placed.selectExpr("a AS hub", f"more AS more_{x}", f"less AS less_{x}", f"b AS {x}",
                                      f"label AS label_{x}")
    near = near.join(end("x"), ["hub", "more_x", "less_x"]).join(end("y"), ["hub", "more_y", "less_y"])

    # Linked documents lack at most so many shingles of each other that they
    # share ``least`` of those here. Their rarest common one is then followed by
    # ``least - 1`` others, and the commonest ones need no comparison.
    alike = _shared_differences(placed).withColumn("least", F.expr(f"more - n_b * {100 - percent} div 100")) \
        .withColumn("extra", F.explode("extra"))
    mixed = alike.groupBy("a", "extra").agg(F.count(F.lit(1)).alias("n"), *labels_of).where("low < high") \
        .select("a", "extra", "n")
    commonest = Window.partitionBy("a", "b").orderBy(F.desc("n"), "extra")
    alike = (alike.join(mixed, ["a", "extra"]).withColumn("place", F.row_number().over(commonest))
             .where("place >= least").withColumn("untold", F.greatest(F.col("least") - 1, F.lit(0)))
             .select("a", "extra", "b", "label", F.struct("b", "n_b", "more", "less", "untold").alias("end")))
    return (near.where("label_x != label_y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")),
            saved(alike, "near-alike"))


def _alike_pairs(alike: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components with enough common differences."""
    return (alike.alias("x").join(alike.alias("y"), F.expr("x.a = y.a AND x.extra = y.extra AND x.label < y.label"))
            .groupBy("x.a", F.col("x.end").alias("x"), F.col("y.end").alias("y")).agg(F.count(F.lit(1)).alias("shared"))
            .where(_within_reach("shared + x.untold + y.untold", percent))
            .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``n_shingles`` and ``first``: id and text
    hash of the first row of its group, rows without an id last. A text without
    words has no group and no ``first``.
    """
    named = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = saved(named.mapInArrow(_sketches(size), SKETCH_SCHEMA), "near-sketches")
    # Documents with equal sets are one; a set that a third of all have is one
    # row per task before the shuffle.
    one = saved(sketches.where("n_shingles > 0").groupBy("item")
                .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash",
                                    "n_shingles", "registers")).alias("first"))
                .select("item", "first.*"), "near-distinct")
    band = F.expr(f"transform(sequence(0, {BANDS - 1}), "
                  f"i -> xxhash64(i, substring(registers, i * {ROWS} + 1, {ROWS})))")
    banded = one.select("item", F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = saved(banded.join(shared, "bucket"), "near-buckets")
    wanted = one.join(members.select("item").distinct(), "item").select("item", "doc_id", "text_hash")
    candidates = saved(named.alias("d").join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id AND d.text_hash = w.text_hash"))
                       .select("item", "text").dropDuplicates(["item"]), "near-texts")

    similar = f"common * {100 + percent} >= {percent} * (n_a + n_b)"
    found, rest, before = None, None, None
    while True:
        compared = _compared(_centred(members), candidates, size, "near-compared")
        links = compared.where(similar).select("a", "b")
        found = links if found is None else found.unionByName(links)
        near, alike = _unsettled(compared, link_components(found), percent)
        rest = near if rest is None else rest.unionByName(near)
        pairs, n = alike.groupBy("a", "extra").agg(F.count(F.lit(1)).alias("n")) \
            .agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
        # Large groups of documents that differ from their hub in the same way
        # are linked to a centre of their own, as long as that helps.
        if pairs <= PAIRS_EACH * n or before is not None and pairs > before / 2:
            break
        members, before = alike.select(F.xxhash64("a", "extra").alias("bucket"), F.col("b").alias("item")), pairs
    rest = rest.unionByName(_alike_pairs(alike, percent)).distinct()
    end = lambda x: one.select(F.col("item").alias(x), F.col("n_shingles").alias(f"n{x}"),
                               F.col("registers").alias(f"r{x}"))
    plausible = saved(rest.join(end("a"), "a").join(end("b"), "b")
                      .mapInArrow(_plausible(percent / 100), "a bigint, b bigint"), "near-plausible")
    more = _compared(plausible.withColumn("hub", F.lit(False)), candidates, size, "near-more").where(similar).select("a", "b")
    labels = link_components(found.unionByName(more))

    placed = one.join(labels, "item", "left").select(
        "item", F.struct("unnamed", "doc_id", "text_hash").alias("row"), F.coalesce("label", "item").alias("label"))
    smallest = placed.groupBy("label").agg(F.min("row").alias("first"))
    component = placed.join(smallest, "label").select("item", "first")
    return (sketches.join(component, "item", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).alias("first")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents
    are linked if the sets of their ``size``-word shingles have ``100 *
    intersection >= percent * union``. Returns per row ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is
    that document).

    Texts that are NULL or without words are linked with nothing. Rows that
    repeat an id are judged by their own text. Rows without an id link others,
    but give no component its id; a group of such rows only has none.
    """
    own = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return (_grouped(docs, size, percent).select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with exactly one of each group of ``near_duplicates``.

    It is one with the smallest id; rows without an id stay only where no row of
    their group has one. Rows are told apart by id and text, so others of the
    same id are not touched, and of rows that repeat both one stays. Texts that
    are NULL or without words all stay.
    """
    # Equal ids and texts have equal groups: one row each, with its number of copies.
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    judged = saved(_grouped(docs, size, percent).where("n_shingles > 0")
                   .select("doc_id", "text_hash", stays.alias("stays"))
                   .groupBy("doc_id", "text_hash", "stays").agg(F.count(F.lit(1)).alias("n"))
                   .where("NOT stays OR n > 1"), "near-dropped")
    repeated = saved(judged.where("stays"), "near-repeated")
    same = lambda rows: docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])
    return docs.join(judged, same(judged), "left_anti").unionByName(
        docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_corpus(spark, base, "documents"), size=3, percent=85)
