"""Repeated passages, benchmark phrases and near-duplicates against brute force."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

import adpulse.llm.near_duplicates as near_duplicates_module
from adpulse.llm.decontamination import build_index, contamination, find_phrases
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, source string, part int, starts string"


def made_up_documents(seed=1, n=120):
    """Invented texts over a few words: copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "a b", "x", "X."]
    passage = [rng.choice(words) for _ in range(30)]
    docs = []
    for i in range(n):
        w = [rng.choice(words) for _ in range(rng.choice([0, 3, 12, 13, 14, 60, 200]))]
        if i % 3 == 0:
            w[5:5] = passage[rng.randrange(15):]
        if i % 7 == 0 and docs:
            w = docs[rng.randrange(len(docs))][1].split(" ")
            if i % 2 and len(w) > 40:
                w[20] = "edit"
        docs.append((i * 3, rng.choice([" ", "\n", " \t"]).join(w)))
    docs += [(1001, None), (1002, ""), (1003, " \n "), (None, " ".join(passage)), (None, None),
             (docs[5][0], docs[5][1]), (1004, " ".join(["same"] * 5000))]
    return [(d, t, None, 1, "s") for d, t in docs]


def split(text):
    return (text or "").encode().split()


def test_repeats_match_brute_force(spark):
    rows = made_up_documents()
    owner = {}
    last = lambda d: 1 << 62 if d is None else d
    for d, t, *_ in rows:
        w = split(t)
        for i in range(len(w) - 12):
            k = tuple(w[i:i + 13])
            owner[k] = min(owner.get(k, last(d)), last(d))
    expected = []
    for d, t, *_ in rows:
        w = split(t)
        gone = {j for i in range(len(w) - 12) if owner[tuple(w[i:i + 13])] < last(d) for j in range(i, i + 13)}
        expected.append((d, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for group_size in (1_000_000, 20):  # with 20, frequent words get longer prefixes
        got = [tuple(r)[:4] for r in remove_repeats(docs, group_size=group_size).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(e[2] for e in expected) > 500


def test_contamination_matches_brute_force(spark):
    rows = made_up_documents(2)
    text = " ".join(rows[0][1].split())
    items = [(1, text[:200].upper()), (2, "w1 w2"), (3, "w5"), (10, text), (4, None), (5, "..."), (None, "w7 w8"), (2, "w1 w2")]
    table = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
    words = lambda t: (t or "").encode().lower().translate(table).split()
    expected = []
    for d, t, *_ in rows:
        w, hit, found = words(t), set(), set()
        for item, phrase in items:
            p = words(phrase)
            size = min(10, len(p))
            windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
            at = [i for i in range(len(w) - size + 1) if tuple(w[i:i + size]) in windows]
            hit.update(j for i in at for j in range(i, i + size))
            if at and item is not None:
                found.add(str(item))
        expected.append((d, len(w), len(hit), len(found),
                         hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_phrases_in_blocks_and_by_proximity(spark):
    docs = spark.createDataFrame([(1, "the quick red fox jumps"), (2, "quick fox")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "quick fox"), ("b", "red fox")], "item_id string, text string")
    index = build_index(docs)
    found = lambda **k: {r.doc_id: sorted(r["items"]) for r in find_phrases(index, items, **k).collect()}
    assert found() == found(block_bytes=1) == {1: ["b"], 2: ["a"]}
    assert found(slop=1) == {1: ["a", "b"], 2: ["a"]}


def test_proximity_stays_in_the_document(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices("abcdefghij", k=rng.randrange(9)))) for i in range(300)]
    items = [(str(i), " ".join(rng.sample("abcdefghij", 3))) for i in range(15)]
    found = {r.doc_id: r for r in find_phrases(
        build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)),
        spark.createDataFrame(items, "item_id string, text string"), slop=2).collect()}
    for d, text in docs:
        assert all(0 <= s.start < s.end <= len(text.split()) for s in found[d].spans)
        for item, phrase in items:
            w, p = text.split(), phrase.split()
            # Whichever word is the rarest: some word with the others near their places beside it.
            near = [any(x == p[r] and all(p[j] in w[max(0, i + j - r - 2):max(0, i + j - r + 3)] for j in range(3))
                        for i, x in enumerate(w)) for r in range(3)]
            assert any(near) if item in found[d]["items"] else not all(near)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    docs = []
    for group in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(150)]
        for _ in range(8):  # a chain of small edits: the ends are not linked directly
            base = list(base)
            base[rng.randrange(150)] = f"n{rng.randrange(10 ** 6)}"
            docs.append(" ".join(base))
    docs += ["two words", "Two  WORDS", "", None, "  ", docs[3]]
    rows = [(i * 2 + 5, t) for i, t in enumerate(docs)]
    rng.shuffle(rows)

    assert_groups(spark, rows, size, percent)


@pytest.mark.parametrize("pairs_each", [0, 50])
def test_many_edits_of_one_text(spark, monkeypatch, pairs_each):
    """Edits of one text and of a longer version of it; some are near the
    others, some are not near any."""
    monkeypatch.setattr(near_duplicates_module, "PAIRS_EACH", pairs_each)
    rng = random.Random(9)
    short = [f"v{rng.randrange(300)}" for _ in range(120)]
    long = short + [f"v{rng.randrange(300)}" for _ in range(40)]
    rows = []
    for i in range(160):
        words = list(rng.choice([short, long]))
        for _ in range(rng.randrange(14)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [f"v{rng.randrange(300)}"] * rng.randrange(2)
        rows.append((i, " ".join(words)))
    assert_groups(spark, rows, 3, 85)


def assert_groups(spark, rows, size, percent):
    """The groups of ``rows`` are those that comparing all pairs gives."""
    def shingles(t):
        w = (t or "").encode().lower().split()
        n = min(size, len(w))
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()

    sets = {d: shingles(t) for d, t in rows}
    label = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {d: low if x == high else x for d, x in label.items()}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), size, percent)
    assert {tuple(r) for r in got.collect()} == {(d, len(sets[d]), label[d], label[d] == d) for d in sets}


@pytest.mark.parametrize("run", [
    remove_repeats, near_duplicates,
    lambda d: contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []
