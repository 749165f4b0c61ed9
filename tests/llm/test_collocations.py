"""Collocations against a brute-force count."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from adpulse.llm import collocations as module
from adpulse.llm.collocations import Fingerprints, _lists, collocations, tidy
from adpulse.llm.segments import pack

SCHEMA = "doc_id long, text string, lang string, phrase int, chunk string, n int"


def made_up_texts(seed=2):
    """Invented texts with fixed phrases, runs of one word and every separator."""
    rng = random.Random(seed)
    words = ["a", "B", "c", "É", "x-y", "\x01", " ", "(", "long" * 50]
    fixed = ["new York city", "of the", "ha ha ha ha", "É c", "a B a B"]
    rows = []
    for i in range(300):
        t = "".join(rng.choice(words + fixed) + rng.choice([" "] * 20 + ["  ", "\t", ", ", ".", "\n", "?! ", "\r\n", "\x0b"])
                    for _ in range(rng.choice([0, 1, 5, 90])))
        rows.append((i, rng.choice(["", " ", ".\t"]) + t, rng.choice(["en", "en", "en", "fr", None, "und"])))
    rows += [(900, None, "en"), (901, "", None), (902, "ha " * 30_000, "en"), (None, "of the", None), rows[5], rows[5]]
    return [(*r, 1, "s", 2) for r in rows]


def brute_force(rows, top, inside=50):
    count, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for size in (1, 2, 3):
                count.setdefault(lang, Counter()).update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in count.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < 10:
                continue
            if any(len(q) > len(p) and b >= 10 and 100 * b >= inside * a and p in [q[i:i + len(p)] for i in range(len(q))]
                   for q, b in f.items() if len(q) > 2):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = brute_force(rows, 40)
    assert len(expected) > 60
    for sizes in ({}, {"chunk_bytes": 3000, "part_words": 5000}):
        assert sorted(tuple(r) for r in collocations(docs, top=40, **sizes).collect()) == expected
    assert collocations(docs.limit(0)).collect() == []


def test_colliding_fingerprints_change_no_count(spark):
    """With three bits nearly every phrase shares its fingerprint with others."""
    rows = made_up_texts(3)[:120]
    got = collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), top=40, chunk_bytes=4000, bits=3)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 40)


def test_fingerprints_do_not_depend_on_the_place(monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)
    text = tidy(b"Some words, some  words\tand some words again; and a word far longer than a block")
    assert bytes(text).split(b"\n")[:-1] == [b"some words", b"some words and some words again", b"and a word far longer than a block"]
    first, x = Fingerprints(text, "en").phrases(2)
    assert first.tolist() == [0, *range(2, 7), *range(8, 15)]
    assert len({int(v) for v in x[[0, 1, 4]]}) == 1 and len(np.unique(x)) == len(x) - 2
    assert (Fingerprints(text, "fr").phrases(2)[1] != x).all()


def test_listing_phrases_takes_little_besides_the_text():
    """A million numbered words, made up for the test."""
    text = tidy(b" ".join(b"w%d" % (i * i % 99991) for i in range(1 << 20)))
    batch = pa.RecordBatch.from_pylist([{"chunk": i, "lang": "en", "words": pack(text)} for i in range(2)])
    tracemalloc.start()
    found = sum(len(r) for r in _lists(3, 16, 48)([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 96 and most < 80 * (1 << 20)  # bytes a word
