"""Exact vector searches against brute force in Python's own integers."""

import math
import random

import numpy as np
import pytest

from adpulse.llm.hard_negatives import bit_planes, hard_negatives, lookup_scores
from adpulse.llm.segments import unpack
from adpulse.llm.topk_search import highest_products

SCHEMA = "vec_id long, embedding array<double>, label int, block string, score int"


def made_up_vectors(size=1.0):
    """Invented vectors with a third equal, ties, two lengths and unusable rows."""
    rng = random.Random(6)
    same = [size * rng.uniform(-1, 1) for _ in range(12)]
    rows = [(i, same if i % 3 == 0 else [size * rng.choice([-.7, -.2, .1, .5]) + rng.random() * (i % 2) for _ in range(12)], i % 4)
            for i in range(-20, 280)]
    rows += [(1000 + i, [rng.uniform(-2, 2) for _ in range(3)], i % 2) for i in range(4)]  # fewer than k candidates
    rows += [(2000, None, 1), (2050, [], 1), (2100, [None] * 12, 1), (2150, [math.nan] * 12, 1), (2200, [math.inf] + same[1:], 1),
             (None, same, 1), (2250, same, None), (2300, [0.0] * 12, 2), rows[25], rows[25]]
    return [(*r, "b", 1) for r in rows]


def whole(rows, labelled):
    out = {}
    for i, v, label, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and not (labelled and label is None):
            out[i] = ([math.floor(256 * x) for x in v], label)
    return out


def products(known, i):
    v = known[i][0]
    return sorted((-sum(a * b for a, b in zip(v, w)), j) for j, (w, _) in known.items() if j != i and len(w) == len(v))


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_highest_products_match_brute_force(spark, size):
    rows = made_up_vectors(size)
    known = whole(rows, False)
    expected = sorted((q, rank, j, -s) for q in known if q % 50 == 0 for rank, (s, j) in enumerate(products(known, q)[:5], 1))
    assert {q for q, *_ in expected} >= {0, 50, 1000, 2250}
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = highest_products(df, df.where("vec_id % 50 = 0"), block_rows=64)
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert highest_products(df.limit(0), df.limit(0)).collect() == []


def test_hard_negatives_match_brute_force(spark):
    rows = made_up_vectors()
    known = whole(rows, True)
    expected = []
    for a in (i for i in known if i % 10 == 0):
        found = products(known, a)
        for p, i in [x for x in found if known[x[1]][1] == known[a][1]][:5]:
            near = [x for x in found if known[x[1]][1] != known[a][1] and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            expected += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(near, 1)]
    assert len(expected) > 300
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives(df, df.where("vec_id % 10 = 0"), block_rows=64)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert hard_negatives(df.limit(0), df.limit(0)).collect() == []


@pytest.mark.parametrize("reach", [1, 300, 2 ** 26])
def test_lookups_equal_products(reach):
    rng = np.random.default_rng(1)
    a, x = rng.integers(-reach, reach, (5, 21)), rng.integers(-reach, reach, (40, 21))
    (digits, rows), planes = unpack(bit_planes(x))
    assert (lookup_scores(a, planes.reshape(digits, -1, rows)) == a @ x.T).all()
