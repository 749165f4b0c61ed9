"""Language model, toxicity, nearest neighbours, WARC archives and the pipeline."""

import base64
import hashlib
import heapq
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import language_model
from adpulse.llm.language_model import Discount, score_texts
from adpulse.llm.neighbours import Block, _build, build_forest, nearest
from adpulse.llm.toxicity import fit, score_documents
from adpulse.llm.warc import archive_pages, capture_order, merge_runs


@pytest.mark.parametrize("shorthand", [0, 2, 65_000])
def test_probabilities_add_up_and_match_brute_force(spark, monkeypatch, shorthand):
    monkeypatch.setattr(language_model, "SHORTHAND_WORDS", shorthand)
    rng = random.Random(4)
    words = ["a", "b", "c", "D", "é", "f"]
    train = [" ".join(rng.choices(words, [9, 5, 3, 2, 1, 1], k=rng.randrange(9))) for _ in range(60)] + [None, ""]
    # Every word after "a", an unseen one and the end: a whole distribution.
    asked = [f"a {w}" for w in [*words, "new"]] + ["a"]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(1000 + i, t, False) for i, t in enumerate(asked)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(
        rows, "doc_id long, text string, trained boolean").repartition(5)).collect()}
    tokens = lambda t: (t or "").lower().split() + [None]
    one, two, before = Counter(), Counter(), Counter()
    for t in train:
        w = tokens(t)
        one.update(w)
        for h, x in zip(["<s>", *w], w):
            two[h, x] += 1
            before[h] += 1
    n = sum(one.values())
    d1, d2 = Discount(Counter(one.values())), Discount(Counter(two.values()))
    unseen = 1 - sum(float(d1(np.array(c))) for c in one.values()) / n
    p1 = lambda w: float(d1(np.array(one[w]))) / n if one[w] else unseen

    def p2(h, w):
        after = [x for (a, x) in two if a == h]
        if (h, w) in two:
            return float(d2(np.array(two[h, w]))) / before[h]
        if not after:
            return p1(w)
        left = 1 - sum(float(d2(np.array(two[h, x]))) for x in after) / before[h]
        return left / (1 - sum(map(p1, after))) * p1(w)

    for d, t, _ in rows:
        w = tokens(t)
        assert math.isclose(got[d].score, sum(math.log10(p2(h, x)) for h, x in zip(["<s>", *w], w)), abs_tol=1e-9)
        assert math.isclose(got[d].base_score, sum(math.log10((one[x] + .1) / (n + .1 * (len(one) + 1))) for x in w), abs_tol=1e-9)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(w), sum(one[x] > 0 for x in w), n)
    # Words of the vocabulary, the unseen class and the end after "a".
    assert math.isclose(sum(p2("a", w) for w in [*(x.lower() for x in words), "new", None]), 1, abs_tol=1e-9)
    untrained = spark.createDataFrame([(1, "x y", None)], "doc_id long, text string, trained boolean")
    assert [r.n_known for r in score_texts(untrained).collect()] == [0]
    assert score_texts(untrained.limit(0)).collect() == []


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    rude = ["dolt", "oaf", "twit"]  # mild insults stand for toxic words
    docs, labels = [], []
    for i in range(900):
        w = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(20, 200))]
        toxic = i % 4 == 0
        if toxic:
            w[3:3] = rng.choices(rude, k=2)
        docs.append((i, " ".join(w), "en"))
        labels.append((i, int(toxic)))
    docs += [(5000, None, None), (5001, "", None), (5002, "DOLT! oaf?", None), (None, "w1", None)]
    labels += [(17, None), (9999, 1)]
    d = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_documents(d, fit(d, known.where("doc_id < 600"))).collect()}
    assert len(got) == len(docs) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(600, 900))
    assert got[5002] > 0.3 > got[5000] == got[5001]
    alike = score_documents(d, fit(d, known.limit(0))).collect()
    assert len({r.score for r in alike}) == 1
    assert score_documents(d.limit(0), fit(d.limit(0), known)).collect() == []


def test_neighbours_find_the_nearest(spark):
    x = np.random.default_rng(6).standard_normal((3000, 16)) * np.random.default_rng(7).uniform(0.5, 2, (3000, 1))
    x[100:400] = x[100]  # a third of some blocks are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [1.0, None] * 8), (3080, [1.0, 2.0]), (3100, [])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in nearest(build_forest(v), v.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score.round(9)))[:20]
        assert sorted(found) == list(range(1, 21))
        assert all(math.isclose(s, score[i], abs_tol=1e-9) for i, s in found.values())
        hits += len({i for i, _ in found.values()} & set(best))
    assert hits / (20 * len(got)) >= 0.9
    assert got[100][1][0] == 101 and got[120][1][0] == 100
    assert nearest(build_forest(v.limit(0)), v).collect() == []


@pytest.mark.parametrize("times", [2, 25])
def test_repeated_vectors_hide_no_neighbours(spark, times):
    x = np.random.default_rng(8).standard_normal((120, 13))
    x[40:70] = x[40]
    v = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)] * times, "vec_id long, embedding array<double>")
    for blocks in (1, 3):
        got = {}
        for r in nearest(build_forest(v.repartition(blocks)), v.where("vec_id % 20 = 0")).collect():
            got.setdefault(r.query_id, {})[r.rank] = r.vec_id
        for q in range(0, 120, 20):
            score = (x @ x[q]).round(9)
            score[q] = -np.inf
            assert [got[q][i] for i in range(1, 21)] == np.lexsort((np.arange(120), -score))[:20].tolist()


def test_search_among_clusters_compares_few(spark):
    rng = np.random.default_rng(12)
    n = 30_000
    x = rng.standard_normal((100, 64))[rng.integers(0, 100, n)] + 0.35 * rng.standard_normal((n, 64))
    row = build_forest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
                       .coalesce(1)).collect()
    assert len(row) == 1
    block, asked = Block(row[0].asDict(), 32, 3), np.arange(0, n, 250)
    ranges, hits, compared = block.prefix_ranges(x[asked]), 0, 0
    for j, i in enumerate(asked):
        rows, _, met = block.ascend(x[i], i, ranges[:, j], 20, 400, 1)
        score = x @ x[i]
        score[i] = -np.inf
        hits, compared = hits + len(set(block.ids[rows]) & set(np.argsort(-score)[:20])), compared + met
    assert hits >= 0.9 * 20 * len(asked) and compared <= 0.25 * n * len(asked)


def test_vectors_without_structure_are_compared_together(monkeypatch):
    x = np.random.default_rng(13).standard_normal((4000, 64))
    x[500:530] = x[500]
    vectors = pa.RecordBatch.from_pydict({"vec_id": np.arange(4000), "embedding": list(x)})
    block = Block(next(_build(32, 1 << 15, 21, 3)(iter([vectors]))).to_pylist()[0], 32, 3)
    picked, scores = [], Block._scores
    monkeypatch.setattr(Block, "_scores", lambda self, rows, query: picked.append(len(rows)) or scores(self, rows, query))
    asked, hits = np.arange(0, 4000, 20), 0
    for i, (rows, found, _) in zip(asked, block.search(x[asked], asked, 20, 400, 1)):
        score = x @ x[i]
        score[i] = -np.inf
        assert np.allclose(found, score[block.ids[rows]]) and i not in block.ids[rows]
        hits += len(set(block.ids[rows]) & set(np.lexsort((np.arange(4000), -score.round(9)))[:20]))
    assert hits >= 0.95 * 20 * len(asked) and sum(picked) <= 0.5 * 4000 * len(asked)


def test_few_labels_do_not_make_every_document_toxic(spark):
    """Ten examples of each kind; a mild insult stands for toxic words."""
    rng = random.Random(9)
    text = lambda i: " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + ["oaf"] * (i % 2))
    d = spark.createDataFrame([(i, text(i)) for i in range(220)], "doc_id long, text string")
    model = fit(d, spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int"))
    assert sorted(r.doc_id for r in score_documents(d, model).where("score < 0.3").collect()) == list(range(0, 220, 2))


def test_archives_round_trip(spark):
    pages = [(1, "http://www.b.org/x?q=1", "<p>é</p>"), (2, "https://a.org", "<p>é</p>"), (3, None, None), (4, "http://[bad", ""),
             (5, "http://a.org/\r\nX: y", "end\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "http://b.org/", "long" * 50_000), (2, "https://a.org", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    first = {}
    for p, _, html in pages:
        first[html or ""] = min(p, first.get(html or "", p))
    rows = archive_pages(df, records_per_file=2).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in rows) == sorted(
        (p, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
         *(("response", 0) if first[h or ""] == p else ("revisit", first[h or ""]))) for p, _, h in pages)
    keys = [(r.url_key, r.timestamp) for r in rows]
    assert keys == sorted(keys)
    assert {r.record_type for r in archive_pages(df, revisit_bytes=10 ** 6).collect()} == {"response"}
    assert archive_pages(df.limit(0)).collect() == []


def test_pages_without_id_are_archived(spark):
    pages = [(None, None, "x"), (None, "http://a.org", "same"), (7, "http://a.org", "same"), (None, None, None), (None, None, None)]
    rows = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in rows) == [
        (0, 0, "response", 0), (0, 0, "response", 0), (0, 1, "response", 0), (0, 4, "revisit", 7), (7, 4, "response", 0)]


@pytest.mark.parametrize("k", [0, 1, 2, 5, 8])
def test_loser_tree_merges(k):
    rng = random.Random(k)
    runs = [sorted((str(rng.randrange(9)), "t", 0, 0, 0, 0, 0, f"f{i}", j) for j in range(rng.randrange(20))) for i in range(k)]
    runs = [sorted(r, key=capture_order) for r in runs]
    assert list(merge_runs(runs)) == list(heapq.merge(*runs, key=capture_order))


def test_pipeline_removes_rows_and_not_ids(spark, tmp_path):
    """Ids that repeat or are missing neither save a row nor take others with it."""
    rng = random.Random(8)
    a, b, c, d, e, f = (" ".join(f"{x}{rng.randrange(10 ** 6)}" for _ in range(60)) for x in "abcdef")
    spark.createDataFrame([(1, e)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, a), (2, a), (None, a),  # copies, also of the row that stays
            (2, b), (None, c), (None, c), (None, c + " more"), (3, d), (3, d + " more"),
            (4, e), (4, f), (None, e), (None, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path))
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert kept.columns == docs.columns
    assert [x for x in got if x[0] == 1 or x[1] == a] == [(1, a)]
    assert len([x for x in got if x[1] in (c, c + " more")]) == len([x for x in got if x[0] == 3]) == 1
    assert {(2, b), (4, e), (4, f), (None, None), (5, "")} < set(got) and len(got) == 8
    clean = corpus_pipeline.remove_benchmark(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=repr) == sorted((x for x in rows if x[1] != e), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_document_columns(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, base)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
    assert set(docs.columns) < set(kept.columns) and 0 < kept.select(F.count("shard")).first()[0]
