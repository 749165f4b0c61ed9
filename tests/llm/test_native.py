"""Mixing, sharding and chat formatting against brute force."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adpulse.llm.chat import format_chats
from adpulse.llm.mixing import mix_sources, mixed_documents, shard_quotas
from adpulse.llm.sharding import shard_documents


def test_quotas_equal_awards_one_by_one(spark):
    targets = {"a": 5300.0, "b": 61.0, "c": 2100.5, "d": 0.0, "e": 2100.5}
    got = defaultdict(dict)
    for r in shard_quotas(spark.createDataFrame(list(targets.items()), "source_key string, target double"), 10, 100).collect():
        got[r.shard][r.source_key] = r.quota
    awarded, shard = Counter(), Counter()
    total = round(sum(targets.values()) / 10)
    for seat in range(1, total + 1):
        best = max(sorted(targets), key=lambda s: targets[s] / (2 * awarded[s] + 1))
        awarded[best] += 1
        shard[best] += 1
        if seat % 100 == 0 or seat == total:
            assert got[-(-seat // 100)] == {s: shard[s] for s in targets}
            shard = Counter()


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(3)
    rows = [(i, f"s{i % 5}" if i % 11 else None, " ".join(["w"] * rng.choice([0, 5, 300, 900])), 1) for i in range(600)]
    rows += [(9001, "tiny", None, 1), (9002, "\U0001f600", "a b c " * 2000, 1), (9003, "s0", None, 1), (3, "s3", "w " * 40, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len((t or "").split())) for d, _, t, _ in rows)
    size, taken, source = Counter(), Counter(), {r[0]: r[1] for r in rows}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    # Targets: all fill up at the speed of their weights until they are full.
    names = sorted(size, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 1e9
    for _ in range(200):
        middle = (low + high) / 2
        full = sum(min(2 * size[s], weight[s] * middle) for s in names)
        low, high = (middle, high) if full < 1.5 * sum(size.values()) else (low, middle)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == size[s] and abs(r.target - min(2 * size[s], weight[s] * low)) < 1e-3
        assert abs(taken[s] - r.target) <= 2 * 128
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect()).values()) <= 4
    assert mix_sources(docs.limit(0)).collect() == []


def test_blocks_fill_the_quotas_of_every_shard(spark):
    """Documents of one block each: a shard gets as many of a source as its quota."""
    docs = spark.createDataFrame([(i, "a" if i % 3 else "b", "w " * 128) for i in range(900)], "doc_id long, source string, text string")
    mix = mix_sources(docs, shards=10).join(docs, "doc_id").select("source", "target", "copies", "shards").collect()
    targets = {r.source: r.target for r in mix}
    quotas = shard_quotas(spark.createDataFrame(list(targets.items()), "source_key string, target double"), 128, 135).collect()
    assert Counter((r.source, s) for r in mix for s in r.shards) == {(r.source_key, r.shard): r.quota for r in quotas}
    assert all(len(r.shards) == r.copies for r in mix) and len({r.shard for r in quotas}) == 10


def test_mix_takes_rows_without_id_and_repeated_rows_one_by_one(spark):
    rows = [(None, "a", f"t{i} " * 100) for i in range(2000)] + [(i // 2, "b", f"u{i // 2} " * 100) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    words = Counter()
    for r in mixed_documents(docs, weights=(1, 2), share=0.75).collect():
        words[r.source] += 100
    assert abs(words["a"] - 100_000) < 10_000 and abs(words["b"] - 200_000) < 20_000


def test_mix_of_whole_documents_meets_targets(spark):
    """Long documents of a source that gives less than half of its words are
    taken as often as short ones."""
    rows = [(i, "big" if i % 3 else f"s{i % 4}", "w " * (2000 if i % 2 else 20)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sources = {r.source: r for r in mix_sources(docs, weights=(1, 9, 9, 9, 9), share=0.9).join(docs, "doc_id").groupBy("source").agg(
        F.max("target").alias("target"), F.max("source_size").alias("size")).collect()}
    words = Counter()
    for r in mixed_documents(docs, weights=(1, 9, 9, 9, 9), share=0.9).collect():
        words[r.source] += len(r.text.split())
    assert min(r.target / r["size"] for r in sources.values()) < 0.5
    assert all(abs(words[s] - r.target) < 0.1 * r.target for s, r in sources.items())


def test_shards_fit_and_keep_rows(spark):
    rows = [(i, "x" * (i % 50), "c") for i in range(2000)] + [(5000, "y" * 9000, "c"), (5001, None, "c"), (None, "zz", "c"), (7, "x" * 7, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, max_bytes=1500)
    assert got.columns == ["doc_id", "text", "n_bytes", "shard", "shard_bytes"]
    shards = defaultdict(list)
    for r in got.collect():
        shards[r.shard].append((r.doc_id, r.text))
        assert r.n_bytes == len(r.text or "")
    assert sorted(x for v in shards.values() for x in v if x[0] is not None) == sorted(
        (a, b) for a, b, _ in rows if a is not None) or sum(map(len, shards.values())) == len(rows)
    bytes_of = {s: sum(len(t or "") for _, t in v) for s, v in shards.items()}
    assert {r.shard: r.shard_bytes for r in got.collect()} == bytes_of
    assert all(n <= 1500 or len({d for d, _ in shards[s]}) == 1 for s, n in bytes_of.items())
    for s in shards:  # no shard lies inside another; only full buckets were split
        assert not any(o != s and o.startswith(s) for o in shards)
        assert not s or sum(n for o, n in bytes_of.items() if o.startswith(s[:-1])) > 1500
    assert shard_documents(docs.limit(0)).collect() == []
    assert {r.shard for r in shard_documents(docs).collect()} == {""}


def test_rows_without_id_are_spread_over_shards(spark):
    rows = [(None, f"{i:010}") for i in range(1000)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), max_bytes=1500).collect()
    assert len(got) == 1000 and max(r.shard_bytes for r in got) <= 1500


def test_chats_keep_maximal_conversations(spark):
    # Made-up chat turns.
    turns = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hello", "hi"],
             5: ["hi", "<|im_end|>"], 6: [None], 7: ["hi"]}
    rows = [(c, i, "user" if i % 2 == 0 else None, t, 0) for c, ts in turns.items() for i, t in enumerate(ts)]
    rows += [rows[0], (None, 0, "user", "lost", 0)]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n int")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in format_chats(docs.repartition(3)).collect()}
    assert set(got) == {2, 4, 5, 6, None}
    assert got[2] == (3, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\nhello<|im_end|>\n"
                            "<|im_start|>user\nbye<|im_end|>\n")
    assert got[5][2].count("<|im_end|>") == 2 and got[6][2] == "<|im_start|>user\n<|im_end|>\n"
    assert format_chats(docs.limit(0)).collect() == []


def test_turns_without_conversation_stay_apart(spark):
    # Made-up chat turns.
    rows = [(None, i % 3, "user", f"lost {i}") for i in range(50)] + [(None, 0, None, None), (1, 0, "user", "lost 0")]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text) for r in got) == sorted(
        (c or 0, 1, 1, f"<|im_start|>{role or 'unknown'}\n{t or ''}<|im_end|>\n") for c, _, role, t in rows)
