"""Export audits checked against brute-force pandas versions."""

import unicodedata

import pandas as pd

from adpulse.plans import ads as A
from adpulse.plans import exports as E
from adpulse.sources.tables import FB, GG


def raw(spark, odd_dir, platform):
    return spark.read.parquet(f"{odd_dir}/{platform.table}.parquet").toPandas()


def test_null_profile(spark, odd_dir):
    got = E.export_null_profile(spark, odd_dir).toPandas().set_index(
        ["platform", "export_id", "column_name"])
    for p in (FB, GG):
        df = raw(spark, odd_dir, p)
        cols = [c for c in p.columns if c not in ("export_id", "exported_at", "account_id")]
        n = 0
        for eid, g in df.groupby("export_id"):
            for c in cols:
                r = got.loc[(p.code, eid, c)]
                assert r.rows == len(g) and r.null_cells == g[c].isna().sum()
                if g[c].dtype == object and c != "date":
                    blank = g[c].dropna().map(lambda s: s.strip() == "").sum()
                    assert r.empty_text == blank, (eid, c)
                n += 1
        assert len(got.loc[p.code]) == n


def test_exact_duplicates(spark, odd_dir):
    got = E.export_exact_duplicates(spark, odd_dir).toPandas()
    for p in (FB, GG):
        df = raw(spark, odd_dir, p).astype(object).where(lambda x: x.notna(), "<null>")
        counts = df.groupby(list(p.columns)).size()
        exp = sorted(counts[counts > 1].tolist())
        mine = got[got.platform == p.code]
        assert sorted(mine.copies.tolist()) == exp
        assert mine.row_hash.is_unique


def norm(s):
    s = unicodedata.normalize("NFC", s)
    return " ".join(s.split()).lower()


def test_spelling_variants(spark, odd_dir):
    counts = {}
    for field, p in (("dmc3", FB), ("dmc3", GG), ("channel", GG)):
        for v, n in raw(spark, odd_dir, p)[field].dropna().value_counts().items():
            counts[(field, v)] = counts.get((field, v), 0) + n
    spell = {}
    for (field, v) in counts:
        spell.setdefault((field, norm(v)), set()).add(v)
    exp = {(f, v): (nm, counts[(f, v)]) for (f, nm), vs in spell.items() if len(vs) > 1
           for v in vs}
    got = {(r.field, r.raw_label): (r.norm, r.rows)
           for r in E.label_spelling_variants(spark, odd_dir).collect()}
    assert got == exp


def test_new_since_last_crawl(spark, odd_dir):
    from adpulse.operators.ads import flatten_pages
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet")
    flat = flatten_pages(pages).select("src_page_id", "page_id", "ad_id", "fetched_at").toPandas()
    flat = flat[flat.ad_id.notna()]
    flat["day"] = pd.to_datetime(flat.fetched_at).dt.date
    last = pages.toPandas().assign(day=lambda x: pd.to_datetime(x.fetched_at).dt.date) \
        .groupby("page_id").day.max()
    exp = set()
    for src, g in flat.groupby("src_page_id"):
        newest = g[g.day == last[src]]
        before = set(zip(g[g.day < last[src]].page_id, g[g.day < last[src]].ad_id))
        exp |= {k for k in zip(newest.page_id, newest.ad_id) if k not in before}
    got = {(r.page_id, r.ad_id) for r in A.ads_new_since_last_crawl(spark, odd_dir).collect()}
    assert got == exp
