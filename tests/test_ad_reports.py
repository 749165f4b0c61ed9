"""Ad reports checked against brute-force pandas versions over the flattened
ads (whose rules are tested on hand-built pages in test_ads.py)."""

import datetime as dt
import re

import pandas as pd
import pytest

from adpulse.operators.ads import flatten_pages
from adpulse.plans import ads as A


@pytest.fixture(scope="module")
def flat(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet")
    df = flatten_pages(pages).drop("snapshot").toPandas()
    return df


@pytest.fixture(scope="module")
def latest(flat):
    d = flat[flat.ad_id.notna()].copy()
    d = d.sort_values(["fetched_at", "file_no", "edge_no"], ascending=[False, False, True])
    first = d.groupby(["page_id", "ad_id"], as_index=False).first()
    seen = d.groupby(["page_id", "ad_id"]).size().rename("seen").reset_index()
    return first.merge(seen, on=["page_id", "ad_id"])


def test_latest_per_ad(spark, odd_dir, latest):
    got = A.ads_latest_per_ad(spark, odd_dir).toPandas()
    m = got.merge(latest, on=["page_id", "ad_id"], suffixes=("", "_x"))
    assert len(m) == len(got) == len(latest)
    for c in ("ad_body", "product_link", "image_url", "start_date", "seen"):
        assert (m[c].fillna("<null>") == m[f"{c}_x"].fillna("<null>")).all(), c


def test_per_page_summary(spark, odd_dir, flat):
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet").select("page_id").distinct()
    got = A.ads_per_page_summary(spark, odd_dir).toPandas().set_index("page_id")
    assert set(got.index) == {r.page_id for r in pages.collect()} | set(flat.page_id.dropna())
    for pid, g in flat.groupby("page_id"):
        r = got.loc[pid]
        ids = g.ad_id.dropna()
        assert r.ads == ids.nunique()
        assert r.running == g[g.end_date.isna()].ad_id.dropna().nunique()
        names = sorted({p for s in g.platforms for p in s.split(",") if p})
        assert r.platforms == ",".join(names)
        starts = g.start_date.dropna()
        assert r.first_start == (starts.min() if len(starts) else None)


def test_by_platform_and_hosts(spark, odd_dir, flat):
    d = flat[flat.ad_id.notna()]
    rows = [(p, r.page_id, r.ad_id) for r in d.itertuples()
            for p in (list(r.platform_list) if r.platform_list is not None and len(r.platform_list) else [""])]
    ex = pd.DataFrame(rows, columns=["platform", "page_id", "ad_id"]).drop_duplicates()
    exp = ex.groupby("platform").agg(ads=("ad_id", "size"), pages=("page_id", "nunique"))
    got = A.ads_by_platform(spark, odd_dir).toPandas().set_index("platform").sort_index()
    assert got.ads.to_dict() == exp.ads.to_dict() and got.pages.to_dict() == exp.pages.to_dict()

    def host(link):
        m = re.match(r"(?i)^https?://([^/?#:]*)", link or "")
        return m.group(1).lower() if m else None
    hd = d.assign(host=d.product_link.map(host))[["host", "page_id", "ad_id"]].drop_duplicates()
    exp = hd.groupby("host", dropna=False).agg(ads=("ad_id", "size"), pages=("page_id", "nunique"))
    got = A.ad_link_hosts(spark, odd_dir).toPandas()
    assert {(h, a, p) for h, a, p in got.itertuples(index=False)} == \
        {(None if pd.isna(h) else h, r.ads, r.pages) for h, r in exp.iterrows()}


def test_active_by_day_and_durations(spark, odd_dir, latest):
    starts = pd.to_datetime(latest.start_date)
    ends = pd.to_datetime(latest.end_date)
    horizon = max(starts.max(), ends.max()).date()
    counts = {}
    for pid, s, e in zip(latest.page_id, starts, ends):
        if pd.isna(s):
            continue
        last = horizon if pd.isna(e) else e.date()
        day = s.date()
        while day <= last:
            counts[(pid, day)] = counts.get((pid, day), 0) + 1
            day += dt.timedelta(days=1)
    got = {(r.page_id, r.day): r.active for r in A.ads_active_by_day(spark, odd_dir).collect()}
    assert got == counts

    fin = latest[latest.start_date.notna() & latest.end_date.notna()]
    days = (pd.to_datetime(fin.end_date) - pd.to_datetime(fin.start_date)).dt.days + 1
    exp = fin.assign(days=days).groupby("page_id").days.agg(["size", "min", "max", "mean"])
    got = A.ad_duration_stats(spark, odd_dir).toPandas().set_index("page_id")
    assert len(got) == len(exp)
    for pid, r in exp.iterrows():
        g = got.loc[pid]
        assert (g.ads, g.min_days, g.max_days) == (r["size"], r["min"], r["max"])
        assert abs(g.mean_days - r["mean"]) < 1e-9


def test_media_mix_and_body_urls(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet")
    flat = flatten_pages(pages).toPandas()

    def kind(snap):
        def has(a):
            return snap is not None and snap[a] is not None and len(snap[a]) > 0
        return "card" if has("cards") else "image" if has("images") else \
            "video" if has("videos") else "text"
    flat["kind"] = flat.snapshot.map(kind)
    exp = flat.groupby(["page_id", "kind"]).size().to_dict()
    got = {(r.page_id, r.kind): r.ads for r in A.ad_media_mix(spark, odd_dir).collect()}
    assert got == exp

    url = re.compile(r"https?://\S+")
    exp = sorted((r.page_id, r.ad_id, i + 1, u) for r in flat.itertuples()
                 for i, u in enumerate(url.findall(r.ad_body or "")))
    got = sorted((r.page_id, r.ad_id, r.pos, r.url) for r in A.ad_body_urls(spark, odd_dir).collect())
    assert got == exp


def test_creative_groups(spark, odd_dir, latest):
    items = []
    for r in latest.itertuples():
        vals = set()
        if r.image_url not in (None, "", "N/A") and not pd.isna(r.image_url):
            vals.add("i:" + r.image_url)
        if r.product_link not in (None, "", "N/A") and not pd.isna(r.product_link):
            vals.add("l:" + r.product_link)
        items.append(((r.page_id, r.ad_id), vals))
    parent = {i: i for i, _ in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    owner = {}
    for i, vals in items:
        for v in vals:
            if v in owner:
                a, b = find(owner[v]), find(i)
                parent[max(a, b)] = min(a, b)
            else:
                owner[v] = i
    groups = {}
    for i, _ in items:
        groups.setdefault(find(i), []).append(i)
    exp = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {(r.page_id, r.ad_id): ((r.group_page_id, r.group_ad_id), r.size)
           for r in A.ad_creative_groups(spark, odd_dir).collect()}
    assert got == exp


def test_creative_reuse_daily(spark, odd_dir, latest):
    starts = pd.to_datetime(latest.start_date)
    ends = pd.to_datetime(latest.end_date)
    horizon = max(starts.max(), ends.max()).date()
    runs = {}
    for pid, img, s, e in zip(latest.page_id, latest.image_url, starts, ends):
        if pd.isna(s) or img is None or pd.isna(img) or img in ("", "N/A"):
            continue
        last = horizon if pd.isna(e) else e.date()
        day = s.date()
        while day <= last:
            runs.setdefault((day, img), []).append(pid)
            day += dt.timedelta(days=1)
    exp = {k: (len(set(v)), len(v)) for k, v in runs.items() if len(set(v)) >= 2}
    got = {(r.day, r.image_url): (r.pages, r.ads)
           for r in A.ads_creative_reuse_daily(spark, odd_dir).collect()}
    assert got == exp
