"""Spend analytics checked against brute-force pandas versions and, for the
approximate queries, against exact counts within their stated bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adpulse.plans import spend
from adpulse.plans.history import history
from adpulse.sources.tables import FB, GG

RATE = 23500


@pytest.fixture(scope="module")
def hist(spark, odd_dir):
    out = {}
    for p in (FB, GG):
        df = history(spark, odd_dir, p).toPandas()
        df["dmc3"] = df["dmc3"].fillna("KHÁC")
        df["cost"] = df["cost"].astype("float64")
        out[p.code] = df
    return out


def pct(cost, prev):
    if prev is not None and not pd.isna(prev) and prev != 0:
        return (cost / prev - 1) * 100
    return 0.0 if cost == 0 else 100.0


def test_campaign_cost_changes(spark, odd_dir, hist):
    rows = []
    for code, df in hist.items():
        d = (df[df.campaign_name.notna()]
             .groupby(["account_id", "campaign_name", "date"], dropna=False)["cost"]
             .sum(min_count=0).reset_index())
        latest = df["date"].max()
        for (acc, name), g in d.groupby(["account_id", "campaign_name"]):
            g = g.sort_values("date")
            if latest not in set(g.date):
                continue
            cost = float(g[g.date == latest].cost.iloc[0])
            before = g[g.date < latest]
            prev_date = before.date.iloc[-1] if len(before) else None
            prev = float(before.cost.iloc[-1]) if len(before) else None
            p = pct(cost, prev)
            if abs(p) > 10:
                rows.append((code, acc, name, prev_date, round(p, 6)))
    got = [(r.platform, r.account_id, r.campaign_name, r.prev_date, round(r.cost_pct, 6))
           for r in spend.campaign_cost_changes(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_top_campaigns_latest(spark, odd_dir, hist):
    df = hist["gg"]
    latest = df.date.max()
    d = df[df.date == latest].assign(channel=lambda x: x.channel.fillna("KHÁC"))
    per = d.groupby(["channel", "account_id", "campaign_name"], dropna=False).agg(
        cost=("cost", "sum")).reset_index()
    got = spend.gg_top_campaigns_latest(spark, odd_dir).toPandas()
    for ch, g in per.groupby("channel"):
        costs = sorted(g.cost, reverse=True)[:10]
        mine = got[got.channel == ch].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(costs) + 1))
        assert [round(c, 6) for c in mine.cost] == [round(c, 6) for c in costs]


def test_cross_platform_daily_spend(spark, odd_dir, hist):
    fb = hist["fb"].groupby(["date", "dmc3"])["cost"].sum().rename("fb")
    gg = hist["gg"].groupby(["date", "dmc3"])["cost"].sum().rename("gg")
    both = pd.concat([fb, gg], axis=1).fillna(0.0)
    both["total"] = both.fb + both.gg
    day = both.groupby(level=0)["total"].transform("sum")
    both["share"] = both.total / day * 100
    got = spend.cross_platform_daily_spend(spark, odd_dir).toPandas().set_index(["date", "dmc3"])
    assert len(got) == len(both)
    joined = got.join(both, how="inner")
    assert len(joined) == len(both)
    assert (joined.total_cost - joined.total).abs().max() < 1e-6
    assert (joined.share_pct - joined.share).abs().max() < 1e-9


def test_weekly_cpc(spark, odd_dir, hist):
    got = spend.weekly_cpc_by_category(spark, odd_dir).toPandas()
    for code, den in (("fb", "landing_page_views"), ("gg", "clicks")):
        df = hist[code].copy()
        dates = pd.to_datetime(df.date)
        df["week"] = (dates - pd.to_timedelta(dates.dt.weekday, unit="D")).dt.date
        w = df.groupby(["week", "dmc3"]).agg(cost=("cost", "sum"), clicks=(den, "sum")).reset_index()
        mine = got[got.platform == code].set_index(["week", "dmc3"])
        assert len(mine) == len(w)
        for r in w.itertuples():
            m = mine.loc[(r.week, r.dmc3)]
            assert abs(m.cost - r.cost) < 1e-6 and m.clicks == r.clicks
            cpc = 0.0 if r.clicks == 0 else r.cost / r.clicks / RATE
            assert abs(m.cpc - cpc) < 1e-12


def test_approx_distinct_campaigns_within_five_percent(spark, odd_dir, hist):
    got = {(r.platform, r.date): r.campaigns
           for r in spend.approx_distinct_campaigns_daily(spark, odd_dir).collect()}
    for code, df in hist.items():
        exact = (df[df.campaign_name.notna()].groupby("date")
                 [["account_id", "campaign_name"]].apply(lambda g: len(set(zip(g.account_id, g.campaign_name)))))
        for day, n in exact.items():
            assert abs(got[(code, day)] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, odd_dir, hist):
    df = hist["gg"]
    df = df[(df.clicks > 0) & df.cost.notna()]
    df = df.assign(v=df.cost / df.clicks / RATE)
    got = {r.dmc3: r for r in spend.approx_cpc_quantiles(spark, odd_dir).collect()}
    for cat, g in df.groupby("dmc3"):
        vals = sorted(g.v)
        n = len(vals)
        r = got[cat]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_landing_urls_bounds(spark, odd_dir, hist):
    df = hist["gg"]
    urls = df[df.url.notna()].url.value_counts()
    n = urls.sum()
    got = {r.url: r.rows for r in spend.approx_top_landing_urls(spark, odd_dir).collect()}
    for url, c in urls.items():
        if c > 0.01 * n:
            assert url in got and abs(got[url] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert url not in got


def test_approx_distinct_ads_per_page_within_five_percent(spark, odd_dir):
    from adpulse.operators.ads import edges
    from adpulse.plans import ads
    pages = spark.read.parquet(f"{odd_dir}/ad_pages.parquet")
    exact = {r.page_id: r.n for r in edges(pages).groupBy(F.col("src_page_id").alias("page_id"))
             .agg(F.countDistinct("r.ad_archive_id").alias("n")).collect()}
    got = {r.page_id: r.ads for r in ads.approx_distinct_ads_per_page(spark, odd_dir).collect()}
    assert set(got) == {r.page_id for r in pages.select("page_id").distinct().collect()}
    for page, n in exact.items():
        assert abs(got[page] - n) <= 0.05 * n
