"""History replacement and the dense published tables on hand-built rows."""

import contextlib
import datetime as dt
import io
import os
import tempfile

from pyspark.sql import functions as F

from adpulse.operators.history import apply_exports, latest_delivery, read_history
from adpulse.plans.cpc import alert_rows, latest_alerts, published_fb, published_gg
from adpulse.session import session_conf
from adpulse.sources.tables import FB, GG

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
TS = dt.datetime(2025, 3, 3, 7, 0)
FB_SCHEMA = ("export_id bigint, exported_at timestamp, account_id bigint, date date, "
             "campaign_name string, ad_name string, cost bigint, impressions bigint, "
             "landing_page_views bigint, website_adds_to_cart bigint, region string, "
             "url string, dmc3 string")


def fb_row(export_id, account, date, cost, views, dmc3, name="c"):
    return (export_id, TS, account, date, name, "ad", cost, 10, views, 0, "HN", "u", dmc3)


def exports_df(spark):
    rows = [
        fb_row(1, 7, D1, 100, 10, "Tivi"),
        fb_row(1, 7, D2, 50, 5, "Tivi"),
        fb_row(2, 7, D2, 80, 8, "Tivi"),       # later export replaces D2 of account 7
        fb_row(2, 7, D2, 80, 8, "Tivi"),       # repeated row is kept as often as sent
        fb_row(2, 7, None, 999, 1, "Tivi"),    # no date: refused
        fb_row(3, 8, D1, 30, 0, None),         # NULL category
        fb_row(3, 8, D1, 20, 0, "KHÁC"),       # literal 'other' merges with NULL
    ]
    return spark.createDataFrame(rows, FB_SCHEMA)


def test_rows_are_not_shuffled_to_find_the_latest_delivery(spark, tmp_path):
    """The exports are larger than what Spark broadcasts, their account-days are not."""
    days = F.expr("date_add(date'2025-03-01', cast(id % 5 as int))")
    (spark.range(20000).select((F.col("id") % 3).alias("export_id"), F.lit(7).alias("account_id"), days.alias("date"),
                               F.sha2(F.col("id").cast("string"), 256).alias("url")).write.parquet(f"{tmp_path}/exports"))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}), contextlib.redirect_stdout(io.StringIO()) as plan:
        latest_delivery(spark.read.parquet(f"{tmp_path}/exports")).explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "SortMergeJoin" not in plan.getvalue()


def test_latest_delivery_rule(spark):
    got = sorted((r.export_id, r.account_id, str(r.date), r.cost)
                 for r in latest_delivery(exports_df(spark)).collect())
    assert got == [(1, 7, "2025-03-01", 100), (2, 7, "2025-03-02", 80),
                   (2, 7, "2025-03-02", 80), (3, 8, "2025-03-01", 20),
                   (3, 8, "2025-03-01", 30)]


def test_incremental_apply_equals_rebuild_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="hist-")
    cols = list(FB.columns)
    src = exports_df(spark)
    # Later export first: arrival order must not matter.
    apply_exports(spark, src.where("export_id = 2"), root, cols)
    apply_exports(spark, src, root, cols)
    stats = apply_exports(spark, src, root, cols)
    assert stats["exports"] == 0
    kept = read_history(spark, os.path.join(root, "history"), cols)
    assert kept.exceptAll(latest_delivery(src)).count() == 0
    assert latest_delivery(src).exceptAll(kept).count() == 0


def test_published_fb_groups_null_with_other_and_totals(spark):
    pub = {(str(r.date), r.dmc3): r for r in published_fb(latest_delivery(exports_df(spark))).collect()}
    # dates x (categories + TOTAL)
    assert set(pub) == {(d, c) for d in ("2025-03-01", "2025-03-02")
                        for c in ("Tivi", "KHÁC", "TOTAL")}
    other = pub[("2025-03-01", "KHÁC")]
    assert other.cost == 50 and other.cpc == 0.0           # zero views -> 0
    tivi2 = pub[("2025-03-02", "Tivi")]
    assert tivi2.cost == 160 and tivi2.prev_cost == 100
    assert abs(tivi2.cost_pct - 60.0) < 1e-9
    assert abs(tivi2.cpc - 160 / 16 / 23500) < 1e-15
    total1 = pub[("2025-03-01", "TOTAL")]
    assert total1.cost == 150 and total1.cost_pct == 0.0    # first date: 0 %
    gone = pub[("2025-03-02", "KHÁC")]
    assert gone.cost == 0 and gone.prev_cost == 50 and gone.cost_pct == -100.0


def test_published_fb_total_keeps_null_cost(spark):
    rows = [fb_row(1, 7, D1, None, None, "Tivi"), fb_row(1, 7, D2, 10, 0, "Tivi")]
    pub = {(str(r.date), r.dmc3): r
           for r in published_fb(spark.createDataFrame(rows, FB_SCHEMA)).collect()}
    assert pub[("2025-03-01", "TOTAL")].cost is None
    assert pub[("2025-03-01", "TOTAL")].cpc is None
    assert pub[("2025-03-01", "Tivi")].cost == 0
    # NULL previous value is replaced by the row's own value.
    assert pub[("2025-03-02", "TOTAL")].prev_cost == 10
    assert pub[("2025-03-02", "TOTAL")].cost_pct == 0.0


def test_published_gg_zero_fills_and_alerts(spark):
    schema = ("export_id bigint, exported_at timestamp, account_id bigint, date date, "
              "campaign_name string, impressions bigint, clicks bigint, cost double, "
              "conversions double, channel string, region string, url string, dmc3 string")
    rows = [(1, TS, 1, D1, "c", 1, 10, 100.0, None, "Search", None, None, "A"),
            (1, TS, 1, D2, "c", 1, 10, 105.0, None, "Search", None, None, "A"),
            (1, TS, 1, D3, "c", 1, 0, 200.0, None, None, None, None, "B")]
    pub = published_gg(spark.createDataFrame(rows, schema))
    assert pub.count() == 3 * 3 * 2          # dates x (2 cats + TOTAL) x 2 channels
    assert pub.where(F.col("cost").isNull() | F.col("cpc").isNull()).count() == 0
    d2 = pub.where((F.col("date") == D2) & (F.col("dmc3") == "A")
                   & (F.col("channel") == "Search")).first()
    assert abs(d2.cost_pct - 5.0) < 1e-9          # 5 % does not alert
    latest = {(r.dmc3, r.channel) for r in latest_alerts(pub).collect()}
    assert ("B", "KHÁC") in latest and ("TOTAL", "KHÁC") in latest
    assert ("A", "Search") in latest              # 105 -> 0 is -100 %
    assert all(abs(r.cost_pct) > 10 or abs(r.cpc_pct) > 10
               for r in alert_rows(pub).collect())


def test_two_date_alerts_equal_full_alerts(spark, odd_dir, data_dir):
    from adpulse.plans.cpc import recent_alerts
    from adpulse.plans.history import history
    for base in (odd_dir, f"{data_dir}/sf0.001"):
        for platform, build in ((FB, published_fb), (GG, published_gg)):
            full = latest_alerts(build(history(spark, base, platform)))
            fast = recent_alerts(spark, base, platform)
            assert full.count() == fast.count()
            assert full.exceptAll(fast).count() == 0


def test_incremental_aggregate_gives_full_published_table(spark, odd_dir):
    from adpulse.plans.cpc import published_from, refresh_finest
    from adpulse.plans.history import history
    from adpulse.sources.tables import read_exports
    for platform, build in ((FB, published_fb), (GG, published_gg)):
        root = tempfile.mkdtemp(prefix="agg-")
        cols = list(platform.columns)
        src = read_exports(spark, odd_dir, platform)
        cut = src.selectExpr("percentile_approx(export_id, 0.5)").first()[0]
        for part in (src.where(F.col("export_id") <= cut), src):
            stats = apply_exports(spark, part, root, cols)
            agg = refresh_finest(spark, root, platform, stats["touched_dates"])
        got = published_from(agg, platform)
        expected = build(history(spark, odd_dir, platform))
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got).count() == 0


def test_analytics_on_kept_history_equal_derived(spark, odd_dir):
    from adpulse.plans import exports, history, spend
    from adpulse.session import session_conf
    from tests.compare import assert_same_rows

    root = tempfile.mkdtemp(prefix="kept-")
    setting = {}
    for p in (FB, GG):
        history.load_history(spark, odd_dir, p, f"{root}/{p.code}")
        setting[history.KEPT_HISTORY_CONF.format(code=p.code)] = f"{root}/{p.code}/history"
    jobs = [spend.cross_platform_daily_spend, spend.account_spend_ranking,
            exports.history_date_gaps]
    derived = [job(spark, odd_dir).collect() for job in jobs]
    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    assert "LeftSemi" in plan(history.history(spark, odd_dir, FB))
    with session_conf(spark, setting):
        assert "LeftSemi" not in plan(history.history(spark, odd_dir, FB))
        for job, want in zip(jobs, derived):
            assert_same_rows(job(spark, odd_dir).collect(), want)


def test_incremental_published_table_equals_full_rebuild(spark, odd_dir):
    from adpulse.plans.cpc import refresh_finest, refresh_published
    from adpulse.plans.history import history
    from adpulse.sources.tables import read_exports
    for platform, build in ((FB, published_fb), (GG, published_gg)):
        root = tempfile.mkdtemp(prefix="pub-")
        cols = list(platform.columns)
        src = read_exports(spark, odd_dir, platform)
        cuts = src.selectExpr("percentile_approx(export_id, array(0.3, 0.7))").first()[0]
        parts = [src.where(F.col("export_id") <= c) for c in cuts] + [src]
        for part in parts:
            stats = apply_exports(spark, part, root, cols)
            agg = refresh_finest(spark, root, platform, stats["touched_dates"])
            refresh_published(agg, platform, f"{root}/published", stats["touched_dates"])
            expected = build(read_history(spark, f"{root}/history", cols))
            got = read_history(spark, f"{root}/published", expected.columns)
            assert got.exceptAll(expected).count() == 0
            assert expected.exceptAll(got).count() == 0
        full = build(history(spark, odd_dir, platform))
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_incremental_published_rewrites_next_present_date(spark):
    from adpulse.plans.cpc import refresh_finest, refresh_published
    root = tempfile.mkdtemp(prefix="pub-next-")
    cols = list(FB.columns)
    first = [fb_row(1, 7, dt.date(2025, 3, d), 100, 10, "A") for d in (1, 2, 4)]
    later = [fb_row(2, 7, dt.date(2025, 3, 2), 300, 10, "A")]
    for rows in (first, first + later):
        df = spark.createDataFrame(rows, FB_SCHEMA)
        stats = apply_exports(spark, df, root, cols)
        agg = refresh_finest(spark, root, FB, stats["touched_dates"])
        rewritten = refresh_published(agg, FB, f"{root}/published", stats["touched_dates"])
    assert stats["touched_dates"] == [dt.date(2025, 3, 2)]
    assert sorted(rewritten) == [dt.date(2025, 3, 2), dt.date(2025, 3, 4)]
    got = spark.read.parquet(f"{root}/published")
    by_day = {r.date: r for r in got.where("dmc3 = 'A'").collect()}
    # The 2nd was re-delivered; the 4th (next present date) compares with it.
    assert (by_day[dt.date(2025, 3, 2)].cost, by_day[dt.date(2025, 3, 4)].prev_cost) == (300, 300)
    assert by_day[dt.date(2025, 3, 4)].cost_pct < -60
