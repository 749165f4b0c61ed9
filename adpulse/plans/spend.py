"""Spend analytics over the kept histories of both ad platforms.

Every job aggregates history rows first (partial aggregation before the
shuffle) and only then joins, ranks or compares: windows run over the
aggregated grains, whose partitions are bounded by the number of dates,
weeks or categories, never by raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.labels import TOTAL, label
from adpulse.functions.numbers import VND_PER_USD, cost_per_click, pct_change, ratio_pct
from adpulse.operators.history import latest_delivery
from adpulse.operators.topk import top_k
from adpulse.plans.cpc import ALERT_THRESHOLD, last_two_dates, recent_alerts
from adpulse.plans.history import history, history_dates
from adpulse.sources.sheets import read_sheet
from adpulse.sources.tables import FB, GG, Platform, read_exports

# Campaigns listed per channel by the latest-date top list.
TOP_CAMPAIGNS = 10
# log2 of the bucket count of distinct-count sketches (about 0.8 % error).
SKETCH_LG_K = 14
# Share of all rows above which a landing address counts as a top address.
TOP_URL_SHARE = 0.01
TRACKED_URLS = 10_000


def _dcost() -> Column:
    return F.coalesce(F.sum(F.col("cost").cast("double")), F.lit(0.0))


def _share(part: str, partition: list[str]) -> Column:
    total = F.sum(part).over(Window.partitionBy(*partition))
    return F.when(total != 0, F.col(part) / total * 100)


def _both(fn, platforms: tuple = (FB, GG)) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [fn(p).select(F.lit(p.code).alias("platform"), "*") for p in platforms])


def cross_platform_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Social plus search spend per date and category with the day's share."""
    def daily(p: Platform, name: str) -> DataFrame:
        return (history(spark, base, p).groupBy("date", label("dmc3").alias("dmc3"))
                .agg(_dcost().alias(name)))
    both = daily(FB, "fb_cost").join(daily(GG, "gg_cost"), ["date", "dmc3"], "full")
    out = both.select("date", "dmc3",
                      F.coalesce("fb_cost", F.lit(0.0)).alias("fb_cost"),
                      F.coalesce("gg_cost", F.lit(0.0)).alias("gg_cost"))
    out = out.withColumn("total_cost", F.col("fb_cost") + F.col("gg_cost"))
    return out.withColumn("share_pct", _share("total_cost", ["date"]))


def fb_account_daily_cpc(spark: SparkSession, base: str) -> DataFrame:
    """Social spend, views and cost per click per account, date and category."""
    agg = (history(spark, base, FB)
           .groupBy("account_id", "date", label("dmc3").alias("dmc3"))
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost"),
                F.sum("landing_page_views").alias("views")))
    return agg.withColumn("cpc", cost_per_click("cost", "views"))


def gg_top_campaigns_latest(spark: SparkSession, base: str) -> DataFrame:
    """The ten costliest search campaigns per channel on the latest date."""
    hist = history(spark, base, GG)
    latest = history_dates(spark, base, GG).select(F.max("date")).scalar()
    per = (hist.where(F.col("date") == latest)
           .groupBy(label("channel").alias("channel"), "account_id", "campaign_name")
           .agg(_dcost().alias("cost"),
                F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks")))
    ranked = top_k(per, ["channel"], [F.col("cost").desc(), "account_id", "campaign_name"],
                   TOP_CAMPAIGNS, ["account_id", "campaign_name"])
    return ranked.select(latest.alias("date"), "channel", "rank", "account_id",
                         "campaign_name", "cost", "clicks")


def _week(date: Column) -> Column:
    """Monday of the ISO week of ``date``."""
    return F.date_sub(date, ((F.dayofweek(date) + 5) % 7).cast("int"))


def weekly_cpc_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cost and cost per click per category, with the weekly change."""
    def weekly(p: Platform) -> DataFrame:
        return (history(spark, base, p)
                .groupBy(_week(F.col("date")).alias("week"), label("dmc3").alias("dmc3"))
                .agg(_dcost().alias("cost"),
                     F.coalesce(F.sum(p.denominator), F.lit(0)).cast("bigint")
                     .alias("clicks")))
    out = _both(weekly)
    w = Window.partitionBy("platform", "dmc3").orderBy("week")
    prev = F.coalesce(F.lag("cost").over(w), F.col("cost"))
    return out.select("platform", "week", "dmc3", "cost", "clicks",
                      F.coalesce(cost_per_click("cost", "clicks"), F.lit(0.0)).alias("cpc"),
                      pct_change(F.col("cost"), prev).alias("cost_pct"))


def _monthly(spark: SparkSession, base: str, keys: list) -> DataFrame:
    def monthly(p: Platform) -> DataFrame:
        return (history(spark, base, p)
                .groupBy(F.trunc("date", "month").alias("month"), *keys)
                .agg(_dcost().alias("cost")))
    return _both(monthly)


def monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly spend per category with the change against the month before."""
    cur = _monthly(spark, base, [label("dmc3").alias("dmc3")])
    prev = cur.select("platform", "dmc3",
                      F.add_months("month", 1).alias("month"),
                      F.col("cost").alias("prev_cost"))
    out = cur.join(prev, ["platform", "month", "dmc3"], "left")
    return out.select("platform", "month", "dmc3", "cost", "prev_cost",
                      F.when(F.col("prev_cost") != 0,
                             (F.col("cost") / F.col("prev_cost") - 1) * 100).alias("mom_pct"))


def account_spend_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Accounts ranked by monthly spend, with their share of the month.

    The ranking window runs after the monthly aggregate, so each (platform,
    month) partition holds one row per advertising account, bounded by the
    number of accounts rather than by the rows of history.
    """
    per = _monthly(spark, base, ["account_id"])
    w = Window.partitionBy("platform", "month").orderBy(F.col("cost").desc())
    return per.select("platform", "month", "account_id", "cost",
                      F.rank().over(w).cast("int").alias("rank"),
                      _share("cost", ["platform", "month"]).alias("share_pct"))


def run_rate_actuals_from_history(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date platform spend per sheet category against its plans."""
    fb, gg = history(spark, base, FB), history(spark, base, GG)
    latest = (history_dates(spark, base, FB).unionByName(history_dates(spark, base, GG))
              .select(F.max("date")).scalar())
    month = F.trunc(latest, "month")

    def actual(h: DataFrame, name: str) -> DataFrame:
        return (h.where((F.col("date") >= month) & (F.col("date") <= latest))
                .groupBy(label("dmc3").alias("dmc3")).agg(_dcost().alias(name)))
    sheet = read_sheet(spark, base, "run_rate").where(F.col("dmc3").isNotNull())
    out = (sheet.select("sheet_row", "dmc3", "plan_fb", "plan_gg")
           .join(actual(fb, "fb_actual"), "dmc3", "left")
           .join(actual(gg, "gg_actual"), "dmc3", "left"))
    fa = F.coalesce("fb_actual", F.lit(0.0))
    ga = F.coalesce("gg_actual", F.lit(0.0))
    return out.select("sheet_row", "dmc3", month.alias("month"),
                      fa.alias("fb_actual"), ga.alias("gg_actual"), "plan_fb", "plan_gg",
                      F.when(F.col("plan_fb") != 0, fa / F.col("plan_fb") * 100)
                      .alias("fb_vs_plan"),
                      F.when(F.col("plan_gg") != 0, ga / F.col("plan_gg") * 100)
                      .alias("gg_vs_plan"))


def fb_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Impressions, views and adds to cart per date and category, with rates."""
    def s(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    agg = (history(spark, base, FB).groupBy("date", label("dmc3").alias("dmc3"))
           .agg(s("impressions").alias("impressions"),
                s("landing_page_views").alias("views"),
                s("website_adds_to_cart").alias("carts"),
                F.sum("cost").alias("_cost")))
    return agg.select(
        "date", "dmc3", "impressions", "views", "carts",
        F.when(F.col("impressions") != 0, F.col("views") / F.col("impressions")).alias("view_rate"),
        F.when(F.col("views") != 0, F.col("carts") / F.col("views")).alias("cart_rate"),
        F.when(F.col("carts") != 0, F.col("_cost") / F.col("carts") / VND_PER_USD)
        .alias("cost_per_cart"))


def gg_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Search clicks, conversions and cost per conversion per day and label."""
    agg = (history(spark, base, GG)
           .groupBy("date", label("dmc3").alias("dmc3"), label("channel").alias("channel"))
           .agg(F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                F.coalesce(F.sum("conversions"), F.lit(0.0)).alias("conversions"),
                _dcost().alias("cost")))
    return agg.select(
        "date", "dmc3", "channel", "clicks", "conversions", "cost",
        F.when(F.col("clicks") != 0, F.col("conversions") / F.col("clicks")).alias("conv_rate"),
        F.when(F.col("conversions") != 0,
               F.col("cost") / F.col("conversions") / VND_PER_USD).alias("cost_per_conv"))


def region_spend_daily(spark: SparkSession, base: str) -> DataFrame:
    """Spend per platform, date and region with the region's daily share."""
    out = _both(lambda p: history(spark, base, p).groupBy("date", "region")
                .agg(_dcost().alias("cost")))
    return out.withColumn("share_pct", _share("cost", ["platform", "date"]))


def campaign_cost_changes(spark: SparkSession, base: str) -> DataFrame:
    """Campaigns whose latest-date cost moved over ten percent against their
    previous active date.

    One pass per platform: daily cost per campaign, then a single aggregate
    per campaign takes the latest date's cost and, as the maximum of
    (date, cost) over earlier dates, the previous active date with its cost.
    """
    keys = ["account_id", "campaign_name"]

    def changes(p: Platform) -> DataFrame:
        latest = (read_exports(spark, base, p).where(F.col("date").isNotNull())
                  .select(F.max("date")).scalar())
        daily = (history(spark, base, p).where(F.col("campaign_name").isNotNull())
                 .groupBy(*keys, "date").agg(_dcost().alias("cost")))
        on_latest = F.col("date") == latest
        per = daily.groupBy(*keys).agg(
            F.max(on_latest).alias("active"),
            F.sum(F.when(on_latest, F.col("cost"))).alias("cost"),
            F.max(F.when(F.col("date") < latest, F.struct("date", "cost"))).alias("p"))
        return per.where("active").select(
            *keys, latest.alias("date"), "cost", F.col("p.date").alias("prev_date"),
            F.col("p.cost").alias("prev_cost"))
    out = _both(changes).withColumn("cost_pct", pct_change("cost", "prev_cost"))
    return out.where(F.abs("cost_pct") > ALERT_THRESHOLD)


def campaign_key() -> Column:
    """One text per campaign: account id and exact name, NUL-separated."""
    return F.concat(F.col("account_id").cast("string"), F.lit("\u0000"),
                    F.col("campaign_name"))


def approx_distinct_campaigns_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active campaigns per platform and date.

    A HyperLogLog sketch per day (DataSketches, ``2^SKETCH_LG_K`` buckets):
    exact for small days, about 0.8 % relative error for large ones, and
    mergeable, so weekly or monthly counts can be taken from the daily
    sketches without rescanning history.
    """
    return _both(lambda p: history(spark, base, p)
                 .where(F.col("campaign_name").isNotNull())
                 .groupBy("date")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg(campaign_key(), SKETCH_LG_K))
                      .alias("campaigns")))


def approx_cpc_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per click per category."""
    rows = (history(spark, base, GG)
            .where((F.col("clicks") > 0) & F.col("cost").isNotNull())
            .select(label("dmc3").alias("dmc3"),
                    (F.col("cost") / F.col("clicks") / VND_PER_USD).alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("dmc3").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("dmc3", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_landing_urls(spark: SparkSession, base: str) -> DataFrame:
    """Landing addresses carrying more than one percent of search rows.

    A frequent-items sketch counts them: every task sends at most ``TRACKED_URLS``
    addresses, however many there are, and a count is off by less than a
    thousandth of all rows. The bar lies a quarter lower, so that none is missed.
    """
    rows = history(spark, base, GG).where(F.col("url").isNotNull())
    least = 0.75 * TOP_URL_SHARE
    top = rows.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(url, {int(2 / least)}, {TRACKED_URLS})").alias("top"))
    return (top.select("total", F.inline("top")).where(F.col("count") > least * F.col("total"))
            .select(F.col("item").alias("url"), F.col("count").alias("rows")))


def landing_page_performance(spark: SparkSession, base: str) -> DataFrame:
    """Spend, visits and results of every landing page on both platforms.

    Addresses that differ only after the first ``?`` or ``#`` are one page. Both
    histories are summed in one aggregate.
    """
    page = F.regexp_extract("url", "^[^?#]*", 0).alias("landing_page")
    both = history(spark, base, FB).select(
        page, F.col("cost").cast("double").alias("fb_cost"), F.col("landing_page_views").alias("fb_views"),
        F.col("website_adds_to_cart").alias("fb_carts")).unionByName(
        history(spark, base, GG).select(
            page, F.col("cost").alias("gg_cost"), F.col("clicks").alias("gg_clicks"),
            F.col("conversions").alias("gg_conversions")), allowMissingColumns=True)
    sums = both.groupBy("landing_page").agg(*[
        F.coalesce(F.sum(c), F.lit(0).cast(t)).alias(c) for c, t in both.dtypes if c != "landing_page"])
    return sums.select("landing_page", "fb_cost", "fb_views", "fb_carts",
                       cost_per_click("fb_cost", "fb_views").alias("fb_cpc"),
                       "gg_cost", "gg_clicks", "gg_conversions",
                       cost_per_click("gg_cost", "gg_clicks").alias("gg_cpc"))


def campaign_flights(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of spending days per campaign, with the pause before each.

    Both windows run over one campaign's days or flights, which the calendar
    bounds.
    """
    keys = ["platform", "account_id", "campaign_name"]
    live = _both(lambda p: history(spark, base, p).where(F.col("campaign_name").isNotNull())
                 .groupBy("account_id", "campaign_name", "date").agg(_dcost().alias("cost"))).where("cost > 0")
    in_order = Window.partitionBy(*keys).orderBy("date")
    # Consecutive dates are as far apart as their row numbers.
    flights = (live.withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
               .groupBy(*keys, "run").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                          F.count(F.lit(1)).cast("int").alias("days"), F.sum("cost").alias("cost")))
    by_start = Window.partitionBy(*keys).orderBy("start_date")
    return flights.select(*keys, F.row_number().over(by_start).alias("flight_no"), "start_date", "end_date", "days",
                          "cost", (F.date_diff("start_date", F.lag("end_date").over(by_start)) - 1).alias("pause_days"))


def cpc_alert_drivers(spark: SparkSession, base: str, platforms: tuple = (FB, GG)) -> DataFrame:
    """What every campaign added to the cost change behind each current alert.

    Reads the last two present dates only. Campaigns are summed per label
    before they meet the alerts, of which there are at most one per label.
    """
    def drivers(p: Platform) -> DataFrame:
        hist = latest_delivery(last_two_dates(read_exports(spark, base, p)))
        latest = hist.select(F.max("date")).scalar()
        campaign = ["account_id", "campaign_name"]

        def on(day: Column, col: str) -> Column:
            return F.coalesce(F.sum(F.when(day, F.col(col))), F.lit(0))
        now, before = F.col("date") == latest, F.col("date") < latest
        per_label = hist.groupBy(*[label(k).alias(k) for k in p.keys], *campaign).agg(
            on(now, "cost").cast("double").alias("cost"), on(before, "cost").cast("double").alias("prev_cost"),
            on(now, p.denominator).cast("bigint").alias("clicks"),
            on(before, p.denominator).cast("bigint").alias("prev_clicks"))
        sums = [F.sum(c).alias(c) for c in ("cost", "prev_cost", "clicks", "prev_clicks")]
        total = per_label.withColumn("dmc3", F.lit(TOTAL)).groupBy(*p.keys, *campaign).agg(*sums)
        alerts = recent_alerts(spark, base, p).select("date", *p.keys)
        found = per_label.unionByName(total).join(alerts, list(p.keys))
        whole = found.groupBy(*p.keys).agg(F.sum("prev_cost").alias("alert_prev_cost"))
        change = F.col("cost") - F.col("prev_cost")
        return found.join(whole, list(p.keys)).select(
            "date", "dmc3", F.col("channel") if "channel" in p.keys else F.lit(None).cast("string").alias("channel"),
            *campaign, "cost", "prev_cost", change.alias("cost_change"), "clicks", "prev_clicks",
            ratio_pct(change, "alert_prev_cost").alias("change_points"))
    return _both(drivers, platforms)
