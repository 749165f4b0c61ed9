"""Cost-per-click monitor: dense published tables, alerts, display rows, cards.

Published table (per platform): one row per date present in history x every
category ever seen (x every channel ever seen for search ads), plus TOTAL rows,
with cost, cost per click, the previous present date's values and the percent
changes. Alerts are the latest date's rows whose cost or cost per click moved
by more than ten percent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.labels import TOTAL, label
from adpulse.functions.numbers import cost_per_click, pct_change
from adpulse.functions.text import decimal_text, integer_text, value_text
from adpulse.operators.dense import distinct_values, present_dates, spine, with_previous
from adpulse.operators.history import (latest_delivery, read_history, replace_dates,
                                      table_exists, write_partitioned)
from adpulse.operators.versions import publish_version, read_current
from adpulse.plans.history import history
from adpulse.session import ensure_checkpoint_dir, new_workspace
from adpulse.sources.tables import FB, GG, Platform, read_exports

# Percent change beyond which a published row alerts (strictly greater).
ALERT_THRESHOLD = 10.0

PUBLISHED_FB = ["date", "dmc3", "cost", "cpc", "prev_cost", "prev_cpc",
                "cost_pct", "cpc_pct"]
PUBLISHED_GG = ["date", "dmc3", "channel", "cost", "cpc", "prev_cost",
                "prev_cpc", "cost_pct", "cpc_pct"]
DISPLAY = ["dmc3", "channel", "cost_d", "prev_cost_d1", "cpc_d", "prev_cpc_d1",
           "sort_no"]


def figures(platform: Platform) -> list[str]:
    """Columns of a day's exports that its published rows are made of."""
    return [*platform.keys, "cost", platform.denominator]


def finest(hist: DataFrame, platform: Platform) -> DataFrame:
    """Sums at the finest published grain: one row per date and labels, with
    ``cost`` and ``den`` (the click-like denominator). Each date's rows depend
    only on that date's history rows."""
    labels = [label(k).alias(k) for k in platform.keys]
    return (hist.select("date", *labels, "cost", platform.denominator)
            .groupBy("date", *platform.keys)
            .agg(F.sum("cost").alias("cost"),
                 F.sum(platform.denominator).alias("den")))


def _materialised(agg: DataFrame) -> DataFrame:
    """The dense table reads the finest aggregate four times (detail,
    categories, dates, totals). It holds one row per date and label
    combination, so it stays small whatever the history size; a reliable
    checkpoint stores it once and cuts the lineage instead of recomputing the
    history each time."""
    ensure_checkpoint_dir(agg.sparkSession)
    return agg.checkpoint(eager=True)


def published_fb(hist: DataFrame) -> DataFrame:
    """Dense social-ads table built from history (see ``published_fb_from``)."""
    return published_fb_from(_materialised(finest(hist, FB)))


def published_gg(hist: DataFrame) -> DataFrame:
    """Dense search-ads table built from history (see ``published_gg_from``)."""
    return published_gg_from(_materialised(finest(hist, GG)))


def published_from(agg: DataFrame, platform: Platform) -> DataFrame:
    """Dense published table of a platform from its finest aggregate."""
    return published_fb_from(agg) if platform is FB else published_gg_from(agg)


def published_fb_from(agg: DataFrame) -> DataFrame:
    """Dense social-ads table by date and category plus a daily TOTAL.

    Category cells are zero-filled; the TOTAL row keeps NULL cost when every
    cost of the date is NULL and NULL cost per click when the view sum is NULL.
    """
    cats = agg.select("dmc3").distinct()
    detail = (spine(cats, present_dates(agg))
              .join(agg, on=["date", "dmc3"], how="left")
              .select("date", "dmc3",
                      F.coalesce("cost", F.lit(0)).cast("bigint").alias("cost"),
                      F.coalesce(cost_per_click("cost", "den"), F.lit(0.0)).alias("cpc")))
    totals = (agg.groupBy("date")
              .agg(F.sum("cost").alias("cost"), F.sum("den").alias("den"))
              .select("date", F.lit(TOTAL).alias("dmc3"), F.col("cost").cast("bigint"),
                      cost_per_click("cost", "den").alias("cpc")))
    return _changes(detail.unionByName(totals), ["dmc3"], PUBLISHED_FB)


def published_gg_from(agg: DataFrame) -> DataFrame:
    """Dense search-ads table by date, category and channel plus a TOTAL row
    per (date, channel); every missing or NULL value is zero-filled."""
    dates = present_dates(agg)
    channels = distinct_values(agg, "channel")
    cats = agg.select("dmc3").distinct()
    cat_channels = cats.select("dmc3", F.explode(channels).alias("channel"))
    detail = (spine(cat_channels, dates)
              .join(agg, on=["date", "dmc3", "channel"], how="left"))
    totals = (agg.groupBy("date", "channel")
              .agg(F.sum("cost").alias("cost"), F.sum("den").alias("den")))
    channel_dates = spine(agg.select("channel").distinct(), dates)
    total_rows = (channel_dates.join(totals, on=["date", "channel"], how="left")
                  .withColumn("dmc3", F.lit(TOTAL)))
    both = detail.unionByName(total_rows).select(
        "date", "dmc3", "channel",
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce(cost_per_click("cost", "den"), F.lit(0.0)).alias("cpc"))
    return _changes(both, ["dmc3", "channel"], PUBLISHED_GG)


def _changes(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    prev = with_previous(df, keys, "date", ["cost", "cpc"])
    return prev.withColumns({
        "cost_pct": pct_change("cost", "prev_cost"),
        "cpc_pct": pct_change("cpc", "prev_cpc"),
    }).select(*columns)


def alert_rows(published: DataFrame) -> DataFrame:
    """Rows whose cost or cost-per-click change exceeds the threshold."""
    return published.where((F.abs("cost_pct") > ALERT_THRESHOLD)
                           | (F.abs("cpc_pct") > ALERT_THRESHOLD))


def latest_alerts(published: DataFrame) -> DataFrame:
    """Alert rows of the latest published date.

    On a date-partitioned published table the latest-date filter is a
    run-time partition filter: only that date's files are read.
    """
    latest = published.select(F.max("date")).scalar()
    return alert_rows(published.where(F.col("date") == latest))


def refresh_finest(spark: SparkSession, root: str, platform: Platform,
                   touched_dates: list) -> DataFrame:
    """Keep ``<root>/finest`` (partitioned by date) equal to the finest
    aggregate of ``<root>/history``.

    After an incremental load only the touched dates are re-aggregated from
    their history partitions and replaced; the first load aggregates all of
    history. The daily job thus never rescans the full history, and the
    published table is rebuilt from this small table.
    """
    path = f"{root}/finest"
    hist = read_history(spark, f"{root}/history", ["date", *figures(platform)])
    if not table_exists(spark, path):
        write_partitioned(finest(hist, platform), path)
    elif touched_dates:
        hist = hist.where(F.col("date").isin(touched_dates))
        present = [r[0] for r in hist.select("date").distinct().collect()]
        replace_dates(finest(hist, platform), path, touched_dates, present)
    cols = ["date", *platform.keys, "cost", "den"]
    return spark.read.parquet(path).select(*cols)


def write_published(published: DataFrame, path: str) -> DataFrame:
    """Replace the whole published table (partitioned by date) and read it back."""
    cols = published.columns
    write_partitioned(published, path)
    return published.sparkSession.read.parquet(path).select(*cols)


def refresh_published(agg: DataFrame, platform: Platform, path: str,
                      touched_dates: list) -> list:
    """Keep the published table at ``path`` equal to the dense table of
    ``agg``, rewriting only the dates whose rows can have changed.

    A date's rows depend on that date's aggregate, on the previous present
    date (the change columns) and on the label set (the dense spine). After a
    load that touched some dates, those dates and the present date right
    after each are replaced by dynamic partition overwrite. The whole table
    is written on the first run or when the set of categories (or channels)
    changed, or a touched date is gone. Returns the dates rewritten.
    """
    spark = agg.sparkSession
    full = published_from(agg, platform)
    # Present dates are bounded by the calendar span; each touched date also
    # changes the previous-date values of the next present date.
    dates = agg.select("date").distinct().withColumn("prev", F.lag("date").over(Window.orderBy("date")))
    present = {r[0] for r in dates.select("date").collect()}
    if table_exists(spark, path) and present.issuperset(touched_dates):
        old_keys = spark.read.parquet(path).select(*platform.keys).distinct()
        new_keys = full.select(*platform.keys).distinct()
        if new_keys.exceptAll(old_keys).isEmpty() and old_keys.exceptAll(new_keys).isEmpty():
            affected = [r[0] for r in dates.where(F.col("date").isin(touched_dates) | F.col("prev").isin(touched_dates))
                        .select("date").collect()]
            if affected:
                write_partitioned(full.where(F.col("date").isin(affected)), path, dynamic=True)
            return affected
    write_published(full, path)
    return sorted(present)


def _published(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    hist = history(spark, base, platform)
    return published_fb(hist) if platform is FB else published_gg(hist)


def cpc_fb_published(spark: SparkSession, base: str) -> DataFrame:
    """Dense social-ads published table, rebuilt in full and written by date."""
    root = new_workspace(spark, "fb-published")
    publish_version(_published(spark, base, FB), root)
    return read_current(spark, root)


def cpc_gg_published(spark: SparkSession, base: str) -> DataFrame:
    """Dense search-ads published table, rebuilt in full and written by date."""
    root = new_workspace(spark, "gg-published")
    publish_version(_published(spark, base, GG), root)
    return read_current(spark, root)


def cpc_fb_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Every social-ads alert over all published dates."""
    return alert_rows(_published(spark, base, FB))


def cpc_gg_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Every search-ads alert over all published dates."""
    return alert_rows(_published(spark, base, GG))


def last_two_dates(exports: DataFrame) -> DataFrame:
    """Export rows of the latest two dates present in history.

    The history rule works per (account, date), so filtering the exports by
    date first gives the same history rows for those dates.
    """
    dated = exports.where(F.col("date").isNotNull()).select("date")
    latest = dated.select(F.max("date")).scalar()
    # One scalar bound (the previous present date, or the latest when there
    # is none) so the comparison is pushed down to the Parquet scan.
    low = (dated.where(F.col("date") < latest)
           .select(F.coalesce(F.max("date"), latest)).scalar())
    return exports.where(F.col("date") >= low)


def recent_alerts(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    """Latest-date alerts computed from the last two present dates only.

    In the dense published table the previous row of every series is the
    previous present date, and a series absent on both dates stays at 0 with
    a 0 % change, so it cannot alert. The latest date's alert rows therefore
    depend only on the last two present dates: the same rows as filtering the
    full published table, at the cost of two days of data instead of all.
    """
    hist = latest_delivery(last_two_dates(read_exports(spark, base, platform)))
    built = published_fb(hist) if platform is FB else published_gg(hist)
    return latest_alerts(built)


def cpc_fb_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Latest-date social-ads alerts (published table not written)."""
    return recent_alerts(spark, base, FB)


def cpc_gg_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Latest-date search-ads alerts (published table not written)."""
    return recent_alerts(spark, base, GG)


# ---------------------------------------------------------------- display rows

def _marked(value_txt, pct_col: str):
    marker = F.when(F.col(pct_col) >= 0, F.lit("🔴 ")).otherwise(F.lit("🟢 "))
    return F.concat(marker, value_txt, F.lit(" ("), decimal_text(pct_col), F.lit("%)"))


def display_rows(alerts: DataFrame, platform: Platform) -> DataFrame:
    """Alert rows as the card shows them: marked value texts, rounded previous
    values, TOTAL rows first.

    The alert rows of one date are bounded by categories x channels; the
    numbering window orders that small set.
    """
    if platform is FB:
        cost_txt = integer_text(F.round("cost", 2))
        channel = F.lit(None).cast("string")
    else:
        cost_txt = decimal_text("cost")
        channel = F.col("channel")
    order = Window.orderBy(F.when(F.col("dmc3") == TOTAL, 0).otherwise(1),
                           "dmc3", F.col("channel").asc_nulls_first())
    shaped = alerts.select(
        "dmc3", channel.alias("channel"),
        F.when(F.col("cost").isNotNull() & F.col("cost_pct").isNotNull(),
               _marked(cost_txt, "cost_pct")).alias("cost_d"),
        F.round(F.col("prev_cost").cast("double"), 2).alias("prev_cost_d1"),
        F.when(F.col("cpc").isNotNull() & F.col("cpc_pct").isNotNull(),
               _marked(decimal_text("cpc"), "cpc_pct")).alias("cpc_d"),
        F.round("prev_cpc", 2).alias("prev_cpc_d1"),
    )
    return shaped.withColumn("sort_no", F.row_number().over(order)).select(*DISPLAY)


def cpc_fb_alert_display(spark: SparkSession, base: str) -> DataFrame:
    """Display rows of the latest social-ads alerts."""
    return display_rows(cpc_fb_alerts(spark, base), FB)


def cpc_gg_alert_display(spark: SparkSession, base: str) -> DataFrame:
    """Display rows of the latest search-ads alerts."""
    return display_rows(cpc_gg_alerts(spark, base), GG)


# ----------------------------------------------------------- card and markdown

# Card column name -> display-row column, in card order.
CARD_COLUMNS = [("dmc3", "dmc3"), ("channel", "channel"), ("cost (D)", "cost_d"),
                ("prev_cost (D-1)", "prev_cost_d1"), ("cpc (D)", "cpc_d"),
                ("prev_cpc (D-1)", "prev_cpc_d1")]
_TYPES = {"prev_cost_d1": "double", "prev_cpc_d1": "double"}


def _card_columns(platform: Platform) -> list[tuple[str, str]]:
    return [c for c in CARD_COLUMNS if platform is GG or c[0] != "channel"]


def _titled(display: DataFrame, latest_date, platform: Platform) -> DataFrame:
    title = F.concat(F.lit(f"CPC Alert [{platform.code.upper()}] - "),
                     F.date_format(latest_date, "yyyy-MM-dd"))
    return display.withColumns({"platform": F.lit(platform.code), "title": title})


def alert_card(display: DataFrame, latest_date, platform: Platform) -> DataFrame:
    """One JSON table card per platform with display rows (none when empty).

    Grouping by platform (not a global aggregate) yields no row for an empty
    alert set.
    """
    cols = _card_columns(platform)
    row = F.struct(*[value_text(src, _TYPES.get(src, "string")).alias(name)
                     for name, src in cols])
    columns = F.array(*[F.struct(F.lit(name).alias("name"),
                                 F.lit(name).alias("display_name"),
                                 F.lit("text").alias("data_type"),
                                 F.lit("auto").alias("width"),
                                 F.lit("left").alias("horizontal_align"))
                        for name, _ in cols])
    grouped = (_titled(display, latest_date, platform)
               .groupBy("platform", "title")
               .agg(F.array_sort(F.collect_list(F.struct("sort_no", row.alias("r"))))
                    .alias("ordered")))
    rows = F.transform("ordered", lambda x: x["r"])
    table = F.struct(
        F.lit("table").alias("tag"), F.lit(10).alias("page_size"),
        F.lit("low").alias("row_height"),
        F.struct(F.lit("left").alias("text_align"), F.lit(True).alias("bold"),
                 F.lit("grey").alias("background_style")).alias("header_style"),
        columns.alias("columns"), rows.alias("rows"))
    card = F.struct(
        F.lit("2.0").alias("schema"),
        F.struct(F.struct(F.lit("plain_text").alias("tag"),
                          F.col("title").alias("content")).alias("title")).alias("header"),
        F.struct(F.array(table).alias("elements")).alias("body"))
    return grouped.select("platform", "title", F.to_json(card).alias("card"),
                          F.size("ordered").cast("int").alias("rows"))


def alert_markdown(display: DataFrame, platform: Platform) -> DataFrame:
    """The display rows of a platform as one Markdown table text."""
    cols = _card_columns(platform)
    header = "| " + " | ".join(n for n, _ in cols) + " |\n| " + \
        " | ".join("---" for _ in cols) + " |"
    line = F.concat(F.lit("| "),
                    F.concat_ws(" | ", *[value_text(src, _TYPES.get(src, "string"))
                                         for _, src in cols]),
                    F.lit(" |"))
    grouped = (display.withColumn("platform", F.lit(platform.code))
               .groupBy("platform")
               .agg(F.array_sort(F.collect_list(F.struct("sort_no", line.alias("l"))))
                    .alias("ordered")))
    body = F.array_join(F.transform("ordered", lambda x: x["l"]), "\n")
    return grouped.select("platform",
                          F.concat(F.lit(header + "\n"), body).alias("markdown"))


def _latest_history_date(spark: SparkSession, base: str, platform: Platform):
    return (read_exports(spark, base, platform).where(F.col("date").isNotNull())
            .select(F.max("date")).scalar())


def cpc_alert_card(spark: SparkSession, base: str) -> DataFrame:
    """Alert cards of both platforms, 'fb' then 'gg'."""
    parts = [alert_card(display_rows(recent_alerts(spark, base, p), p),
                        _latest_history_date(spark, base, p), p)
             for p in (FB, GG)]
    return reduce(DataFrame.unionByName, parts)


def cpc_alert_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Alert display rows of both platforms as Markdown tables."""
    parts = [alert_markdown(display_rows(recent_alerts(spark, base, p), p), p)
             for p in (FB, GG)]
    return reduce(DataFrame.unionByName, parts)
