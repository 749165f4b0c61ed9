"""Ad-library jobs: the ads table and the reports built on it.

Every job starts from the landed result pages (``ad_pages``) and the
flattening in ``adpulse.operators.ads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_date
from adpulse.operators.ads import (ADS_COLUMNS, EDGES, PAGE_INFO, URL_PATTERN, edges,
                                   flatten, flatten_pages, latest_per_ad,
                                   reject_reasons)
from adpulse.operators.components import connected_components
from adpulse.session import ensure_checkpoint_dir, new_workspace
from adpulse.sources.adlib import read_raw_pages
from adpulse.sources.tables import read_table

# log2 of the bucket count of distinct-count sketches (about 0.8 % error;
# small counts are kept exactly).
SKETCH_LG_K = 14


def ad_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_pages")


def ads(spark: SparkSession, base: str) -> DataFrame:
    """Flattened ads with their page-row fields (repeats kept)."""
    return flatten_pages(ad_pages(spark, base))


def ingest_ads(pages: DataFrame, path: str) -> DataFrame:
    """Flatten every landed page and replace the ads table at ``path``."""
    flatten(edges(pages)).select(*ADS_COLUMNS).write.mode("overwrite").parquet(path)
    return pages.sparkSession.read.parquet(path)


def page_report(pages: DataFrame) -> DataFrame:
    """What flattening makes of each crawled page: result files and edges read,
    ads written, edges dropped, and ads that belong to another page.

    Counted inside the page rows, so only counts are shuffled.
    """
    firsts = F.transform(F.col(EDGES), lambda e: F.get(e["node"]["collated_results"], 0))

    def n(array: Column) -> Column:
        return F.coalesce(F.sum(F.when(array.isNotNull(), F.size(array))), F.lit(0)).cast("bigint")

    other = F.filter("written", lambda r: r["page_id"].isNotNull() & ~r["page_id"].eqNullSafe(F.col("page_id")))
    counts = (pages.select("page_id", firsts.alias("edges"), F.filter(firsts, lambda r: r.isNotNull()).alias("written"))
              .groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("files"), n(F.col("edges")).alias("edges"),
                   n(F.col("written")).alias("ads_written"), n(other).alias("other_page_ads")))
    return counts.select("page_id", "files", "edges", "ads_written",
                         (F.col("edges") - F.col("ads_written")).alias("edges_dropped"), "other_page_ads")


def ingest_json_pages(spark: SparkSession, raw: str, root: str) -> DataFrame:
    """The ads table from the crawler's JSON files below ``raw``, each ad with its file.

    The ads are staged under ``root`` and the table ``<root>/ads`` is replaced
    from there, so that it never depends on files that change meanwhile.
    ``<root>/load_report`` has the rows written and the edges without a result.
    """
    pages = read_raw_pages(spark, raw)
    seen = Observation("edges")
    # The file's name takes the place of the crawled page, which flattening carries along.
    found = edges(pages.withColumn("page_id", F.col("source_file"))).observe(
        seen, F.count("r").alias("rows_written"), F.count_if(F.col("r").isNull()).alias("edges_dropped"))
    flatten(found).select(*ADS_COLUMNS, F.col("src_page_id").alias("source_file")).write.mode("overwrite").parquet(f"{root}/staged")
    counts = seen.get
    spark.createDataFrame([(counts["rows_written"], counts["edges_dropped"])], "rows_written bigint, edges_dropped bigint") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/load_report")
    spark.read.parquet(f"{root}/staged").write.mode("overwrite").parquet(f"{root}/ads")
    return spark.read.parquet(f"{root}/ads")


def _ingest(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The ads table and its report, both written to one new folder."""
    root = new_workspace(spark, "ads")
    pages = ad_pages(spark, base)
    table = ingest_ads(pages, f"{root}/ads")
    page_report(pages).write.parquet(f"{root}/load_report")
    return table, spark.read.parquet(f"{root}/load_report")


def ad_library_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Weekly ingest: the ads table rebuilt from all landed pages, with a report
    of what each page gave beside it."""
    return _ingest(spark, base)[0]


def ad_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the weekly ingest and return its report, one row per crawled page."""
    return _ingest(spark, base)[1]


def ad_flatten_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Edges set aside by flattening, with the reason."""
    return reject_reasons(edges(ad_pages(spark, base)))


def ads_latest_per_ad(spark: SparkSession, base: str) -> DataFrame:
    """One row per ad from its most recent fetch, with how often it was seen."""
    return latest_per_ad(ads(spark, base)).select(*ADS_COLUMNS, "seen")


def ads_per_page_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct, running ads and platforms per advertiser page that was crawled
    or that an ad belongs to.

    Pre-aggregates per (page, ad) first, so the per-page step sees one row
    per ad however often it was fetched.
    """
    a = ads(spark, base)
    per_ad = (a.groupBy("page_id", "ad_id").agg(
        F.max(F.col("end_date").isNull().cast("int")).alias("running"),
        F.array_distinct(F.flatten(F.collect_set(
            F.split("platforms", ",")))).alias("plats"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start")))
    per_page = per_ad.groupBy("page_id").agg(
        F.count("ad_id").alias("ads"),
        F.count(F.when(F.col("running") == 1, F.col("ad_id"))).alias("running"),
        F.array_join(F.array_sort(F.array_remove(F.array_distinct(F.flatten(
            F.collect_set("plats"))), "")), ",").alias("platforms"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"))
    pages = ad_pages(spark, base).select("page_id").distinct()
    return (pages.join(per_page, "page_id", "full").where(F.col("page_id").isNotNull())
            .select("page_id",
                    F.coalesce("ads", F.lit(0)).alias("ads"),
                    F.coalesce("running", F.lit(0)).alias("running"),
                    F.coalesce("platforms", F.lit("")).alias("platforms"),
                    "first_start", "last_start"))


def ads_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ads and pages per publisher platform ('' for an empty list)."""
    plats = F.when(F.coalesce(F.size("platform_list"), F.lit(0)) > 0,
                   F.col("platform_list")).otherwise(F.array(F.lit("")))
    return (ads(spark, base).where(F.col("ad_id").isNotNull())
            .select("page_id", "ad_id", F.explode(plats).alias("platform"))
            .distinct()
            .groupBy("platform")
            .agg(F.count(F.lit(1)).alias("ads"),
                 F.count_distinct("page_id").alias("pages")))


def ad_link_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Landing hosts of the ads' product links with distinct ads and pages."""
    pattern = r"(?i)^https?://([^/?#:]*)"
    link = F.col("product_link")
    host = F.when(link.rlike(pattern), F.lower(F.regexp_extract(link, pattern, 1)))
    return (ads(spark, base).where(F.col("ad_id").isNotNull())
            .select(host.alias("host"), "page_id", "ad_id").distinct()
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("ads"),
                 F.count_distinct("page_id").alias("pages")))


def _runs(latest: DataFrame) -> DataFrame:
    """Every ad that ran, from its day ``since`` to its day ``until``.

    An ad runs from its start date to its end date; an ad without an end date
    is still running at the latest date seen among all ads. Ads without a
    start date, or ending before they start, have no running days.
    """
    start, end = F.to_date("start_date"), F.to_date("end_date")
    horizon = latest.select(F.greatest(F.max(start), F.max(end))).scalar()
    return (latest.withColumns({"since": start, "until": F.coalesce(end, horizon), "ads": F.lit(1)})
            .where(F.col("since") <= F.col("until")))


def _overlaid(runs: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums of ``values`` over the runs of each key, one row per span of days without a change.

    A run adds its values on its first day and takes them back on the day after its
    last, so long runs cost no more than short ones. The window of a key has at
    most one row per calendar day.
    """
    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("since"), *[(sign * F.col(v)).alias(v) for v in values])
    changes = (runs.select(*keys, F.inline(F.array(change(F.col("since"), 1), change(F.date_add("until", 1), -1))))
               .groupBy(*keys, "since").agg(*[F.sum(v).alias(v) for v in values]))
    days = Window.partitionBy(*keys).orderBy("since")
    sums = changes.select(*keys, "since", F.date_sub(F.lead("since").over(days), 1).alias("until"),
                          *[F.sum(v).over(days).alias(v) for v in values])
    return sums.where(F.col(values[0]) > 0)


def ads_active_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Running ads per advertiser page and calendar day."""
    spans = _overlaid(_runs(latest_per_ad(ads(spark, base))), ["page_id"], ["ads"])
    return spans.select("page_id", F.explode(F.sequence("since", "until")).alias("day"), F.col("ads").alias("active"))


def ads_creative_reuse_daily(spark: SparkSession, base: str) -> DataFrame:
    """Images run on the same day by ads of two or more advertiser pages.

    The same creative appearing under several pages at once marks a
    re-uploaded or shared creative. Per day and image: the distinct pages and
    the ads running it. Empty and "N/A" image addresses name no creative. Runs
    are laid over each other per image and page first, then per image, so an
    image running on a third of all ads stays a few rows per page.
    """
    named = F.col("image_url").isNotNull() & ~F.col("image_url").isin("", "N/A")
    per_page = _overlaid(_runs(latest_per_ad(ads(spark, base))).where(named), ["image_url", "page_id"], ["ads"])
    spans = _overlaid(per_page.withColumn("pages", F.lit(1)), ["image_url"], ["pages", "ads"]).where(F.col("pages") >= 2)
    return spans.select(F.explode(F.sequence("since", "until")).alias("day"), "image_url", "pages", "ads")


def ad_media_mix(spark: SparkSession, base: str) -> DataFrame:
    """Creative kinds per advertiser page: card, image, video or text only."""
    snap = F.col("snapshot")

    def has(arr):
        return F.coalesce(F.size(arr) > 0, F.lit(False))

    kind = (F.when(has(snap["cards"]), F.lit("card"))
            .when(has(snap["images"]), F.lit("image"))
            .when(has(snap["videos"]), F.lit("video"))
            .otherwise(F.lit("text")))
    return (ads(spark, base).groupBy("page_id", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("ads")))


def ad_body_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every web address in ad texts, numbered per ad row."""
    return (ads(spark, base)
            .select("page_id", "ad_id", F.posexplode(
                F.regexp_extract_all("ad_body", F.lit(URL_PATTERN), 1)).alias("p", "url"))
            .select("page_id", "ad_id", (F.col("p") + 1).cast("int").alias("pos"), "url"))


def ads_new_since_last_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Ads in a page's latest crawl day that none of its earlier crawls had."""
    a = ads(spark, base).where(F.col("ad_id").isNotNull()).withColumn(
        "crawl_day", utc_date("fetched_at"))
    last = (ad_pages(spark, base)
            .groupBy(F.col("page_id").alias("src_page_id"))
            .agg(F.max(utc_date("fetched_at")).alias("last_day")))
    tagged = a.join(last, "src_page_id").withColumn(
        "latest", F.col("crawl_day") == F.col("last_day"))
    keys = ["src_page_id", "page_id", "ad_id"]
    newest = tagged.where("latest").select(*keys).distinct()
    earlier = tagged.where(~F.col("latest")).select(*keys)
    return (newest.join(earlier, keys, "left_anti")
            .select("page_id", "ad_id").distinct())


def ad_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Run length in days of finished ads per advertiser page."""
    days = (F.datediff(F.to_date("end_date"), F.to_date("start_date")) + 1).cast("int")
    return (latest_per_ad(ads(spark, base))
            .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("ads"), F.min(days).alias("min_days"),
                 F.max(days).alias("max_days"), F.avg(days).alias("mean_days")))


def ad_crawl_resume_points(spark: SparkSession, base: str) -> DataFrame:
    """Where each page's crawl stopped and the cursor to continue from."""
    info = F.col(PAGE_INFO)
    last = F.max_by(F.struct(info["has_next_page"].alias("has_more"),
                             info["end_cursor"].alias("cursor")), F.col("file_no"))
    out = (ad_pages(spark, base).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("file_no").alias("last_file_no"),
        last.alias("last"),
        F.sum(F.coalesce(F.size(F.col("response.data.ad_library_main"
                                       ".search_results_connection.edges")),
                         F.lit(0))).alias("ads")))
    return out.select("page_id", "files", "last_file_no",
                      F.col("last.has_more").alias("has_more"),
                      F.when(F.col("last.has_more"), F.col("last.cursor"))
                      .alias("next_cursor"),
                      F.col("ads").cast("bigint").alias("ads"))


def ad_creative_groups(spark: SparkSession, base: str) -> DataFrame:
    """Ads grouped by shared image or landing page, transitively."""
    ensure_checkpoint_dir(spark)
    latest = latest_per_ad(ads(spark, base))
    item = F.struct("page_id", "ad_id")

    def usable(c):
        return F.when(~F.col(c).isin("", "N/A"), F.col(c))

    values = F.array(F.concat(F.lit("i:"), usable("image_url")),
                     F.concat(F.lit("l:"), usable("product_link")))
    links = latest.select(item.alias("item"), F.explode(values).alias("value"))
    labels = connected_components(links)
    # Group sizes by a partial-aggregated count joined back: a group holding a
    # third of all ads is never gathered into one task.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("item.page_id").alias("page_id"),
                        F.col("item.ad_id").alias("ad_id"),
                        F.col("label.page_id").alias("group_page_id"),
                        F.col("label.ad_id").alias("group_ad_id"),
                        F.col("size").cast("bigint"))


def approx_distinct_ads_per_page(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ad ids per crawled page (HyperLogLog sketch)."""
    pages = ad_pages(spark, base)
    rows = edges(pages).select(F.col("src_page_id").alias("page_id"),
                               F.col("r.ad_archive_id").alias("ad_id"))
    counted = (rows.where(F.col("ad_id").isNotNull()).groupBy("page_id")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ad_id", SKETCH_LG_K))
                    .alias("ads")))
    return (pages.select("page_id").distinct().join(counted, "page_id", "left")
            .select("page_id", F.coalesce("ads", F.lit(0)).alias("ads")))
