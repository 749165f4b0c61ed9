"""Flattening of ad-library result pages into one row per ad.

A landed result page holds a list of edges; each edge holds a list of collated
results, of which only the first describes the ad. Flattening is a single
narrow projection over ``posexplode`` of the edges: no shuffle, so it scales
with the number of landed pages and runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import epoch_text_date

EDGES = "response.data.ad_library_main.search_results_connection.edges"
PAGE_INFO = "response.data.ad_library_main.search_results_connection.page_info"
# Ad body that the ad library shows for a catalogue template it did not fill.
PLACEHOLDER_BODY = "{{product.brand}}"
# First web address in a text: http:// or https:// up to Unicode white space.
URL_PATTERN = r"(?U)(https?://[^\s]+)"

ADS_COLUMNS = ["page_id", "ad_id", "ad_body", "product_link", "start_date",
               "end_date", "platforms", "image_url"]


def edges(pages: DataFrame) -> DataFrame:
    """One row per edge with its page row's fields, ``edge_no`` from 1 and the
    first collated result as ``r`` (NULL when the list is NULL or empty)."""
    return pages.select(
        F.col("page_id").alias("src_page_id"), "file_no", "fetched_at",
        F.posexplode(F.col(EDGES)).alias("edge_pos", "edge"),
    ).select("src_page_id", "file_no", "fetched_at",
             (F.col("edge_pos") + 1).cast("int").alias("edge_no"),
             F.get(F.col("edge.node.collated_results"), 0).alias("r"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _nonempty(arr: Column) -> Column:
    return F.coalesce(F.size(arr) > 0, F.lit(False))


def flatten(edge_rows: DataFrame) -> DataFrame:
    """The ads of every edge that has a result, repeats kept.

    Keeps the edge's page-row fields (``src_page_id``, ``file_no``,
    ``fetched_at``, ``edge_no``) and the raw platform list ``platform_list``
    next to the eight ad columns.
    """
    r = F.col("r")
    snap = r["snapshot"]
    text = snap["body"]["text"]
    body0 = F.when(text.isNull(), F.lit("N/A")).otherwise(
        F.when(F.replace(text, F.lit(" "), F.lit("")) == PLACEHOLDER_BODY, F.lit(""))
        .otherwise(text))
    image0 = F.get(snap["images"], 0)["resized_image_url"]
    video0 = F.get(snap["videos"], 0)["video_preview_image_url"]
    image1 = F.when(_blank(image0) & _nonempty(snap["videos"]), video0).otherwise(image0)
    card = F.get(snap["cards"], 0)
    has_card = _nonempty(snap["cards"])
    link0 = snap["link_url"]
    body = F.when(has_card & (body0 == ""), card["body"]).otherwise(body0)
    link1 = F.when(has_card & _blank(link0), card["link_url"]).otherwise(link0)
    image = F.when(has_card, F.when(_blank(card["resized_image_url"]),
                                    card["video_preview_image_url"])
                   .otherwise(card["resized_image_url"])).otherwise(image1)
    found = F.regexp_extract(F.coalesce(body, F.lit("")), URL_PATTERN, 1)
    link = F.coalesce(link1, F.nullif(found, F.lit("")), F.lit("N/A"))
    return (edge_rows.where(r.isNotNull())
            .select("src_page_id", "file_no", "fetched_at", "edge_no",
                    r["page_id"].alias("page_id"),
                    r["ad_archive_id"].alias("ad_id"),
                    body.alias("ad_body"),
                    link.alias("product_link"),
                    epoch_text_date(r["start_date"]).alias("start_date"),
                    epoch_text_date(r["end_date"]).alias("end_date"),
                    F.concat_ws(",", r["publisher_platform"]).alias("platforms"),
                    image.alias("image_url"),
                    r["publisher_platform"].alias("platform_list"),
                    snap.alias("snapshot")))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Flattened ads of landed result pages (see ``flatten``)."""
    return flatten(edges(pages))


def reject_reasons(edge_rows: DataFrame) -> DataFrame:
    """Edges that cannot be flattened cleanly, with the first reason found."""
    r = F.col("r")
    start = r["start_date"]
    reason = (F.when(r.isNull(), F.lit("no_result"))
              .when(r["snapshot"].isNull(), F.lit("no_snapshot"))
              .when(start.isNull() | ~start.rlike(r"^[0-9]+$"), F.lit("bad_start_date")))
    return (edge_rows.select(F.col("src_page_id").alias("page_id"), "file_no",
                             "edge_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_per_ad(ads: DataFrame) -> DataFrame:
    """One row per (page_id, ad_id): the most recent fetch of the ad.

    Most recent = latest ``fetched_at``, then largest ``file_no``, then the
    first edge. A single aggregate with ``max_by``: partial aggregation runs
    before the shuffle, so an ad repeated on many pages costs one partial
    row per task.
    """
    rank = F.struct("fetched_at", "file_no", (-F.col("edge_no")).alias("neg_edge"))
    keep = F.struct(*[c for c in ADS_COLUMNS if c not in ("page_id", "ad_id")],
                    "fetched_at", "platform_list")
    return (ads.where(F.col("ad_id").isNotNull())
            .groupBy("page_id", "ad_id")
            .agg(F.max_by(keep, rank).alias("a"), F.count(F.lit(1)).alias("seen"))
            .select("page_id", "ad_id", "a.*", "seen"))
