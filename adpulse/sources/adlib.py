"""Raw ad-library result pages as landed by the crawler.

The crawler stores each fetched result page as one indented JSON document at
``<root>/<page_id>/<page_id>.<file_no>.json`` (``file_no`` zero-padded, from 1).
This reader turns the landing zone into the ``ad_pages`` layout: one row per
file with ``page_id`` and ``file_no`` taken from the file name, ``fetched_at``
from the file's modification time, the parsed ``response`` and ``source_file``, the
file's path below the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Structure of one result page of the ad library's search response; every
# leaf the ads table uses, all text unless named otherwise.
RESPONSE_DDL = (
    "data struct<ad_library_main: struct<search_results_connection: struct<"
    "edges: array<struct<node: struct<collated_results: array<struct<"
    "page_id: string, ad_archive_id: string, "
    "snapshot: struct<body: struct<text: string>, link_url: string, "
    "images: array<struct<resized_image_url: string>>, "
    "videos: array<struct<video_preview_image_url: string>>, "
    "cards: array<struct<body: string, link_url: string, resized_image_url: string, "
    "video_preview_image_url: string>>>, "
    "start_date: string, end_date: string, publisher_platform: array<string>>>>>>, "
    "page_info: struct<has_next_page: boolean, end_cursor: string>>>>"
)

# <page_id>/<page_id>.<file_no>.json at the end of a landed file's path.
FILE_NAME = r"/([0-9]+)/[0-9]+\.([0-9]+)\.json$"


def response_schema() -> StructType:
    return StructType.fromDDL(RESPONSE_DDL)


def read_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """All landed result pages under ``root`` in the ``ad_pages`` layout.

    The files are indented JSON, so each is parsed whole (``multiLine``); the
    reader walks the folder tree and spreads files over tasks.
    """
    raw = (spark.read.schema(response_schema()).option("multiLine", True)
           .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
           .json(root))
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, FILE_NAME, 1).alias("page_id"),
        F.regexp_extract(path, FILE_NAME, 2).cast("int").alias("file_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.struct("data").alias("response"),
        F.regexp_extract(path, r"([^/]+/[^/]+)$", 1).alias("source_file"))
