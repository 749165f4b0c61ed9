"""Ad-library result pages flattened as they land (Structured Streaming).

Flattening is a stateless projection, so the stream appends each batch's ads
with the file sink; its commit log and the stream checkpoint guarantee every
landed page row is flattened exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.ads import ADS_COLUMNS, flatten_pages
from adpulse.session import new_workspace
from adpulse.sources.tables import stream_table

STREAM_COLUMNS = ["page_id", "crawled_page_id", "file_no", "fetched_at"] + ADS_COLUMNS[1:]

# Landed page files taken per micro-batch. A crawl lands many small result
# pages; taking them in large batches keeps the per-batch overhead small.
FILES_PER_BATCH = 256


def start_ads_stream(spark: SparkSession, landing: str, ads_path: str,
                     checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
                     available_now: bool = True) -> StreamingQuery:
    """Flatten landed result pages and append the ads to ``ads_path``."""
    ads = flatten_pages(stream_table(spark, landing, files_per_batch))
    writer = (ads.withColumnRenamed("src_page_id", "crawled_page_id").select(*STREAM_COLUMNS)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start(ads_path)


def ads_stream(spark: SparkSession, landing: str, ads_path: str,
               checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Flatten everything landed so far and return the ads table."""
    start_ads_stream(spark, landing, ads_path, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(ads_path).select(*STREAM_COLUMNS)


def ad_pages_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ads of the landed result pages, flattened as a stream, with the page each
    was crawled from."""
    root = new_workspace(spark, "ads-stream")
    return ads_stream(spark, f"{base.rstrip('/')}/ad_pages.parquet", f"{root}/ads", f"{root}/checkpoint")
