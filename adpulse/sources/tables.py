"""Input tables and the per-platform layout of the ad-account exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """A Parquet table read as a stream, file by file in the order they landed.

    ``path`` is a folder that files land in, or a single file.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", files_per_batch))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A stream watches a folder; of this one it takes the one file.
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


@dataclass(frozen=True)
class Platform:
    """How one ad platform's daily export is laid out."""

    code: str            # 'fb' or 'gg'
    table: str           # landed export table
    denominator: str     # click-like column for cost per click
    cost_type: str       # declared type of the cost column
    keys: tuple          # dense keys of the published table besides date
    columns: tuple       # source columns in declared order


FB = Platform(
    code="fb",
    table="fb_ad_daily",
    denominator="landing_page_views",
    cost_type="bigint",
    keys=("dmc3",),
    columns=("export_id", "exported_at", "account_id", "date", "campaign_name",
             "ad_name", "cost", "impressions", "landing_page_views",
             "website_adds_to_cart", "region", "url", "dmc3"),
)

GG = Platform(
    code="gg",
    table="gg_ad_daily",
    denominator="clicks",
    cost_type="double",
    keys=("dmc3", "channel"),
    columns=("export_id", "exported_at", "account_id", "date", "campaign_name",
             "impressions", "clicks", "cost", "conversions", "channel", "region",
             "url", "dmc3"),
)

PLATFORMS = {"fb": FB, "gg": GG}


def read_exports(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    """All landed exports of a platform, columns in declared order."""
    return read_table(spark, base, platform.table).select(*platform.columns)
