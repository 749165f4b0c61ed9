"""Exports applied to history as they land, with Structured Streaming.

A file-stream source picks up the landed export files in arrival order, and
every micro-batch adds its rows to the deliveries kept by date and rebuilds the
dates it touches from there (``apply_exports``). The result therefore depends
neither on batch boundaries nor on an export landing after a later one of the same
account, and a batch that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.labels import label
from adpulse.operators.history import apply_exports, catch_up, read_history
from adpulse.session import new_workspace
from adpulse.sources.tables import FB, GG, Platform, stream_table

# Export files taken per micro-batch. Every batch runs one partition
# replacement (a few jobs), so a batch takes many small exports at once; the
# replacement rule does not depend on how exports are split into batches.
FILES_PER_BATCH = 64


def start_history_stream(spark: SparkSession, landing: str, platform: Platform,
                         root: str, files_per_batch: int = FILES_PER_BATCH,
                         available_now: bool = True,
                         on_batch=None) -> StreamingQuery:
    """Start applying landed exports to ``<root>/history``.

    ``landing`` is a Parquet file or a folder of them. ``on_batch(spark)`` is
    called after each applied batch.
    """
    cols = list(platform.columns)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        apply_exports(session, batch, root, cols, f"batch-{batch_id}", part=True)
        if on_batch is not None:
            on_batch(session)

    writer = (stream_table(spark, landing, files_per_batch).select(*cols)
              .writeStream.foreachBatch(apply)
              .option("checkpointLocation", f"{root}/stream-checkpoint"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def history_stream(spark: SparkSession, landing: str, platform: Platform,
                   root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply everything landed so far and return the resulting history."""
    start_history_stream(spark, landing, platform, root, files_per_batch).awaitTermination()
    return read_history(spark, f"{root}/history", list(platform.columns))


def start_daily_cost_stream(spark: SparkSession, landing: str, platform: Platform,
                            root: str, result: str,
                            files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep ``result`` (partitioned by platform and date) equal to the spend
    per date and category of the platform's current history.

    After each batch only the dates that the result has not taken in are
    recomputed from history and their partitions replaced, so a revised day
    replaces its earlier figures instead of adding to them.
    """
    def refresh(session: SparkSession) -> None:
        def rewrite(dates: list, _: str) -> None:
            hist = read_history(session, f"{root}/history", list(platform.columns))
            daily = (hist.where(F.col("date").isin(dates))
                     .groupBy("date", label("dmc3").alias("dmc3"))
                     .agg(F.coalesce(F.sum(F.col("cost").cast("double")), F.lit(0.0)).alias("cost"),
                          F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(platform.code).alias("platform"), "dmc3", "cost", "rows", "date"))
            (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("platform", "date").parquet(result))

        catch_up(session, root, "daily-cost", rewrite)

    return start_history_stream(spark, landing, platform, root, files_per_batch,
                                on_batch=refresh)


def _landed(base: str, platform: Platform) -> str:
    return f"{base.rstrip('/')}/{platform.table}.parquet"


def fb_history_stream(spark: SparkSession, base: str) -> DataFrame:
    """Social-ads history kept by streaming the landed exports."""
    return history_stream(spark, _landed(base, FB), FB, new_workspace(spark, "fb-stream"))


def gg_history_stream(spark: SparkSession, base: str) -> DataFrame:
    """Search-ads history kept by streaming the landed exports."""
    return history_stream(spark, _landed(base, GG), GG, new_workspace(spark, "gg-stream"))


def daily_cost_stream(spark: SparkSession, base: str) -> DataFrame:
    """Spend per platform, date and category, kept by streaming both exports."""
    root = new_workspace(spark, "daily-cost-stream")
    for p in (FB, GG):
        start_daily_cost_stream(spark, _landed(base, p), p, f"{root}/{p.code}", f"{root}/daily").awaitTermination()
    return spark.read.parquet(f"{root}/daily").select("platform", "date", "dmc3", "cost", "rows")
