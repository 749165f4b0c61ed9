"""History tables: every export applied under the latest-delivery rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.history import apply_exports, latest_delivery, read_history
from adpulse.session import new_workspace
from adpulse.sources.tables import FB, GG, Platform, read_exports


# Session setting naming a kept history table of a platform (the
# ``<root>/history`` folder the upsert jobs maintain), e.g.
# ``spark.conf.set("adpulse.history.fb", path)``.
KEPT_HISTORY_CONF = "adpulse.history.{code}"


def history(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    """History of a platform (lazy).

    When the session names a kept history table for the platform, that
    date-partitioned table is read (date filters prune its folders, nothing is
    shuffled to find the latest exports). Otherwise history is derived from
    all landed exports at once under the latest-delivery rule; both give the
    same rows once every export is applied.
    """
    kept = spark.conf.get(KEPT_HISTORY_CONF.format(code=platform.code), None)
    if kept:
        return read_history(spark, kept, list(platform.columns))
    return latest_delivery(read_exports(spark, base, platform))


def history_dates(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    """Column ``date`` of every row that has one, to find which dates history holds.

    Later exports replace a date's rows but never take the date away, so the
    exports tell the dates without a search for the latest ones.
    """
    kept = spark.conf.get(KEPT_HISTORY_CONF.format(code=platform.code), None)
    rows = history(spark, base, platform) if kept else read_exports(spark, base, platform)
    return rows.where(F.col("date").isNotNull()).select("date")


def load_history(spark: SparkSession, base: str, platform: Platform,
                 root: str | None = None) -> tuple[DataFrame, dict]:
    """Apply all not-yet-applied exports to the history kept under ``root``
    and return the written history with the run's counts."""
    root = root or new_workspace(spark, f"{platform.code}-history")
    stats = apply_exports(spark, read_exports(spark, base, platform), root,
                          list(platform.columns))
    return read_history(spark, f"{root}/history", list(platform.columns)), stats


def fb_history_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Social-ads history after applying every export (written, partitioned by date)."""
    return load_history(spark, base, FB)[0]


def gg_history_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Search-ads history after applying every export (written, partitioned by date)."""
    return load_history(spark, base, GG)[0]
