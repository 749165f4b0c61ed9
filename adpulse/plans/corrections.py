"""Corrected exports: what a figure changed at the source does to what was published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.history import apply_exports
from adpulse.plans.monitors import publish
from adpulse.session import ensure_checkpoint_dir
from adpulse.sources.tables import Platform

# Relative difference up to which two figures count as equal.
TOLERANCE = 1e-9
FIGURES = ["cost", "cpc", "prev_cost", "prev_cpc"]


def differs(a: Column, b: Column) -> Column:
    """Whether two figures differ by more than rounding; NULL equals NULL."""
    return F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), ~a.eqNullSafe(b))


def moved_rows(before: DataFrame, after: DataFrame, platform: Platform) -> DataFrame:
    """Published rows whose figures differ between two states of the table."""
    keys = ["date", *platform.keys]
    end = lambda df, name: df.select(*keys, *[F.col(c).cast("double").alias(f"{c}_{name}")
                                              for c in (*FIGURES, "cost_pct", "cpc_pct")])
    both = end(before, "before").join(end(after, "after"), keys, "full")
    moved = F.greatest(*[differs(F.col(f"{c}_before"), F.col(f"{c}_after")) for c in FIGURES])
    channel = F.col("channel") if "channel" in keys else F.lit(None).cast("string").alias("channel")
    return both.where(moved).select(
        F.lit(platform.code).alias("platform"), "date", "dmc3", channel,
        *[f"{c}_{name}" for c in ("cost", "cpc", "cost_pct", "cpc_pct") for name in ("before", "after")])


def load_corrections(spark: SparkSession, platform: Platform, exports: DataFrame, corrected: DataFrame,
                     root: str) -> DataFrame:
    """Load ``exports``, then ``corrected``, which holds some of them anew, and
    return the published rows that the correction moved.

    Histories and published tables are kept under ``root``. An export landed again
    with other rows replaces its earlier landing; dates that no corrected export
    carries are not rewritten, but for the date after, which compares with them.
    """
    columns, state, path = list(platform.columns), f"{root}/{platform.code}", f"{root}/{platform.code}-published"
    ensure_checkpoint_dir(spark)
    apply_exports(spark, exports, state, columns)
    publish(spark, platform, state, path)
    before = spark.read.parquet(path).checkpoint()
    apply_exports(spark, corrected, state, columns)
    publish(spark, platform, state, path)
    return moved_rows(before, spark.read.parquet(path), platform)
