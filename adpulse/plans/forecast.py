"""Expected cost per published series and the dates far from it.

A series is one category (social ads) or one category and channel (search
ads) of the dense published table, TOTAL rows included. The expected cost of
a date is the mean cost of the series over its previous ``WINDOW`` present
dates; the band around it is ``BAND_SIGMAS`` sample standard deviations of
those costs. Every series also gets a row for the date after the last one,
which has an expectation and no cost yet. A date alerts when it has a full window, the band is not
degenerate and its cost lies outside the band. Windows are partitioned by
series and ordered by date, so each window partition is bounded by the
number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.plans.cpc import published_fb, published_gg
from adpulse.plans.history import history
from adpulse.sources.tables import FB, GG

# Previous present dates the expectation is fitted on.
WINDOW = 7
# Width of the normal band, in standard deviations.
BAND_SIGMAS = 3.0

COLUMNS = ["platform", "date", "dmc3", "channel", "cost", "expected_cost",
           "lower", "upper", "z_score"]


def expectation(published: DataFrame, keys: list[str]) -> DataFrame:
    """Expected cost, band and z-score of every published row."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-WINDOW, -1)
    ahead = published.groupBy(*keys).agg(F.date_add(F.max("date"), 1).alias("date")) \
        .select("date", *keys, F.lit(None).alias("cost"), F.lit(True).alias("ahead"))
    published = published.select("date", *keys, "cost", F.lit(False).alias("ahead")).unionByName(ahead)
    cost = F.col("cost").cast("double")
    fitted = published.select(
        "date", *keys, "ahead", cost.alias("cost"),
        F.avg(cost).over(w).alias("expected_cost"),
        F.stddev_samp(cost).over(w).alias("sd"),
        F.count(cost).over(w).alias("n"))
    return fitted.select(
        "*",
        (F.col("expected_cost") - BAND_SIGMAS * F.col("sd")).alias("lower"),
        (F.col("expected_cost") + BAND_SIGMAS * F.col("sd")).alias("upper"),
        F.when(F.col("sd") > 0, (F.col("cost") - F.col("expected_cost")) / F.col("sd"))
        .alias("z_score"))


def outliers(fitted: DataFrame) -> DataFrame:
    """Dates outside the band, and the expectation for the date to come."""
    outside = (F.col("n") == WINDOW) & (F.col("sd") > 0) & (F.abs("z_score") > BAND_SIGMAS)
    return fitted.where(outside | F.col("ahead"))


def cost_forecast_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Expected cost of the next date per series, and the published dates whose
    cost lies outside the expected band."""
    fb = outliers(expectation(published_fb(history(spark, base, FB)), ["dmc3"]))
    gg = outliers(expectation(published_gg(history(spark, base, GG)), ["dmc3", "channel"]))
    return (fb.select(F.lit("fb").alias("platform"), "date", "dmc3",
                      F.lit(None).cast("string").alias("channel"), *COLUMNS[4:])
            .unionByName(gg.select(F.lit("gg").alias("platform"), *COLUMNS[1:])))
