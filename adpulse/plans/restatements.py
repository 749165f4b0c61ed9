"""Published cost-per-click tables as they stood after every load day.

A load touches few dates, so a version is not a copy of the table: for every load
day only the touched dates are kept, summed to the finest published grain. The
table of any load day is built from the last slice of each date up to that day.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_date
from adpulse.functions.labels import TOTAL, label
from adpulse.functions.numbers import cost_per_click
from adpulse.operators.history import read_history, write_partitioned
from adpulse.operators.versions import current_version, make_current
from adpulse.plans.corrections import differs
from adpulse.plans.cpc import _materialised, published_from
from adpulse.session import new_workspace
from adpulse.sources.tables import FB, GG, Platform, read_exports


def date_slices(exports: DataFrame, platform: Platform) -> DataFrame:
    """Sums per date and labels after every load day that delivered the date.

    Rows are summed per delivery first. A delivery then meets only the load days
    that brought its date again, a few in all.
    """
    keys = list(platform.keys)
    sums = [F.sum("cost").alias("cost"), F.sum("den").alias("den")]
    given = (exports.where("date IS NOT NULL AND exported_at IS NOT NULL")
             .select(utc_date("exported_at").alias("exported"), "date", "account_id", "export_id",
                     *[label(k).alias(k) for k in keys], "cost", F.col(platform.denominator).alias("den"))
             .groupBy("exported", "date", "account_id", "export_id", *keys).agg(*sums))
    loads = given.select("date", F.col("exported").alias("load_day")).distinct()
    latest = F.max("export_id").over(Window.partitionBy("load_day", "date", "account_id"))
    return (given.join(loads, "date").where("exported <= load_day")
            .withColumn("latest", latest).where("export_id = latest")
            .groupBy("load_day", "date", *keys).agg(*sums))


def keep_versions(exports: DataFrame, platform: Platform, root: str) -> DataFrame:
    """Write the slices of all load days under ``root`` and make the last day current."""
    slices = date_slices(exports, platform)
    write_partitioned(slices, f"{root}/slices")
    kept = read_history(exports.sparkSession, f"{root}/slices", slices.columns)
    last = kept.select(F.max("load_day")).first()[0]
    if last is not None:
        make_current(exports.sparkSession, root, last.isoformat(), slices.columns)
    return kept


def published_version(spark: SparkSession, root: str, platform: Platform, load_day: date | None = None) -> DataFrame:
    """The whole published table of the current version, or as it was after ``load_day``.

    ``make_current(spark, root, "2025-03-01")`` lets readers see an earlier day's table again.
    """
    version, columns = current_version(spark, root)
    slices = read_history(spark, f"{root}/slices", columns).where(F.col("load_day") <= F.lit(str(load_day or version)).cast("date"))
    last = slices.groupBy("date").agg(F.max("load_day").alias("load_day"))
    return published_from(_materialised(slices.join(last, ["date", "load_day"], "left_semi").drop("load_day")), platform)


def _steps(slices: DataFrame) -> DataFrame:
    """Load days of every date with the ones before and after that brought it."""
    days = Window.partitionBy("date").orderBy("load_day")
    return slices.select("date", "load_day").distinct().withColumns(
        {"earlier": F.lag("load_day").over(days), "later": F.lead("load_day").over(days)})


def label_spans(slices: DataFrame, key: str) -> DataFrame:
    """Spans of load days, ``since`` up to before ``until``, in which a label is in the table.

    A label is in the whole dense table while any date has it. The window of a
    label has at most one row per date and load day.
    """
    by_start = Window.partitionBy(key).orderBy("since", "until")
    reached = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (slices.select(key, "date", "load_day").distinct().join(_steps(slices), ["date", "load_day"])
            .select(key, F.col("load_day").alias("since"), F.coalesce("later", F.lit("9999-12-31").cast("date")).alias("until"))
            .distinct().withColumn("new", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span"))


def restated_rows(slices: DataFrame, platform: Platform) -> DataFrame:
    """Rows of two successive versions whose cost or cost per click differs.

    Only dates that a load delivered again can differ. A row counts if both
    versions have its labels, be it on other dates: the table shows 0 there.
    """
    keys, steps = list(platform.keys), _steps(slices)
    new = slices.join(steps.where("earlier IS NOT NULL").select("date", "load_day"), ["date", "load_day"])
    old = slices.withColumnRenamed("load_day", "earlier").join(steps.select("date", "load_day", "earlier"), ["date", "earlier"])
    both = new.withColumn("end", F.lit("new")).unionByName(old.drop("earlier").withColumn("end", F.lit("old")))

    def figures(by: list[str], dense: bool) -> DataFrame:
        def shown(value: Column) -> Column:
            return F.coalesce(value, F.lit(0.0)) if dense else value
        sums = both.groupBy("load_day", "date", *by).agg(*[
            F.sum(F.when(F.col("end") == end, F.col(c))).alias(f"{end}_{c}") for end in ("old", "new") for c in ("cost", "den")])
        return sums.select("load_day", "date", *by, *[shown(value).alias(f"{end}_{name}") for end in ("old", "new") for name, value in (
            ("cost", F.col(f"{end}_cost").cast("double")), ("cpc", cost_per_click(f"{end}_cost", f"{end}_den")))])

    def in_both(rows: DataFrame, by: list[str]) -> DataFrame:
        moved = rows.where(differs(F.col("old_cost"), F.col("new_cost")) | differs(F.col("old_cpc"), F.col("new_cpc")))
        return reduce(lambda df, key: df.join(label_spans(slices, key), key).where("since < load_day AND load_day < until")
                      .drop("since", "until"), by, moved)

    detail = in_both(figures(keys, True), keys)
    totals = in_both(figures(keys[1:], platform is GG), keys[1:]).withColumn("dmc3", F.lit(TOTAL))
    channel = F.col("channel") if "channel" in keys else F.lit(None).cast("string").alias("channel")
    return detail.unionByName(totals).select(F.lit(platform.code).alias("platform"), "load_day", "date", "dmc3", channel,
                                             "old_cost", "new_cost", "old_cpc", "new_cpc")


def published_restatements(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Published figures that changed after they had been reported, by load day.

    ``<root>/fb`` and ``<root>/gg`` keep the published tables of all load days.
    """
    root = root or new_workspace(spark, "restatements")
    parts = [restated_rows(keep_versions(read_exports(spark, base, p), p, f"{root}/{p.code}"), p) for p in (FB, GG)]
    return parts[0].unionByName(parts[1])
