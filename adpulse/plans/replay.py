"""What the cost-per-click monitors said on each past day, and what is left of it.

Later exports revise earlier figures, so an alert may not stand for long. The
replay shows how often the monitors cried wolf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_date
from adpulse.functions.labels import TOTAL, label
from adpulse.functions.numbers import cost_per_click, pct_change
from adpulse.plans.cpc import ALERT_THRESHOLD, alert_rows, published_fb, published_gg
from adpulse.plans.history import history
from adpulse.sources.tables import FB, GG, Platform, read_exports


def run_dates(exports: DataFrame) -> DataFrame:
    """Per run day, the last two spend dates known by then (``back`` 0 and 1).

    ``exports`` has ``run_day``, the day of export. One row per calendar day passes
    through the window.
    """
    last_two = lambda dates: F.slice(F.sort_array(F.array_distinct(dates), asc=False), 1, 2)
    days = exports.where("run_day IS NOT NULL").groupBy("run_day").agg(last_two(F.collect_set("date")).alias("dates"))
    known = days.select("run_day", last_two(F.flatten(F.collect_list("dates").over(Window.orderBy("run_day")))).alias("dates"))
    return known.select("run_day", (F.size("dates") > 1).alias("has_previous"), F.posexplode("dates").alias("back", "date"))


def replayed_alerts(exports: DataFrame, platform: Platform) -> DataFrame:
    """The monitor's alerts on every run day, from the rows exported by then.

    An alert compares the last two known dates only, so each row takes part in
    the few run days for which its date is one of them.
    """
    exports = exports.withColumn("run_day", utc_date("exported_at"))
    keys = list(platform.keys)
    delivered = (exports.where("date IS NOT NULL")
                 .groupBy(F.col("run_day").alias("exported"), "date", "account_id", "export_id",
                          *[label(k).alias(k) for k in keys])
                 .agg(F.sum("cost").alias("cost"), F.sum(platform.denominator).alias("den")))
    # Two rows per calendar day are broadcast.
    known = delivered.join(F.broadcast(run_dates(exports)), "date").where("exported <= run_day")
    latest = F.max("export_id").over(Window.partitionBy("run_day", "date", "account_id"))
    known = known.withColumn("latest", latest).where("export_id = latest")

    def both_dates(by: list[str]) -> DataFrame:
        sums = [F.sum(F.when(F.col("back") == back, F.col(c))).alias(f"{c}{back}") for c in ("cost", "den") for back in (0, 1)]
        return known.groupBy("run_day", "has_previous", *by).agg(F.max(F.when(F.col("back") == 0, F.col("date"))).alias("date"), *sums)

    def figures(sums: DataFrame, dense: bool) -> DataFrame:
        """``dense`` rows show 0 for what is missing."""
        def shown(value, back: int):
            value = F.coalesce(value, F.lit(0)) if dense else value
            return value if back == 0 else F.when(F.col("has_previous"), value)
        return sums.select("run_day", "dmc3", *keys[1:], *[
            shown(value, back).alias(f"{name}{back}") for back in (0, 1) for name, value in (
                ("cost", F.col(f"cost{back}")), ("cpc", cost_per_click(f"cost{back}", f"den{back}")))])

    totals = both_dates(keys[1:]).withColumn("dmc3", F.lit(TOTAL))
    rows = figures(both_dates(keys), True).unionByName(figures(totals, platform is GG))
    changes = [pct_change(c + "0", F.coalesce(c + "1", c + "0")).alias(f"{c}_pct") for c in ("cost", "cpc")]
    dates = run_dates(exports).where("back = 0").select("run_day", "date")
    return alert_rows(rows.select("run_day", *keys, F.col("cost0").cast("double").alias("cost"), F.col("cpc0").alias("cpc"),
                                  *changes)).join(F.broadcast(dates), "run_day")


def cpc_alert_replay(spark: SparkSession, base: str) -> DataFrame:
    """Every alert of every past run day beside today's figures of the same row.

    ``stands`` tells whether the row would still alert.
    """
    def replay(platform: Platform, published: DataFrame) -> DataFrame:
        keys = ["date", *platform.keys]
        final = published.select(*keys, F.col("cost").cast("double").alias("final_cost"), F.col("cpc").alias("final_cpc"),
                                 F.col("cost_pct").alias("final_cost_pct"), F.col("cpc_pct").alias("final_cpc_pct"))
        stands = (F.abs("final_cost_pct") > ALERT_THRESHOLD) | (F.abs("final_cpc_pct") > ALERT_THRESHOLD)
        channel = F.col("channel") if "channel" in keys else F.lit(None).cast("string").alias("channel")
        return replayed_alerts(read_exports(spark, base, platform), platform).join(final, keys, "left").select(
            F.lit(platform.code).alias("platform"), "run_day", "date", "dmc3", channel, "cost", "cpc", "cost_pct", "cpc_pct",
            "final_cost", "final_cpc", "final_cost_pct", "final_cpc_pct", F.coalesce(stands, F.lit(False)).alias("stands"))
    return replay(FB, published_fb(history(spark, base, FB))).unionByName(replay(GG, published_gg(history(spark, base, GG))))
