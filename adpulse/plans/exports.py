"""Export-quality and history-audit jobs over the raw ad-account exports.

These check what each export would do to history before and after it is
applied: refused rows, NULL profiles, exact repeats, revisions by later
exports, late re-deliveries, missing export days, gaps in history and a
rebuild-versus-incremental comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import utc_date
from adpulse.functions.labels import normalized_label
from adpulse.operators.history import KEYS, apply_exports, latest_delivery, read_history
from adpulse.plans.history import history, history_dates
from adpulse.session import new_workspace
from adpulse.sources.tables import FB, GG, PLATFORMS, Platform, read_exports

# Days after the spend date within which an export normally re-delivers it
# (an export carries the last three dates).
USUAL_LAG_DAYS = 2
# Columns that identify an export rather than describe a row.
EXPORT_ID_COLUMNS = ("export_id", "exported_at", "account_id")
# Number of batches the incremental rebuild check applies the exports in.
REBUILD_BATCHES = 4


def _both(fn) -> DataFrame:
    """Union of ``fn(platform)`` for the social then the search platform."""
    return reduce(DataFrame.unionByName,
                  [fn(p).select(F.lit(p.code).alias("platform"), "*")
                   for p in (FB, GG)])


def quarantined_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows refused by ingest (no spend date), per platform and export."""
    def refused(p: Platform) -> DataFrame:
        return (read_exports(spark, base, p).where(F.col("date").isNull())
                .select("export_id", "account_id", "campaign_name",
                        F.col("cost").cast("double").alias("cost"), "dmc3",
                        F.lit("null_date").alias("reason")))
    return _both(refused)


def write_quarantine(rows: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write refused rows to ``<root>/quarantine`` and the count per export to
    ``<root>/quarantine_counts``; returns both tables as written."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy("platform").parquet(f"{root}/quarantine")
    kept = spark.read.parquet(f"{root}/quarantine")
    counts = kept.groupBy("platform", "export_id").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{root}/quarantine_counts")
    return (kept.select(*rows.columns), spark.read.parquet(f"{root}/quarantine_counts"))


def export_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Refused rows of both exports, written to their own table."""
    root = new_workspace(spark, "quarantine")
    return write_quarantine(quarantined_rows(spark, base), root)[0]


def export_null_profile(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """NULL and blank-text cell counts per export and column.

    One aggregate per export computes every column's counts in a single
    pass; the wide result is unpivoted afterwards. The report is written to
    ``<root>/null_profile``, beside the history that is kept under ``root``.
    """
    def profile(p: Platform) -> DataFrame:
        df = read_exports(spark, base, p)
        types = dict(df.dtypes)
        cols = [c for c in p.columns if c not in EXPORT_ID_COLUMNS]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            if types[c] == "string":
                aggs.append(F.count_if(F.col(c).rlike(r"(?U)^\s*$")).alias(f"e_{c}"))
        wide = df.groupBy("export_id").agg(*aggs)
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_cells"),
            (F.col(f"e_{c}") if types[c] == "string" else F.lit(0).cast("bigint"))
            .alias("empty_text")) for c in cols])
        return wide.select("export_id", F.col("_rows").alias("rows"), F.inline(cells)
                           ).select("export_id", "column_name", "rows",
                                    "null_cells", "empty_text")
    path = f"{root or new_workspace(spark, 'null-profile')}/null_profile"
    _both(profile).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def row_hash(columns: list[str]) -> Column:
    """Text equal for equal full rows and different for different ones."""
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.sha2(body, 256)


def export_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Full rows repeated inside one export, with their number of copies."""
    def dups(p: Platform) -> DataFrame:
        cols = list(p.columns)
        return (read_exports(spark, base, p).groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select("export_id", "account_id", "date", "campaign_name",
                        F.col("cost").cast("double").alias("cost"),
                        row_hash(cols).alias("row_hash"), "copies"))
    return _both(dups)


def _export_days(spark: SparkSession, base: str, p: Platform) -> DataFrame:
    """Cost and row count per (account, date, export); dated rows only."""
    return (read_exports(spark, base, p).where(F.col("date").isNotNull())
            .groupBy("account_id", "date", "export_id")
            .agg(F.coalesce(F.sum(F.col("cost").cast("double")), F.lit(0.0)).alias("cost"),
                 F.count(F.lit(1)).alias("rows")))


def export_revision_deltas(spark: SparkSession, base: str) -> DataFrame:
    """First versus final delivered spend of every account-day."""
    def deltas(p: Platform) -> DataFrame:
        per = _export_days(spark, base, p)
        out = per.groupBy("account_id", "date").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("export_id").alias("first_export_id"),
            F.max("export_id").alias("final_export_id"),
            F.min_by("cost", "export_id").alias("first_cost"),
            F.max_by("cost", "export_id").alias("final_cost"))
        delta = F.col("final_cost") - F.col("first_cost")
        return out.select(
            "account_id", "date", "deliveries", "first_export_id", "final_export_id",
            "first_cost", "final_cost", delta.alias("delta"),
            F.when(F.col("first_cost") != 0, delta / F.col("first_cost") * 100)
            .alias("delta_pct"))
    return _both(deltas)


def late_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Dates delivered again later than the usual window, and whether the
    late delivery is the one history keeps."""
    def late(p: Platform) -> DataFrame:
        rows = read_exports(spark, base, p).where(F.col("date").isNotNull())
        lag = F.datediff(utc_date("exported_at"), F.col("date"))
        per = (rows.groupBy("export_id", "account_id", "date")
               .agg(F.max(lag).alias("lag_days"), F.count(F.lit(1)).alias("rows")))
        winners = per.groupBy(*KEYS).agg(F.max("export_id").alias("kept_id"))
        return (per.where(F.col("lag_days") > USUAL_LAG_DAYS)
                .join(winners, KEYS)
                .select("export_id", "account_id", "date",
                        F.col("lag_days").cast("int"), "rows",
                        (F.col("export_id") == F.col("kept_id")).alias("replaced")))
    return _both(late)


def missing_export_days(spark: SparkSession, base: str) -> DataFrame:
    """Days without any export between an account's first and last export."""
    def missing(p: Platform) -> DataFrame:
        days = (read_exports(spark, base, p)
                .select("account_id", utc_date("exported_at").alias("day")).distinct())
        spans = days.groupBy("account_id").agg(F.min("day").alias("lo"),
                                               F.max("day").alias("hi"))
        inner = (spans.where(F.datediff("hi", "lo") > 1)
                 .select("account_id", F.explode(F.sequence(
                     F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")))
        return (inner.join(days, ["account_id", "day"], "left_anti")
                .select("account_id", F.col("day").alias("missing_day")))
    return _both(missing)


def history_date_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dates missing from history between its first and last date.

    The distinct history dates of a platform are bounded by its calendar
    span, so the ordered pass over them is small whatever the row count.
    """
    from pyspark.sql import Window

    def gaps(p: Platform) -> DataFrame:
        dates = history_dates(spark, base, p).distinct()
        nxt = dates.withColumn("next_present", F.lead("date").over(Window.orderBy("date")))
        return (nxt.where(F.datediff("next_present", "date") > 1)
                .select(F.explode(F.sequence(F.date_add("date", 1),
                                             F.date_sub("next_present", 1))).alias("date"),
                        F.col("date").alias("prev_present"), "next_present"))
    return _both(gaps)


def load_report(exports: DataFrame) -> DataFrame:
    """Per export: rows read, refused and kept, dates carried and superseded."""
    per_day = (exports.groupBy("export_id", "account_id", "date")
               .agg(F.count(F.lit(1)).alias("rows")))
    dated = per_day.where(F.col("date").isNotNull())
    winners = dated.groupBy(*KEYS).agg(F.max("export_id").alias("kept_id"))
    kept = (dated.join(winners, KEYS)
            .withColumn("held", F.col("export_id") == F.col("kept_id")))
    return per_day.join(kept.select("export_id", "account_id", "date", "held"),
                        ["export_id", "account_id", "date"], "left").groupBy(
        "export_id", "account_id").agg(
        F.sum("rows").alias("rows_read"),
        F.sum(F.when(F.col("date").isNull(), F.col("rows")).otherwise(0)).alias("null_date_rows"),
        F.count("date").alias("dates"),
        F.sum(F.when(F.col("held"), F.col("rows")).otherwise(0)).alias("rows_kept"),
        F.count_if(~F.col("held")).alias("dates_superseded"),
    ).select("export_id", "account_id",
             *[F.col(c).cast("bigint") for c in ("rows_read", "null_date_rows", "dates",
                                                 "rows_kept", "dates_superseded")])


def history_load_report(spark: SparkSession, base: str) -> DataFrame:
    """What each export did to history."""
    return _both(lambda p: load_report(read_exports(spark, base, p)))


def incremental_history(spark: SparkSession, base: str, platform: Platform,
                        batches: int = REBUILD_BATCHES) -> DataFrame:
    """History kept by applying the exports batch after batch in export_id
    order, as the daily job does, into a fresh folder."""
    exports = read_exports(spark, base, platform)
    cuts = exports.select(F.percentile_approx(
        "export_id", [i / batches for i in range(1, batches)])).first()[0] or []
    root = new_workspace(spark, f"{platform.code}-incremental")
    for cut in list(cuts) + [None]:
        part = exports if cut is None else exports.where(F.col("export_id") <= cut)
        apply_exports(spark, part, root, list(platform.columns))
    return read_history(spark, f"{root}/history", list(platform.columns))


def compare_histories(rebuilt: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """Account-days whose multisets of full rows differ between two histories.

    Each account-day is summed up by its number of rows and two sums of their
    hashes, which are equal for equal rows in any order, so no row is shuffled.
    """
    def summed(df: DataFrame, name: str) -> DataFrame:
        rows = df.select("account_id", "date", row_hash(columns).alias("h"))
        sums = [F.sum(F.xxhash64(F.lit(seed), "h").cast("decimal(20,0)")) for seed in (1, 2)]
        return rows.groupBy("account_id", "date").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), F.struct(*sums).alias(name))
    both = summed(rebuilt, "rebuilt").join(summed(kept, "kept"), ["account_id", "date"], "full")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (both.where((count("rebuilt_rows") != count("kept_rows")) | ~F.col("rebuilt").eqNullSafe(F.col("kept")))
            .select("account_id", "date", count("rebuilt_rows"), count("kept_rows")))


def history_rebuild_check(spark: SparkSession, base: str) -> DataFrame:
    """Differences between all-at-once and incrementally kept histories.

    Both sides are rebuilt from the landed exports, whatever kept history
    table the session names.
    """
    def check(p: Platform) -> DataFrame:
        cols = list(p.columns)
        return compare_histories(latest_delivery(read_exports(spark, base, p)),
                                 incremental_history(spark, base, p), cols)
    return _both(check)


def label_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw labels whose normalised form is shared by another raw label.

    Counts are taken per raw label first, so normalisation only ever runs on
    the (small) set of distinct labels.
    """
    fields = [("dmc3", p) for p in (FB, GG)] + [("channel", GG)]
    counts = reduce(DataFrame.unionByName, [
        read_exports(spark, base, p).where(F.col(f).isNotNull())
        .groupBy(F.col(f).alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f).alias("field"), "raw_label", "rows")
        for f, p in fields])
    labels = (counts.groupBy("field", "raw_label").agg(F.sum("rows").alias("rows"))
              .withColumn("norm", normalized_label("raw_label")))
    shared = (labels.groupBy("field", "norm")
              .agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2))
    return (labels.join(shared, ["field", "norm"])
            .select("field", "norm", "raw_label", F.col("rows").cast("bigint")))
