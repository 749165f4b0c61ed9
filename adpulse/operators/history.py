"""Date-partitioned ad history: each export replaces its account's dates.

The rule: for every (account_id, date), history holds exactly the rows of the
account's latest export (largest export_id) that carries that date. Rows
without a date are refused. The rule depends only on the set of exports, so
applying exports one by one, in batches or all at once gives the same table,
and applying an export again changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import DATE_FILES_CONF, DATE_FOLDERS_CONF, PARTITIONED_WRITE_CONF, new_workspace, session_conf

KEYS = ["account_id", "date"]


def latest_delivery(rows: DataFrame) -> DataFrame:
    """Keep, per (account_id, date), the rows of the largest export_id.

    The winning export per key is found by an aggregate (partial aggregation
    before the shuffle, so a hot key costs one partial row per task), and the
    rows are kept by a left-semi join on (account_id, date, export_id). The
    key table has one row per account-day. It is written first, so that Spark
    knows how small it is and broadcasts it: an aggregate is taken for as large
    as what it reads, and all rows would be shuffled to meet it. A key table
    that is really large gets a sort-merge semi join with skew splitting.
    Repeated rows of the winning export are all kept.
    """
    spark, path = rows.sparkSession, new_workspace(rows.sparkSession, "latest-deliveries")
    dated = rows.where(F.col("date").isNotNull())
    winners = dated.groupBy(*KEYS).agg(F.max("export_id").alias("export_id"))
    winners.write.parquet(path)
    return (dated.join(spark.read.schema(winners.schema).parquet(path), on=KEYS + ["export_id"], how="left_semi")
            .select(*rows.columns))


def refused_rows(rows: DataFrame) -> DataFrame:
    """Rows that ingest refuses: no spend date."""
    return rows.where(F.col("date").isNull())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether files of a table were written to ``path``.

    Only the folder is looked up: what a stopped write leaves there is hidden.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hpath))


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite",
                      dynamic: bool = False, by_date: bool = False) -> None:
    """Write a date-partitioned Parquet table.

    REBALANCE by date groups each date's rows into few files while AQE splits a
    hot date over several tasks and merges tiny ones. Rows that come from the files
    of another date-partitioned table lie together already: with ``by_date`` they are
    written where they are read, without a shuffle. With ``dynamic`` only the
    date folders present in ``df`` are replaced; otherwise the whole table is.
    """
    with session_conf(df.sparkSession, DATE_FILES_CONF if by_date else PARTITIONED_WRITE_CONF):
        ((df if by_date else df.hint("rebalance", "date"))
           .write.mode(mode)
           .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
           .partitionBy("date")
           .parquet(path))


def read_history(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table partitioned by date back with the source column order."""
    with session_conf(spark, DATE_FOLDERS_CONF):
        return spark.read.parquet(path).select(*columns)


def replace_dates(df: DataFrame, path: str, dates: list, present: list, by_date: bool = False) -> None:
    """Replace the partitions of ``dates`` by the rows of ``df``.

    Dates that are not ``present`` in ``df`` any more are left without rows, which
    a partition overwrite alone doesn't do.
    """
    write_partitioned(df, path, dynamic=True, by_date=by_date)
    for gone in set(dates) - set(present):
        df.drop("date").limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/date={gone}")


def _waiting(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Recorded landings that ``table`` has not taken in yet; None without any."""
    if not table_exists(spark, f"{root}/loads"):
        return None
    loads = spark.read.parquet(f"{root}/loads")
    if table_exists(spark, f"{root}/taken/{table}"):
        loads = loads.join(spark.read.parquet(f"{root}/taken/{table}"), "landing", "left_anti")
    return loads


def catch_up(spark: SparkSession, root: str, table: str,
             refresh: Callable[[list, str], None]) -> list:
    """Bring ``table`` up to date with the loads recorded under ``root``.

    ``refresh(dates, loads)`` gets the dates touched by the loads that the table
    has not taken in, and a name for this set of loads. The loads are marked as
    taken after it returns, so a run that stops before is made up for by the
    next one. Returns the dates, which are bounded by the calendar.
    """
    waiting = _waiting(spark, root, table)
    names = [] if waiting is None else sorted(r[0] for r in waiting.select("landing").distinct().collect())
    if not names:
        return []
    dates = sorted(r[0] for r in waiting.select(F.explode("touched")).distinct().collect())
    refresh(dates, hashlib.sha256(",".join(names).encode()).hexdigest()[:12])
    spark.createDataFrame([(n,) for n in names], "landing string").coalesce(1) \
        .write.mode("append").parquet(f"{root}/taken/{table}")
    return dates


def content_hash(columns: list[str]) -> Column:
    """Aggregate that is equal for equal rows in any order; repeats count."""
    missing = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(columns)])
    return F.sum(F.xxhash64(*columns, missing).cast("decimal(20,0)"))


def current_landings(log: DataFrame) -> DataFrame:
    """Landings that count: the last whole one of each export, and parts that came after it."""
    whole = F.max(F.when(~F.col("part"), F.col("seq"))).over(Window.partitionBy("export_id", "account_id"))
    return log.withColumn("_whole", whole).where(F.col("_whole").isNull() | (F.col("seq") >= F.col("_whole"))).drop("_whole")


def _record(spark: SparkSession, arrived: DataFrame, root: str, columns: list[str], load: str, part: bool) -> None:
    """Keep the new rows of ``arrived`` in ``<root>/deliveries``, then name them in ``<root>/loads``.

    Rows count once their landing is named there, so a stop before leaves nothing behind that is read.
    """
    log, landing, key = f"{root}/loads", uuid.uuid4().hex[:16], ["export_id", "account_id"]
    # Sums per date come first: collecting dates row by row would sort whole rows.
    days = arrived.groupBy(*key, "date").agg(F.count(F.lit(1)).alias("rows"), content_hash(columns).alias("content"))
    stats = days.groupBy(*key).agg(
        F.sum("rows").alias("rows_read"), F.sum(F.when(F.col("date").isNull(), F.col("rows")).otherwise(0)).alias("null_date_rows"),
        F.collect_set("date").alias("dates"), F.sum("content").cast(days.schema["content"].dataType).alias("content"))
    known, seq = None, 0
    if table_exists(spark, log):
        known = current_landings(spark.read.parquet(log))
        seq = known.select(F.coalesce(F.max("seq"), F.lit(0))).first()[0] + 1
        same = known.where((F.col("load") == load) if part else ~F.col("part"))
        stats = stats.join(same.select(*key, "rows_read", "content"), [*key, "rows_read", "content"], "left_anti")
        before = known.groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_list("dates"))).alias("before"))
        stats = stats.join(before, key, "left").withColumn(
            "touched", F.array_union("dates", F.coalesce("before", F.array().cast("array<date>")))).drop("before")
    else:
        stats = stats.withColumn("touched", F.col("dates"))
    arrival = f"{root}/arrivals/{landing}"
    stats.withColumns({"landing": F.lit(landing), "seq": F.lit(seq), "part": F.lit(part), "load": F.lit(load)}) \
        .write.parquet(arrival)
    fresh = spark.read.parquet(arrival)
    if fresh.isEmpty():
        return
    rows = arrived.select(*columns).where(F.col("date").isNotNull())
    if known is not None:
        rows = rows.join(fresh.select(*key), key, "left_semi").select(*columns)
    write_partitioned(rows.withColumn("landing", F.lit(landing)), f"{root}/deliveries", "append")
    (fresh.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load").parquet(log))


def apply_exports(spark: SparkSession, arrived: DataFrame, root: str, columns: list[str],
                  load: str | None = None, part: bool = False) -> dict:
    """Take exports into ``<root>/history``.

    ``arrived`` holds whole exports. One that was taken in before is recognised by
    its rows, in any order: if they are the same it is passed over, else it
    replaces its earlier landing on every date that either has. With ``part``,
    ``arrived`` adds rows to exports that may have begun to land before, and
    ``load`` names it, so that the same part given again counts once.

    Every landing's rows stay in ``<root>/deliveries``, partitioned by date, and
    history is rebuilt from there for the touched dates only. So the cost of a
    load follows the rows that arrive and the dates they touch, not all that has
    landed. A stop at any point and a repeated run leave the same tables.
    Returns counts for the run.
    """
    load = load or f"load-{uuid.uuid4().hex[:12]}"
    _record(spark, arrived, root, columns, load, part)
    path, log = f"{root}/history", f"{root}/loads"

    def rebuild(dates: list, _: str) -> None:
        landings = current_landings(spark.read.parquet(log))
        present = [r[0] for r in landings.select(F.explode("dates").alias("d")).where(F.col("d").isin(dates)).distinct().collect()]
        if not table_exists(spark, f"{root}/deliveries"):
            return
        rows = read_history(spark, f"{root}/deliveries", [*columns, "landing"]).where(F.col("date").isin(dates))
        kept = latest_delivery(rows.join(landings.select("export_id", "account_id", "landing"),
                                         ["export_id", "account_id", "landing"], "left_semi").select(*columns))
        if table_exists(spark, path):
            replace_dates(kept, path, dates, present, by_date=True)
        else:
            write_partitioned(kept, path, by_date=True)

    touched = catch_up(spark, root, "history", rebuild)
    counts = {"exports": 0, "rows_read": 0, "null_date_rows": 0}
    if table_exists(spark, log):
        counts = spark.read.parquet(log).where(F.col("load") == load).agg(
            F.count(F.lit(1)).alias("exports"), F.coalesce(F.sum("rows_read"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum("null_date_rows"), F.lit(0)).alias("null_date_rows")).first().asDict()
    return counts | {"dates": len(touched), "touched_dates": touched}
