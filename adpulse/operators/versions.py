"""Tables replaced as a whole without a moment in which readers find none.

Every version is written to a folder of its own. Only then a line is added to a
small table of pointers, and the last one names the current version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.history import read_history, table_exists, write_partitioned


def _pointers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("seq bigint, version string, columns array<string>").parquet(f"{root}/pointers")


def make_current(spark: SparkSession, root: str, version: str, columns: list[str] | None = None) -> None:
    """Let readers see ``version`` from now on; an earlier one is made current again in the same way."""
    seq = 0
    if table_exists(spark, f"{root}/pointers"):
        seq = _pointers(spark, root).agg(F.max("seq")).first()[0] + 1
        # Versions that share one folder of slices have no line of their own.
        known = _pointers(spark, root).orderBy(F.col("version") != version, F.desc("seq"))
        columns = columns or known.first()["columns"]
    spark.createDataFrame([(seq, version, columns)], "seq bigint, version string, columns array<string>") \
        .coalesce(1).write.mode("append").parquet(f"{root}/pointers")


def publish_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df``, partitioned by date, as the new current version and return its name.

    A version given again is written anew and replaces what a stopped run left.
    """
    version = version or uuid.uuid4().hex[:12]
    write_partitioned(df, f"{root}/versions/{version}")
    make_current(df.sparkSession, root, version, df.columns)
    return version


def current_version(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """Name and columns of the version that readers see."""
    last = _pointers(spark, root).orderBy(F.desc("seq")).first()
    return last["version"], last["columns"]


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version; a reader that began before a change keeps the one it has."""
    version, columns = current_version(spark, root)
    return read_history(spark, f"{root}/versions/{version}", columns)
