"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into for the first top-k pass.
SALT_BUCKETS = 64


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          salt_of: list[str], rank_col: str = "rank",
          buckets: int = SALT_BUCKETS) -> DataFrame:
    """The ``k`` first rows of each group in ``order``, numbered from 1.

    First pass: each group is split into ``buckets`` sub-groups by a hash of
    ``salt_of`` and each sub-group keeps its own top ``k``; second pass ranks
    the at most ``k * buckets`` survivors per group. A group holding a third
    of all rows is thus spread over ``buckets`` tasks instead of one.
    """
    salt = (F.xxhash64(*salt_of) % buckets).alias("_salt")
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    w2 = Window.partitionBy(*group).orderBy(*order)
    first = (df.withColumn("_salt", salt)
             .withColumn("_r1", F.row_number().over(w1))
             .where(F.col("_r1") <= k).drop("_r1", "_salt"))
    return (first.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))
