"""Reading corpus tables and keeping intermediate results.

Intermediate tables go to the folder the cluster shares between machines, so
a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import new_workspace


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ...) of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back."""
    path = new_workspace(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
