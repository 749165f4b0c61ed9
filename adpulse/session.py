"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A year of daily partition folders is listed by the driver directly; only tables
# with more folders start a distributed listing job.
DATE_FOLDERS_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}

# Settings every job relies on: UTC for timestamp-to-date conversions, AQE for
# runtime join selection (broadcast only when the measured side is small, sort-
# merge otherwise) and skew splitting, dynamic partition overwrite so a write
# only replaces the date partitions it carries.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **DATE_FOLDERS_CONF,
}

# A task keeps a file open for each of its dates and writes rows as they come. With
# more dates than this it sorts the rest by date first; a large table has few in a task,
# and sorting its whole rows would spill them to disk.
OPEN_FILES_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Applied around date-partitioned writes. Every task writes one file per
# date it holds, so a small table coalesced into one task writes hundreds of
# files one after another; a lower coalescing floor spreads those dates over
# the cores. Partitions of a large table are far above this floor, where the
# setting changes nothing.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    **OPEN_FILES_CONF,
}

# Applied where rows go from the files of one date-partitioned table to another:
# a task reads the files of a few dates.
DATE_FILES_CONF = {"spark.sql.files.maxPartitionBytes": "32MB", **OPEN_FILES_CONF}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Temporarily apply runtime settings, restoring the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "adpulse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``);
    when none is configured the session's warehouse directory is used, which a
    cluster also places on shared storage.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/adpulse/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/adpulse/checkpoints")
    return sc.getCheckpointDir()
