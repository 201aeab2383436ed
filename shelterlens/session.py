"""Spark session settings and shared-storage helpers.

The reports are planned as lazy DataFrames; these helpers only pick settings that
matter at scale (adaptive execution, skew handling, a fixed session time zone so
that zone-less timestamps never shift) and resolve the shared folder used to cut
lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from runtime
# sizes (a broadcast only when the built side is measured small), coalesces tiny
# shuffle partitions and splits skewed ones (one animal may hold a third of a table).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelterlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """Create or reuse a session with the recommended settings (driver memory applies only when
    this call starts the JVM, as in local runs)."""
    builder = SparkSession.builder.appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    Raises when unset: a machine-local default would break on a cluster, so the
    caller (or a test fixture) must configure one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for a job-owned table."""
    return f"{shared_dir(spark)}/shelterlens-{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """Write an intermediate to the shared folder and return it as read from there. Every executor can
    read the files, so nothing is recomputed or lost when an executor goes, and the plan starts anew."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reuse(df):
    """Mark an intermediate that a plan reads more than once (for example rows and their month
    range) so it is computed once: persisted in memory, spilling to local disk. Lazy, like the
    rest of the plan; Spark drops the blocks when the session ends or on ``unpersist()``.

    It gets a name of its own: Spark merges a nameless union into the next one, and its parts would be
    computed again there."""
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK).alias("reused")
