"""Session construction and the shared storage folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics, adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast conversion).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # checkpoint files of finished jobs are removed once no plan refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that survives executor
    loss; jobs write their tables and streaming checkpoints below it.  When a
    session has none (a local run or a test), a private folder is created and
    registered, so the setting is only ever filled in where it is unset.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            master = spark.sparkContext.master
            if not master.startswith("local") or master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, stable across runs of the application.

    Stores (the event table, the usage store, invoices) must outlive one
    run, so they live below the configured ``spark.checkpoint.dir`` itself
    rather than the per-application folder Spark creates inside it.  Without
    that setting the session's checkpoint folder is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(base, "tallyspark", *parts)


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    Used where a result is both read and then written over the same store,
    and where several branches would otherwise recompute the same input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
