"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ledgerkit session wants: adaptive execution (runtime
# partition coalescing and skew-join splitting), UTC for log timestamps and
# no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the ledgerkit defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Jobs store marts, staging copies and run logs below it, and checkpoints
    cut lineage there. It must be a location every executor can reach
    (HDFS, S3, a shared mount), never a machine-local temporary folder.
    """
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: ledgerkit jobs need a shared folder "
        "for their tables and checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerkit/{job}/{uuid.uuid4().hex}"


def storage_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for its calls."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where
