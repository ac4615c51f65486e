"""Spark session settings and the shared work folder.

Jobs that must cut lineage (surrogate keys, materialised staging) write into
the folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
may leave that unset; Spark's warehouse folder then takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE re-planning with skew handling,
# no UI server.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    Order: the folder already set on the context, then ``spark.checkpoint.dir``,
    then ``fallback``, then a folder in Spark's warehouse.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or fallback or _warehouse_folder(spark))
    return sc.getCheckpointDir()


def _warehouse_folder(spark: SparkSession) -> str:
    """Spark's warehouse; by default it lies on the driver's own disk, which serves only a local session."""
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/salesmart-work"


def work_dir(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark, fallback).rstrip("/")
    return f"{root}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def job_root(spark: SparkSession, job: str) -> str:
    """Where a job publishes its runs: the same folder on every call, so a new run replaces the one before."""
    shared = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
              or _warehouse_folder(spark))
    return f"{shared.rstrip('/')}/salesmart/published/{job}"
