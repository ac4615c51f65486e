"""Snapshot publishing.

A job never overwrites or deletes a folder it was given.  Each run writes
its tables into a new run folder (``<root>/runs/<run_id>/<table>``) and, once
its checks pass, appends the run id to a small publication log
(``<root>/_published``).  Readers take the newest published run, so a rerun
*replaces* what readers see, no row ever appears twice, and a failed or
half-written run is simply never published.  Old runs can be removed by
retention tooling outside the job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.together import run_together

PUBLICATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def new_run_id() -> str:
    """Time-ordered unique run id, e.g. ``20270110T111500123456Z-1a2b3c4d``."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return f"{base}/{table}" if table else base


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(spark: SparkSession, root: str, run_id: str, tables: dict[str, DataFrame]) -> None:
    """Write tables that do not depend on each other into a run, side by side."""
    run_together(spark, [partial(write_new, df, run_path(root, run_id, name)) for name, df in tables.items()])


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Append ``run_id`` to the publication log, making it the current run."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rec = spark.createDataFrame([(run_id, now)], PUBLICATION_SCHEMA)
    rec.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def latest_published(spark: SparkSession, root: str) -> str | None:
    """The newest published run id under ``root``, or None where nothing was published yet."""
    try:
        log = spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{root.rstrip('/')}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None
