"""Streaming ingest of CSV delivery lines into typed staging.

The same parser as the batch ingest runs on each micro-batch.  Valid rows and
quarantined lines go to two Parquet file sinks; each sink records committed
files in its own log, so after a restart from the checkpoint every line is
present exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.csv_delivery import QUARANTINE_SCHEMA, parse_delivery
from salesmart.streaming.common import run_available


@dataclass(frozen=True)
class DeliveryStreamPaths:
    staging: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "DeliveryStreamPaths":
        root = root.rstrip("/")
        return cls(f"{root}/staging", f"{root}/quarantine", f"{root}/_checkpoints")


def start_delivery_ingest(lines: DataFrame, paths: DeliveryStreamPaths, available_now: bool = True):
    """Start the two sink queries for a stream of delivery lines; returns them."""
    parsed = parse_delivery(lines)
    queries = []
    for name, df, path in (("staging", parsed.valid, paths.staging),
                           ("quarantine", parsed.quarantine, paths.quarantine)):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def ingest_delivery_stream(lines: DataFrame, paths: DeliveryStreamPaths) -> None:
    """Consume all currently available delivery lines (restartable)."""
    for q in start_delivery_ingest(lines, paths):
        run_available(q)


def delivery_staging(spark: SparkSession, paths: DeliveryStreamPaths, schema) -> DataFrame:
    """The typed staging rows committed by the stream so far."""
    return spark.read.schema(schema).parquet(paths.staging)


def delivery_quarantine(spark: SparkSession, paths: DeliveryStreamPaths) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)
