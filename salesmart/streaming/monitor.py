"""Streaming monitors with running totals in the state store.

Totals per key live in Spark's state store and survive restarts through the
checkpoint.  Each micro-batch appends the updated totals of the keys it
touched, with its batch id, to a result log; the view keeps the newest total
per key.  No watermark is used, so no row is ever dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import utc_day
from salesmart.plans.staging import is_yes
from salesmart.streaming.common import append_batches, keep_state_on_disk, latest_per_key, run_available

LATE_AFTER_DAYS = 30

LOAD_MONITOR_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("undated_rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

RETURN_STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("returned", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def load_monitor_totals(order_lines: DataFrame) -> DataFrame:
    """Running arrivals per UTC load day: rows, late rows, rows without an order date."""
    load_date = utc_day(F.col("loaded_at"))
    late = F.datediff(load_date, F.col("order_date")) > LATE_AFTER_DAYS
    return order_lines.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("order_date").isNull()).alias("undated_rows"))


def return_status_totals(returned_orders: DataFrame) -> DataFrame:
    """Running returned flag per order: true once any notice says 'yes'."""
    return (returned_orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max(F.coalesce(is_yes(F.col("returned")), F.lit(False))).alias("returned")))


def run_totals(totals: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    keep_state_on_disk(totals.sparkSession)
    writer = (totals.writeStream.outputMode("update").foreachBatch(append_batches(log_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_available(query)
    return query


def load_monitor_view(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.schema(LOAD_MONITOR_SCHEMA).parquet(log_path)
    return latest_per_key(log, ["load_date"])


def return_status_view(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.schema(RETURN_STATUS_SCHEMA).parquet(log_path)
    return latest_per_key(log, ["order_id"])


# DuckDB statements of the final results the monitors converge to.
STREAMING_LOAD_MONITOR_SQL = """
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC')::DATE - order_date > 30) AS late_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows
FROM order_lines GROUP BY 1
"""

STREAMING_RETURN_STATUS_SQL = """
SELECT order_id, bool_or(coalesce(lower(trim(returned)) = 'yes', false)) AS returned
FROM returned_orders WHERE order_id IS NOT NULL GROUP BY order_id
"""
