"""Monthly profit, sales and line counts kept current while line versions stream in.

A line's contribution must follow its *current* version: a correction with a
later load time replaces the earlier contribution, and a line whose latest
versions disagree contributes nothing.  So lines are folded to their newest
version per ``row_id`` in Spark's state store.  Each micro-batch appends the
lines that it changed to a log, and the view sums the newest entry of each
line per month.  No watermark is used, so late lines - even months late -
always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.numbers import to_dec
from salesmart.operators.versions import decide_versions
from salesmart.plans.staging import CURRENT_LINES_CTE
from salesmart.streaming.common import latest_per_key
from salesmart.streaming.monitor import run_totals

LINE_LOG_SCHEMA = ("row_id long, order_date date, sales decimal(18,4), profit decimal(18,4), "
                   "is_current boolean, batch_id long")


def run_monthly_profit(order_lines: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Fold the waiting line versions into the state and log the lines that changed."""
    return run_totals(decide_versions(order_lines, columns=["order_date", "sales", "profit"]), log_path, checkpoint,
                      available_now)


def monthly_profit_view(spark: SparkSession, log_path: str) -> DataFrame:
    """Monthly totals over the current lines, as of the last micro-batch (a retried batch counts once)."""
    lines = latest_per_key(spark.read.schema(LINE_LOG_SCHEMA).parquet(log_path), ["row_id"])
    return lines.where(F.col("is_current") & F.col("order_date").isNotNull()).groupBy(
        month_start(F.col("order_date")).alias("order_month")).agg(
        to_dec(F.sum("profit"), 4).alias("profit"), to_dec(F.sum("sales"), 4).alias("sales"),
        F.count(F.lit(1)).alias("lines"))


# DuckDB statement of the totals the stream converges to.
STREAMING_MONTHLY_PROFIT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT date_trunc('month', order_date)::DATE AS order_month, sum(profit) AS profit, sum(sales) AS sales,
       count(*) AS lines
FROM current_lines WHERE order_date IS NOT NULL GROUP BY 1
"""
