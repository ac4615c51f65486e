"""Sales lost to returns per state, kept current while order lines and return notices stream in.

Either may come first, and a correction may move a line to another order or
state, so neither stream can wait for the other or forget a key:

* lines are folded to their newest version per ``row_id``, notices to one flag
  per order, both in Spark's state store;
* each micro-batch appends the lines or orders that it changed to a log;
* the view takes the newest entry of each and joins them.

No watermark drops late rows.  State is one row per line and order, kept by
RocksDB on disk, and restarts go on from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import to_dec
from salesmart.operators.versions import decide_versions
from salesmart.plans.staging import CURRENT_LINES_CTE
from salesmart.streaming.common import latest_per_key
from salesmart.streaming.monitor import return_status_totals, return_status_view, run_totals

LINE_LOG_SCHEMA = ("row_id long, order_id string, state string, sales decimal(18,4), profit decimal(18,4), "
                   "is_current boolean, batch_id long")


def run_returned_sales(order_lines: DataFrame, returned_orders: DataFrame, root: str) -> None:
    """Take in all lines and notices that wait in the two streams."""
    lines = decide_versions(order_lines, columns=["order_id", "state", "sales", "profit"])
    run_totals(lines, f"{root}/lines", f"{root}/_checkpoints/lines")
    run_totals(return_status_totals(returned_orders), f"{root}/returns", f"{root}/_checkpoints/returns")


def returned_sales_view(spark: SparkSession, root: str) -> DataFrame:
    """Returned lines, sales and profit per state, as of the last micro-batches."""
    lines = latest_per_key(spark.read.schema(LINE_LOG_SCHEMA).parquet(f"{root}/lines"), ["row_id"]).where("is_current")
    returned = return_status_view(spark, f"{root}/returns").where("returned").select("order_id")
    total = lambda c: to_dec(F.coalesce(F.sum(c), F.lit(0)), 4)
    return lines.join(returned, "order_id", "left_semi").groupBy("state").agg(
        F.count(F.lit(1)).alias("returned_lines"), total("sales").alias("returned_sales"),
        total("profit").alias("returned_profit"))


STREAMING_RETURNED_SALES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT state, count(*) AS returned_lines, coalesce(sum(sales), 0) AS returned_sales, coalesce(sum(profit), 0) AS returned_profit
FROM current_lines
WHERE order_id IN (SELECT order_id FROM returned_orders WHERE order_id IS NOT NULL AND lower(trim(returned, ' ')) = 'yes')
GROUP BY state
"""
