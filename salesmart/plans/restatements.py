"""How later deliveries change months that were already reported.

``late_arrival_by_order_month`` measures lines that first came long after
their order; ``restated_month_report`` compares what was loaded first with
what holds now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, utc_day
from salesmart.functions.numbers import to_dec
from salesmart.operators.versions import decide_versions, row_digest
from salesmart.plans.staging import CURRENT_LINES_CTE


def _total(value: Column) -> Column:
    return to_dec(F.coalesce(F.sum(value), F.lit(0)), 4)


def late_arrival_by_order_month(order_lines: DataFrame, days: int = 30) -> DataFrame:
    """Per order month, the lines first delivered more than ``days`` after their order, and what they added."""
    lines = decide_versions(order_lines, columns=["order_date", "sales", "profit"],
                            also=[F.min("loaded_at").alias("first_loaded")])
    late = F.datediff(utc_day(F.col("first_loaded")), "order_date") > days
    return (lines.where(F.col("is_current") & F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
                 _total(F.when(late, F.col("sales"))).alias("late_sales"),
                 _total(F.when(late, F.col("profit"))).alias("late_profit")))


def restated_month_report(order_lines: DataFrame) -> DataFrame:
    """Per order month, totals of the first versions of the current lines against their current totals.

    Load times at which a line came in different versions are passed over when
    looking for its first version.  A correction that moves a line to another
    month counts in the old month on one side and in the new one on the other.
    """
    values = ["order_date", "sales", "profit"]
    digest = row_digest([c for c in order_lines.columns if c != "row_id"])
    loads = order_lines.groupBy("row_id", "loaded_at").agg(
        F.min(digest).alias("least"), F.max(F.struct(digest.alias("digest"), *values)).alias("row"))
    agrees = F.col("least") == F.col("row.digest")
    lines = loads.groupBy("row_id").agg(
        F.max_by(F.struct(agrees.alias("agrees"), "row"), "loaded_at").alias("current"),
        F.min_by("row", F.when(agrees, F.col("loaded_at"))).alias("first")).where("current.agrees")
    sides = F.array(*[F.struct(F.lit(is_first).alias("is_first"), *[F.col(f"{row}.{c}").alias(c) for c in values])
                      for row, is_first in (("first", True), ("current.row", False))])
    dated = lines.select(F.inline(sides)).where(F.col("order_date").isNotNull())
    first, current = F.col("is_first"), ~F.col("is_first")
    months = dated.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.count_if(first).alias("first_lines"), F.count_if(current).alias("current_lines"),
        *[_total(F.when(side, F.col(c))).alias(f"{name}_{c}")
          for c in ("sales", "profit") for name, side in (("first", first), ("current", current))])
    restated = {c: to_dec(F.col(f"current_{c}") - F.col(f"first_{c}"), 4).alias(f"{c}_restated") for c in ("sales", "profit")}
    return months.select("order_month", "first_lines", "current_lines", "first_sales", "current_sales", restated["sales"],
                         "first_profit", "current_profit", restated["profit"])


# DuckDB statements of the same reports.
LATE_ARRIVAL_BY_ORDER_MONTH_SQL = "WITH " + CURRENT_LINES_CTE + """,
arrived AS (SELECT row_id, (min(loaded_at) AT TIME ZONE 'UTC')::DATE AS first_day FROM order_lines GROUP BY row_id),
l AS (SELECT c.*, first_day - order_date > 30 AS late FROM current_lines c JOIN arrived USING (row_id)
      WHERE order_date IS NOT NULL)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines, count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales) FILTER (late), 0) AS late_sales, coalesce(sum(profit) FILTER (late), 0) AS late_profit
FROM l GROUP BY 1
"""

RESTATED_MONTH_REPORT_SQL = "WITH " + CURRENT_LINES_CTE + """,
versions AS (SELECT DISTINCT * FROM order_lines),
clean AS (SELECT *, count(*) OVER (PARTITION BY row_id, loaded_at) AS n FROM versions),
firsts AS (SELECT * FROM clean WHERE n = 1 QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1),
sides AS (
    SELECT true AS is_first, order_date, sales, profit FROM firsts SEMI JOIN current_lines USING (row_id)
    UNION ALL SELECT false, order_date, sales, profit FROM current_lines
),
m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(*) FILTER (is_first) AS first_lines, count(*) FILTER (NOT is_first) AS current_lines,
           coalesce(sum(sales) FILTER (is_first), 0) AS first_sales,
           coalesce(sum(sales) FILTER (NOT is_first), 0) AS current_sales,
           coalesce(sum(profit) FILTER (is_first), 0) AS first_profit,
           coalesce(sum(profit) FILTER (NOT is_first), 0) AS current_profit
    FROM sides WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT *, current_sales - first_sales AS sales_restated, current_profit - first_profit AS profit_restated FROM m
"""
