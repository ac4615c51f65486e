"""How long customers stay: activity and sales by the month in which they were won."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.numbers import COUNT_WORK, ratio, round_dec, to_dec
from salesmart.plans.facts import EXTRACT_CTE


def customer_cohort_retention(extract: DataFrame) -> DataFrame:
    """One row per month of first orders and number of months since, with the customers still active.

    Lines fold to one row per customer and month first, so a large customer is
    as small as any other where cohorts are assigned.
    """
    active = extract.groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("sales_amount").alias("sales"))
    placed = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = lambda date: F.year(date) * 12 + F.month(date)
    cohorts = placed.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), to_dec(F.sum("sales"), 4).alias("sales"))
    # All customers of a cohort are active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "sales",
        round_dec(ratio(F.col("active_customers"), F.col("cohort_size"), COUNT_WORK) * 100, 1).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + EXTRACT_CTE + """,
won AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM extract GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM won GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, order_date)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(sales_amount) AS sales,
       round(100.0 * count(DISTINCT customer_id) / any_value(cohort_size), 1) AS retention
FROM extract JOIN won USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
