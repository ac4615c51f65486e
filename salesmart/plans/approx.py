"""Approximate aggregates for fast dashboard refreshes.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``).  Both merge
partial sketches across partitions, so memory per group is fixed no matter
how many rows a group holds - a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (current.where(F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))


def approx_orders_by_state_year(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (current.where(F.col("order_date").isNotNull())
            .groupBy("state", F.year("order_date").cast("int").alias("year"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")))


def approx_profit_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("profit", [0.1, 0.5, 0.9], accuracy)
    g = (current.where(F.col("profit").isNotNull()).groupBy("category")
         .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("__q")))
    return g.select("category", "lines", *[F.col("__q")[i].cast("decimal(18,4)").alias(n)
                                           for i, n in enumerate(("p10", "p50", "p90"))])
