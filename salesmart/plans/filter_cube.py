"""Monthly metrics for every combination of the dashboard's filters, prepared in advance.

A filter that is not set stands as NULL.  Sums of a combination are sums of its
parts, but distinct orders and customers are not: one order may hold several
categories.  So lines are first folded to one row per order with the filter
values it holds, then each order counts once in every combination it belongs to.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.numbers import margin_pct, ratio, round_dec, to_dec
from salesmart.plans.facts import EXTRACT_CTE

FILTERS = ["region", "segment", "category", "ship_mode"]


def _combinations(value: Column) -> Column:
    """``value`` with every choice of its filters set to NULL."""
    return F.array(*[
        F.struct(*[(value[c] if is_set else F.lit(None).cast("string")).alias(c) for c, is_set in zip(FILTERS, chosen)])
        for chosen in product([True, False], repeat=len(FILTERS))])


def dashboard_filter_cube(extract: DataFrame) -> DataFrame:
    """One row per month of order and combination of filter values that has lines."""
    lines = extract.withColumn("order_month", month_start(F.col("order_date")))
    sums = lines.groupBy("order_month", F.struct(*FILTERS).alias("held")).agg(
        F.sum("sales_amount").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        F.sum("discount_percent").alias("discount"), F.count(F.lit(1)).alias("lines"))
    parts = [sums.select("*", F.inline(_combinations(F.col("held")))).drop("held")]
    for counted, identity in (("orders", "order_id"), ("customers", "customer_id")):
        held = lines.groupBy("order_month", identity).agg(F.collect_set(F.struct(*FILTERS)).alias("held"))
        parts.append(held.select("order_month", F.lit(1).alias(counted), F.inline(
            F.array_distinct(F.flatten(F.transform("held", _combinations))))))
    # Every part fills its own measures; grouping brings them together, NULL filters included.
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = both.groupBy("order_month", *FILTERS).agg(*[
        F.sum(c).alias(c) for c in ("sales", "profit", "quantity", "orders", "customers", "discount", "lines")])
    return total.select(
        "order_month", *FILTERS, to_dec(F.col("sales"), 4).alias("sales"), to_dec(F.col("profit"), 4).alias("profit"),
        "quantity", "orders", "customers",
        round_dec(ratio(F.col("discount"), F.col("lines")) * 100, 2).alias("mean_discount"),
        round_dec(margin_pct(F.col("profit"), F.col("sales")), 1).alias("profit_margin"))


DASHBOARD_FILTER_CUBE_SQL = "WITH " + EXTRACT_CTE + """,
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM extract)
SELECT order_month, region, segment, category, ship_mode, sum(sales_amount) AS sales, sum(profit) AS profit,
       sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       round(100 * sum(discount_percent)::DOUBLE / count(*), 2) AS mean_discount,
       round(100 * sum(profit)::DOUBLE / nullif(sum(sales_amount), 0), 1) AS profit_margin
FROM dated GROUP BY order_month, CUBE (region, segment, category, ship_mode)
"""
