"""Further analyses of the current lines: returns, shipping, customers, discounts, managers.

Each is one grouped aggregation (plus a join to a small or keyed side);
every comparison of text is exact, NULL keys form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import COUNT_WORK, margin_pct, ratio, round_dec, to_dec
from salesmart.plans.facts import EXTRACT_CTE
from salesmart.plans.reports import distinct_managers
from salesmart.plans.staging import CURRENT_LINES_CTE, returned_order_ids


def _with_returned(current: DataFrame, returned_orders: DataFrame) -> DataFrame:
    flagged = returned_order_ids(returned_orders).withColumn("__ret", F.lit(True))
    return current.join(flagged, "order_id", "left").withColumn(
        "is_returned", F.coalesce(F.col("__ret"), F.lit(False))).drop("__ret")


def return_rate_by_category(current: DataFrame, returned_orders: DataFrame) -> DataFrame:
    """Share of lines and sales lost to returns per category and year."""
    lines = _with_returned(current.where(F.col("order_date").isNotNull()), returned_orders)
    ret = F.col("is_returned")
    g = lines.groupBy("category", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ret).alias("returned_lines"),
        F.coalesce(F.sum(F.when(ret, F.col("sales"))), F.lit(0)).alias("returned_sales"))
    return g.select(
        "category", F.col("year").cast("int"), F.col("lines").cast("bigint"),
        F.col("returned_lines").cast("bigint"), to_dec(F.col("returned_sales"), 4).alias("returned_sales"),
        round_dec(ratio(F.col("returned_lines"), F.col("lines"), COUNT_WORK, COUNT_WORK), 4).alias("return_rate"))


def shipping_delay_by_mode(current: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, early shipments included."""
    dated = current.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    g = dated.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(delay).alias("__s"), F.max(delay).alias("max_days"),
        F.count_if(delay < 0).alias("early_lines"))
    return g.select("ship_mode", F.col("lines").cast("bigint"),
                    round_dec(ratio(F.col("__s"), F.col("lines"), COUNT_WORK, COUNT_WORK), 2).alias("mean_days"),
                    F.col("max_days").cast("int"), F.col("early_lines").cast("bigint"))


def customer_lifetime_summary(current: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines, sales and profit."""
    return (current.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        to_dec(F.sum("sales"), 4).alias("sales"), to_dec(F.sum("profit"), 4).alias("profit")))


def discount_band_profitability(current: DataFrame) -> DataFrame:
    """Lines, sales, profit and margin per discount level (NULL discount a level of its own)."""
    g = current.groupBy("discount").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("s"),
                                        F.sum("profit").alias("p"))
    return g.select("discount", F.col("lines").cast("bigint"), to_dec(F.col("s"), 4).alias("sales"),
                    to_dec(F.col("p"), 4).alias("profit"),
                    round_dec(margin_pct(F.col("p"), F.col("s")), 1).alias("profit_margin"))


def regional_manager_scorecard(current: DataFrame, region_managers: DataFrame,
                               returned_orders: DataFrame) -> DataFrame:
    """Per manager, over the regions they manage: sales, profit, margin, orders, returned sales.

    Lines are folded per (region, order) before anything is joined, so lines
    without an order id become one row per region.  There are few regions, so
    orders must not be shuffled on them: the assignments, a handful of rows by
    their nature, go to the orders instead.  Managers without lines are added
    at the end.
    """
    managers = distinct_managers(region_managers)
    per_order = current.where(F.col("region").isNotNull()).groupBy("region", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    per_order = _with_returned(per_order, returned_orders)
    measured = per_order.join(F.broadcast(managers), "region").groupBy("person").agg(
        F.sum("lines").alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum(F.when(F.col("is_returned"), F.col("sales"))).alias("returned_sales"))
    measures = ["lines", "orders", "sales", "profit", "returned_sales"]
    everyone = managers.groupBy("person").agg(F.count("region").alias("regions")).withColumnRenamed("person", "manager")
    g = everyone.join(measured, F.col("manager").eqNullSafe(F.col("person")), "left").select(
        F.col("manager").alias("person"), "regions", *[F.coalesce(c, F.lit(0)).alias(c) for c in measures])
    return g.select("person", F.col("regions").cast("bigint"), F.col("lines").cast("bigint"),
                    F.col("orders").cast("bigint"), to_dec(F.col("sales"), 4).alias("sales"),
                    to_dec(F.col("profit"), 4).alias("profit"),
                    to_dec(F.col("returned_sales"), 4).alias("returned_sales"),
                    round_dec(margin_pct(F.col("profit"), F.col("sales")), 1).alias("profit_margin"))


def segment_share_by_year(extract: DataFrame) -> DataFrame:
    """Each segment's sales, profit and orders per year, with its percentage of the year's total.

    An order with lines in two segments counts in both, but once in the year's orders.
    """
    totals = extract.withColumn("year", F.year("order_date")).groupingSets(
        [["year", "segment"], ["year"]], "year", "segment").agg(
        F.sum("sales_amount").alias("sales"), F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"), F.grouping("segment").alias("is_total"))
    # A year has one row per segment and one for its total.
    in_year = Window.partitionBy("year")
    shares = totals.select("*", *[F.max(F.when(F.col("is_total") == 1, F.col(c))).over(in_year).alias(f"year_{c}")
                                  for c in ("sales", "profit", "orders")]).where("is_total = 0")
    return shares.select(
        "year", "segment", to_dec(F.col("sales"), 4).alias("sales"), to_dec(F.col("profit"), 4).alias("profit"), "orders",
        *[round_dec(margin_pct(F.col(c), F.col(f"year_{c}")), 1).alias(f"{c}_share") for c in ("sales", "profit")],
        round_dec(ratio(F.col("orders") * 100, F.col("year_orders"), COUNT_WORK, COUNT_WORK), 1).alias("orders_share"))


# DuckDB statements of the same analyses.
SEGMENT_SHARE_BY_YEAR_SQL = "WITH " + EXTRACT_CTE + """,
y AS (SELECT year(order_date) AS year, sum(sales_amount) AS s, sum(profit) AS p, count(DISTINCT order_id) AS o
      FROM extract GROUP BY 1),
g AS (SELECT year(order_date) AS year, segment, sum(sales_amount) AS sales, sum(profit) AS profit,
             count(DISTINCT order_id) AS orders FROM extract GROUP BY 1, 2)
SELECT g.*, round(100.0 * sales / nullif(s, 0), 1) AS sales_share, round(100.0 * profit / nullif(p, 0), 1) AS profit_share,
       round(100.0 * orders / o, 1) AS orders_share
FROM g JOIN y USING (year)
"""

_RETURNED_IDS = """returned_ids AS (
    SELECT DISTINCT order_id FROM returned_orders
    WHERE order_id IS NOT NULL AND lower(trim(returned)) = 'yes'
)"""

RETURN_RATE_BY_CATEGORY_SQL = "WITH " + CURRENT_LINES_CTE + ",\n" + _RETURNED_IDS + """
SELECT c.category, year(c.order_date)::INTEGER AS year, count(*) AS lines,
       count(*) FILTER (WHERE r.order_id IS NOT NULL) AS returned_lines,
       coalesce(sum(c.sales) FILTER (WHERE r.order_id IS NOT NULL), 0) AS returned_sales,
       round(count(*) FILTER (WHERE r.order_id IS NOT NULL) / count(*), 4) AS return_rate
FROM current_lines c LEFT JOIN returned_ids r ON c.order_id = r.order_id
WHERE c.order_date IS NOT NULL
GROUP BY 1, 2
"""

SHIPPING_DELAY_BY_MODE_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT ship_mode, count(*) AS lines, round(avg(ship_date - order_date), 2) AS mean_days,
       max(ship_date - order_date)::INTEGER AS max_days, count(*) FILTER (WHERE ship_date < order_date) AS early_lines
FROM current_lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ship_mode
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit
FROM current_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DISCOUNT_BAND_PROFITABILITY_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT discount, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit,
       round(CASE WHEN sum(sales) <> 0 THEN 100.0 * sum(profit) / sum(sales) END, 1) AS profit_margin
FROM current_lines GROUP BY discount
"""

REGIONAL_MANAGER_SCORECARD_SQL = "WITH " + CURRENT_LINES_CTE + ",\n" + _RETURNED_IDS + """,
m AS (SELECT DISTINCT person, region FROM region_managers),
l AS (SELECT c.*, r.order_id IS NOT NULL AS ret FROM current_lines c LEFT JOIN returned_ids r USING (order_id))
SELECT m.person, count(DISTINCT m.region) AS regions, count(l.row_id) AS lines, count(DISTINCT l.order_id) AS orders,
       coalesce(sum(l.sales), 0) AS sales, coalesce(sum(l.profit), 0) AS profit,
       coalesce(sum(l.sales) FILTER (WHERE l.ret), 0) AS returned_sales,
       round(CASE WHEN coalesce(sum(l.sales), 0) <> 0 THEN 100.0 * sum(l.profit) / sum(l.sales) END, 1) AS profit_margin
FROM m LEFT JOIN l ON l.region = m.region
GROUP BY m.person
"""
