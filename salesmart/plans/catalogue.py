"""Repair of the product catalogue and what is bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import to_dec
from salesmart.operators.materialise import materialise
from salesmart.plans.dimensions import PRODUCT_COLUMNS
from salesmart.plans.staging import CURRENT_LINES_CTE


def clean_spaces(text: Column) -> Column:
    """``text`` without outer spaces and with single spaces inside."""
    return F.trim(F.regexp_replace(text, " +", " "))


def product_id_repair(lines: DataFrame) -> DataFrame:
    """One row per real product: spellings of a name merged, products that share an id numbered.

    ``product_id`` and ``variant_no`` together name a product; variant 1 has the
    most lines.  Lines are counted before products of an id meet, so a popular
    id is no burden.
    """
    named = lines.select(*PRODUCT_COLUMNS).dropna().groupBy(*PRODUCT_COLUMNS).count()
    merged = named.groupBy("product_id", clean_spaces(F.col("product_name")).alias("product_name"), "category",
                           "subcategory").agg(F.count(F.lit(1)).alias("spellings"), F.sum("count").alias("lines"))
    most_lines = Window.partitionBy("product_id").orderBy(F.desc("lines"), "product_name", "category", "subcategory")
    return merged.select("product_id", F.row_number().over(most_lines).alias("variant_no"), "product_name", "category",
                         "subcategory", "spellings", "lines")


def subcategory_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of subcategories that orders hold together, and how much more often than by chance.

    Each order is one set of subcategories, so the number of its lines does not matter.
    """
    orders = (lines.where("order_id is not null and subcategory is not null").groupBy("order_id")
              .agg(F.sort_array(F.collect_set("subcategory")).alias("held")))
    # A subcategory paired with itself counts its orders, an empty pair counts all orders.
    pairs = F.flatten(F.transform("held", lambda a: F.transform(
        F.filter("held", lambda b: b >= a), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    everything = F.array(F.struct(F.lit(None).cast("string").alias("first"), F.lit(None).cast("string").alias("second")))
    counts = materialise(orders.select(F.inline(F.concat(pairs, everything))).groupBy("first", "second").count(),
                         "subcategory-pairs")
    single = counts.where("first = second")
    total = counts.agg(F.max(F.when(F.col("first").isNull(), F.col("count")))).first()[0]
    together = (counts.where("first < second").withColumnRenamed("count", "orders_together")
                .join(single.select("first", F.col("count").alias("first_orders")), "first")
                .join(single.select("second", F.col("count").alias("second_orders")), "second")
                .withColumn("n", F.lit(total).cast("long")))
    # Rounded half up in whole numbers, which stay exact however many orders there are.
    lift = F.expr("""((20000 * (cast(orders_together as decimal(15)) * cast(n as decimal(15)))
                       + cast(first_orders as decimal(15)) * cast(second_orders as decimal(15)))
                      div (2 * (cast(first_orders as decimal(15)) * cast(second_orders as decimal(15)))))""")
    return together.select(F.col("first").alias("first_subcategory"), F.col("second").alias("second_subcategory"),
                           "orders_together", "first_orders", "second_orders",
                           to_dec(lift.cast("decimal(20)") / 10000, 4).alias("lift"))


PRODUCT_ID_REPAIR_SQL = "WITH " + CURRENT_LINES_CTE + """,
clean AS (
    SELECT product_id, product_name AS original, trim(regexp_replace(product_name, ' +', ' ', 'g'), ' ') AS product_name,
           category, subcategory
    FROM current_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL
),
merged AS (
    SELECT product_id, product_name, category, subcategory, count(DISTINCT original) AS spellings, count(*) AS lines
    FROM clean GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY lines DESC, product_name, category, subcategory) AS variant_no
FROM merged
"""

SUBCATEGORY_AFFINITY_SQL = "WITH " + CURRENT_LINES_CTE + """,
held AS (SELECT DISTINCT order_id, subcategory FROM current_lines WHERE order_id IS NOT NULL AND subcategory IS NOT NULL),
single AS (SELECT subcategory, count(*) AS n FROM held GROUP BY 1),
pairs AS (
    SELECT a.subcategory AS first_subcategory, b.subcategory AS second_subcategory, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.subcategory < b.subcategory GROUP BY 1, 2
)
SELECT pairs.*, f.n AS first_orders, s.n AS second_orders,
       round(orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (f.n * s.n), 4) AS lift
FROM pairs JOIN single f ON f.subcategory = first_subcategory JOIN single s ON s.subcategory = second_subcategory
"""
