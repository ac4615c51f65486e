"""Sales fact and the flattened extract dashboards read.

The fact replaces each loadable current line's descriptive columns with the
keys of the dimension rows it matches on *all* their natural columns.  Lines
with a missing measure, date or natural column find no match and are left
out; the row reconciliation reports how many.  Lines are shuffled only to
dimensions too large for every executor to hold, and then without their texts.

Dashboards need the extract's rows but none of the surrogate keys;
:func:`extract_rows` gives them straight from the delivered lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, date_range_filter, key_to_date, year_month
from salesmart.operators.joins import held, lookup_first, number_rows
from salesmart.operators.materialise import materialise
from salesmart.operators.versions import latest_versions
from salesmart.plans.dimensions import (CALENDAR_END, CALENDAR_START, CUSTOMER_COLUMNS, GEOGRAPHY_COLUMNS,
                                        PRODUCT_COLUMNS)
from salesmart.plans.staging import CURRENT_LINES_CTE, repair_postal_codes, returned_order_ids
from salesmart.schemas import ORDER_LINE_COLUMNS, WIDE_EXTRACT_COLUMNS
from salesmart.sources.tables import InputTables

REQUIRED_FACT_COLUMNS = ["order_id", "order_date", "ship_date", "sales", "quantity", "profit"]

FACT_COLUMNS = ["row_id", "order_id", "order_date_id", "ship_date_id", "sales_amount", "quantity",
                "profit", "status_id", "ship_id", "geo_id", "prod_id", "cust_id", "discount_id"]


@dataclass(frozen=True)
class Star:
    """The warehouse tables."""

    calendar_dim: DataFrame
    geography_dim: DataFrame
    shipping_dim: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    discount_dim: DataFrame
    order_status_dim: DataFrame
    sales_fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def place_keys(geography: DataFrame) -> DataFrame:
    """One key per place: the row whose manager name is first in code-point order."""
    return (geography.groupBy(*GEOGRAPHY_COLUMNS)
            .agg(F.min(F.struct("manager_name", "geo_id"))["geo_id"].alias("geo_id")))


def sales_fact(repaired: DataFrame, returned_orders: DataFrame, geography: DataFrame,
               shipping: DataFrame, customers: DataFrame, products: DataFrame,
               discounts: DataFrame) -> DataFrame:
    """One row per loadable current line with dimension keys, date keys and measures."""
    cond = F.lit(True)
    for c in REQUIRED_FACT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    lines = repaired.where(cond)
    returned = materialise(returned_order_ids(returned_orders), "returned-orders").withColumn("__returned", F.lit(True))
    # The largest tables come last, when the lines that may have to be shuffled to them hold keys for all other texts.
    placed = (lines
              .join(shipping, "ship_mode")
              .join(discounts.select("discount_id", F.col("discount_percent").alias("discount")), "discount")
              .join(place_keys(geography), GEOGRAPHY_COLUMNS))
    described = number_rows(number_rows(placed, products, PRODUCT_COLUMNS, "prod_id"), customers, CUSTOMER_COLUMNS, "cust_id")
    joined = described.join(held(returned), "order_id", "left")
    return joined.select(
        "row_id", "order_id",
        date_key(F.col("order_date")).alias("order_date_id"),
        date_key(F.col("ship_date")).alias("ship_date_id"),
        F.col("sales").alias("sales_amount"),
        "quantity", "profit",
        F.when(F.col("__returned"), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("status_id"),
        "ship_id", "geo_id", "prod_id", "cust_id", "discount_id",
    )


def wide_extract(star: Star) -> DataFrame:
    """Flatten the star into the 24-column dashboard dataset.

    Only orders whose date is in the calendar are kept (inner join on the
    order date key); both date keys are decoded arithmetically.
    """
    # Calendar and status have a fixed number of rows, whatever the data.
    calendar = F.broadcast(star.calendar_dim.select(F.col("date_id").alias("order_date_id"), "year_month"))
    # The largest dimension comes first: fact rows that may have to be shuffled to it hold no texts yet.
    joined = (star.sales_fact.join(held(star.customer_dim), "cust_id")
              .join(held(star.product_dim), "prod_id")
              .join(calendar, "order_date_id")
              .join(F.broadcast(star.order_status_dim), "status_id")
              .join(star.shipping_dim, "ship_id")
              .join(star.geography_dim, "geo_id")
              .join(star.discount_dim.select("discount_id", "discount_percent"), "discount_id"))
    return joined.select(
        "row_id", "order_id",
        key_to_date(F.col("order_date_id")).alias("order_date"),
        "year_month",
        key_to_date(F.col("ship_date_id")).alias("shipping_date"),
        *[c for c in WIDE_EXTRACT_COLUMNS[5:]],
    )


# Where the extract's columns come from in the order lines, if named differently there.
EXTRACT_SOURCES = {"shipping_date": "ship_date", "sales_amount": "sales", "discount_percent": "discount"}


def extract_rows(inputs: InputTables, columns: list[str] | None = None) -> DataFrame:
    """The rows of :func:`wide_extract` with the chosen ``columns``, without building the warehouse.

    A line is in the extract when all its columns are filled (the postal code
    after repair), its region has a manager and its order date is in the
    calendar.  Whether the other columns are filled is settled per delivered
    line, so only the chosen columns and those of the place are shuffled.
    """
    columns = columns or WIDE_EXTRACT_COLUMNS
    filled = F.lit(True)
    for c in [*REQUIRED_FACT_COLUMNS, "ship_mode", "discount", *GEOGRAPHY_COLUMNS, *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS]:
        if c != "postal_code":
            filled = filled & F.col(c).isNotNull()
    needed = {EXTRACT_SOURCES.get(c, c) for c in columns}
    needed |= {"order_date", "city", "state", "postal_code", "region", "filled"}
    if "returned" in columns:
        needed.add("order_id")
    lines = inputs.order_lines.select(*ORDER_LINE_COLUMNS, filled.alias("filled"))
    current = latest_versions(lines, columns=sorted(needed)).current
    in_calendar = date_range_filter(F.col("order_date"), CALENDAR_START, CALENDAR_END)
    rows = repair_postal_codes(current.where(F.col("filled") & in_calendar), inputs.postal_fixes)
    rows = lookup_first(rows.where(F.col("postal_code").isNotNull()), inputs.region_managers,
                        "region", "person", "manager_name", how="inner")
    if "returned" in columns:
        returned = returned_order_ids(inputs.returned_orders).withColumn("is_returned", F.lit(True))
        rows = rows.join(returned, "order_id", "left").withColumn("returned", F.coalesce("is_returned", F.lit(False)))
    rows = rows.withColumn("year_month", year_month(F.col("order_date")))
    return rows.select(*[F.col(EXTRACT_SOURCES.get(c, c)).alias(c) for c in columns])


# DuckDB statements.  LOADABLE_LINES_CTE gives the repaired current lines that
# match every dimension, with return status and first manager: the fact's
# content without its surrogate keys.
LOADABLE_LINES_CTE = CURRENT_LINES_CTE + """,
repaired AS (
    SELECT c.* REPLACE (coalesce(c.postal_code, f.postal_code) AS postal_code)
    FROM current_lines c
    LEFT JOIN (SELECT DISTINCT city, state, postal_code FROM postal_fixes) f
      ON c.city = f.city AND c.state = f.state
),
first_manager AS (SELECT region, min(person) AS manager_name FROM region_managers GROUP BY region),
returned_ids AS (
    SELECT DISTINCT order_id FROM returned_orders
    WHERE order_id IS NOT NULL AND lower(trim(returned)) = 'yes'
),
loadable AS (
    SELECT r.*, m.manager_name, (x.order_id IS NOT NULL) AS returned
    FROM repaired r
    JOIN first_manager m ON r.region = m.region
    LEFT JOIN returned_ids x ON r.order_id = x.order_id
    WHERE r.order_id IS NOT NULL AND r.order_date IS NOT NULL AND r.ship_date IS NOT NULL
      AND r.sales IS NOT NULL AND r.quantity IS NOT NULL AND r.profit IS NOT NULL
      AND r.ship_mode IS NOT NULL AND r.country IS NOT NULL AND r.city IS NOT NULL
      AND r.state IS NOT NULL AND r.postal_code IS NOT NULL
      AND r.product_id IS NOT NULL AND r.product_name IS NOT NULL AND r.category IS NOT NULL
      AND r.subcategory IS NOT NULL AND r.customer_id IS NOT NULL AND r.customer_name IS NOT NULL
      AND r.segment IS NOT NULL AND r.discount IS NOT NULL
)"""

SALES_FACT_MEASURES_SQL = "WITH " + LOADABLE_LINES_CTE + """
SELECT row_id, order_id,
       (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INTEGER AS order_date_id,
       (year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date))::INTEGER AS ship_date_id,
       sales AS sales_amount, quantity, profit, CASE WHEN returned THEN 1 ELSE 2 END AS status_id
FROM loadable
"""

EXTRACT_CTE = LOADABLE_LINES_CTE + """,
extract AS (
    SELECT row_id, order_id, order_date, strftime(order_date, '%Y-%m') AS year_month,
           ship_date AS shipping_date, sales AS sales_amount, quantity, profit, returned, ship_mode,
           country, city, state, postal_code, region, manager_name, product_id, product_name,
           category, subcategory, customer_id, customer_name, segment, discount AS discount_percent
    FROM loadable
    WHERE order_date BETWEEN DATE '2000-01-01' AND DATE '2030-01-01'
)"""

WIDE_EXTRACT_SQL = "WITH " + EXTRACT_CTE + "\nSELECT * FROM extract"
