"""Star-schema dimensions built from the repaired current lines.

Each dimension is the distinct non-NULL combination of its natural columns,
text compared exactly (case and spaces matter), numbered with a surrogate key
in natural-key order, so a rebuild on the same input reproduces every key.
Distinct values are found with partial aggregation, so only one row per value
and partition crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, day_of_week_sunday0, iso_week, iso_year, year_month
from salesmart.operators.keys import with_surrogate_key
from salesmart.plans.staging import CURRENT_LINES_CTE

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-01-01"

GEOGRAPHY_COLUMNS = ["country", "city", "state", "postal_code", "region"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory"]


def distinct_non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` where none is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).select(*cols).distinct()


def calendar_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``date_id`` is the yyyyMMdd key, ``year`` the ISO week-numbering year,
    ``week`` the ISO week, ``week_day`` the day digit as text (Sunday = 0).
    Rows come from a distributed range, not a driver-side list.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(0, days + 1).select(d.alias("date"))
    return base.select(
        date_key(F.col("date")).alias("date_id"),
        "date",
        iso_year(F.col("date")).alias("year"),
        year_month(F.col("date")).alias("year_month"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        iso_week(F.col("date")).alias("week"),
        day_of_week_sunday0(F.col("date")).cast("string").alias("week_day"),
    )


def geography_dim(repaired: DataFrame, region_managers: DataFrame) -> DataFrame:
    """Distinct complete places, one row per place and manager of its region."""
    places = distinct_non_null(repaired, GEOGRAPHY_COLUMNS)
    managers = region_managers.select(F.col("person").alias("manager_name"), "region").distinct()
    paired = places.join(managers, "region").select(*GEOGRAPHY_COLUMNS, "manager_name")
    return with_surrogate_key(paired, "geo_id", order_by=GEOGRAPHY_COLUMNS + ["manager_name"])


def shipping_dim(current: DataFrame) -> DataFrame:
    return with_surrogate_key(distinct_non_null(current, ["ship_mode"]), "ship_id", order_by=["ship_mode"])


def customer_dim(current: DataFrame) -> DataFrame:
    return with_surrogate_key(distinct_non_null(current, CUSTOMER_COLUMNS), "cust_id", order_by=CUSTOMER_COLUMNS)


def product_dim(current: DataFrame) -> DataFrame:
    return with_surrogate_key(distinct_non_null(current, PRODUCT_COLUMNS), "prod_id", order_by=PRODUCT_COLUMNS)


def discount_dim(current: DataFrame) -> DataFrame:
    values = distinct_non_null(current, ["discount"]).select(F.col("discount").alias("discount_percent"))
    keyed = with_surrogate_key(values, "discount_id", order_by=["discount_percent"])
    return keyed.select("discount_id", "discount_percent", F.lit(None).cast("string").alias("discount_descr"))


def order_status_dim(spark: SparkSession) -> DataFrame:
    """Fixed status rows: 1 = returned, 2 = not returned."""
    return spark.createDataFrame([(1, True), (2, False)], "status_id int, returned boolean")


def _distinct_sql(cols: list[str]) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return "WITH " + CURRENT_LINES_CTE + f"\nSELECT DISTINCT {', '.join(cols)} FROM current_lines WHERE {cond}"


# DuckDB statements of the dimensions' natural columns (keys are arbitrary 1..n).
SHIPPING_DIM_SQL = _distinct_sql(["ship_mode"])
CUSTOMER_DIM_SQL = _distinct_sql(CUSTOMER_COLUMNS)
PRODUCT_DIM_SQL = _distinct_sql(PRODUCT_COLUMNS)
DISCOUNT_DIM_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT DISTINCT discount AS discount_percent, NULL::VARCHAR AS discount_descr
FROM current_lines WHERE discount IS NOT NULL
"""
GEOGRAPHY_DIM_SQL = "WITH " + CURRENT_LINES_CTE + """,
repaired AS (
    SELECT c.country, c.city, c.state, coalesce(c.postal_code, f.postal_code) AS postal_code, c.region
    FROM current_lines c
    LEFT JOIN (SELECT DISTINCT city, state, postal_code FROM postal_fixes) f
      ON c.city = f.city AND c.state = f.state
),
places AS (
    SELECT DISTINCT * FROM repaired
    WHERE country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND postal_code IS NOT NULL AND region IS NOT NULL
)
SELECT p.*, m.person AS manager_name
FROM places p JOIN (SELECT DISTINCT person, region FROM region_managers) m ON p.region = m.region
"""
