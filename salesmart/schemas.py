"""Declared schemas of the input tables and the warehouse.

Nothing is inferred: readers cast to these types, so a postal code stays text
with its leading zeros and money stays an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
FRACTION = T.DecimalType(9, 4)

# The 21 business columns of a staging order line, in delivery order.
STAGING_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", FRACTION),
    T.StructField("profit", MONEY),
]
STAGING_SCHEMA = T.StructType(STAGING_FIELDS)
STAGING_COLUMNS = [f.name for f in STAGING_FIELDS]

# A delivered version of an order line: the staging columns plus load time.
ORDER_LINE_SCHEMA = T.StructType(STAGING_FIELDS + [T.StructField("loaded_at", T.TimestampType())])
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

LANDING_CSV_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RETURNED_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("returned", T.StringType()),
])

REGION_MANAGERS_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("region", T.StringType()),
])

POSTAL_FIXES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

CUSTOMER_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("registered_on", T.DateType()),
])

INPUT_SCHEMAS = {
    "order_lines": ORDER_LINE_SCHEMA,
    "landing_csv": LANDING_CSV_SCHEMA,
    "returned_orders": RETURNED_ORDERS_SCHEMA,
    "region_managers": REGION_MANAGERS_SCHEMA,
    "postal_fixes": POSTAL_FIXES_SCHEMA,
    "customer_accounts": CUSTOMER_ACCOUNTS_SCHEMA,
}

# Declared text lengths of the warehouse columns (characters).
TEXT_LIMITS = {
    "order_id": 50,
    "ship_mode": 20,
    "customer_id": 8,
    "customer_name": 50,
    "segment": 30,
    "country": 30,
    "city": 30,
    "state": 25,
    "postal_code": 10,
    "region": 20,
    "product_id": 50,
    "product_name": 130,
    "category": 20,
    "subcategory": 25,
    "manager_name": 50,
    "year_month": 20,
    "week_day": 20,
}

# Amounts must stay below this absolute value to fit the narrow numeric(9,4) columns.
NARROW_AMOUNT_LIMIT = 100000

WIDE_EXTRACT_COLUMNS = [
    "row_id", "order_id", "order_date", "year_month", "shipping_date",
    "sales_amount", "quantity", "profit", "returned", "ship_mode",
    "country", "city", "state", "postal_code", "region", "manager_name",
    "product_id", "product_name", "category", "subcategory",
    "customer_id", "customer_name", "segment", "discount_percent",
]
