"""Build small input folders from Python rows (every value here is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from salesmart.schemas import INPUT_SCHEMAS, ORDER_LINE_COLUMNS

LOADED = dt.datetime(2021, 1, 5, 12, 0, 0)

BASE_LINE = {
    "order_id": "A", "order_date": dt.date(2017, 1, 1), "ship_date": dt.date(2017, 1, 3),
    "ship_mode": "Standard", "customer_id": "CU-00001", "customer_name": "Ann Example",
    "segment": "Consumer", "country": "United States", "city": "Burlington", "state": "Vermont",
    "postal_code": None, "region": "East", "product_id": "P1", "product_name": "Lamp",
    "category": "Furnishings", "subcategory": "Lamps", "sales": Decimal("100"), "quantity": 1,
    "discount": Decimal("0"), "profit": Decimal("0"), "loaded_at": LOADED,
}


def line(row_id: int, **values) -> tuple:
    d = {**BASE_LINE, "row_id": row_id, **values}
    for k in ("sales", "profit", "discount"):
        if d[k] is not None and not isinstance(d[k], Decimal):
            d[k] = Decimal(str(d[k]))
    return tuple(d[c] for c in ORDER_LINE_COLUMNS)


def write_inputs(spark: SparkSession, folder: str, order_lines=(), landing_csv=(), returned_orders=(),
                 region_managers=(), postal_fixes=()) -> str:
    tables = {"order_lines": order_lines, "landing_csv": landing_csv, "returned_orders": returned_orders,
              "region_managers": region_managers, "postal_fixes": postal_fixes}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), INPUT_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
