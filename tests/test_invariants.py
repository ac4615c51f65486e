"""Invariants: idempotent repair and merge, keys independent of partitioning."""

from __future__ import annotations

import os
from salesmart.plans.dimensions import CUSTOMER_COLUMNS
from salesmart.plans.staging import repair_postal_codes, staging_versions


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_read_catalog_tables(spark, data_dir):
    from salesmart import jobs
    folder = os.path.join(data_dir, "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS sales_inputs")
    for name in ("order_lines", "returned_orders", "region_managers", "postal_fixes", "landing_csv"):
        spark.sql(f"CREATE OR REPLACE VIEW sales_inputs.{name} AS SELECT * FROM parquet.`{folder}/{name}.parquet`")
    from_catalog = jobs.profit_by_year(spark, "sales_inputs")
    from_folder = jobs.profit_by_year(spark, folder)
    assert _same(from_catalog, from_folder)
