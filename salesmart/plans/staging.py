"""Staging: current order lines, postal repair, return status, manager lookup.

Every warehouse table and report starts from the *current lines*: per
``row_id`` the latest delivered version, with keys whose latest versions
disagree quarantined (see :mod:`salesmart.operators.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_first
from salesmart.operators.versions import Versions, latest_versions
from salesmart.schemas import ORDER_LINE_COLUMNS

# DuckDB statement of the current lines, used by the SQL checks of every job.
CURRENT_LINES_CTE = """
current_lines AS (
    WITH uniq AS (SELECT DISTINCT * FROM order_lines),
    ranked AS (
        SELECT *, max(loaded_at) OVER (PARTITION BY row_id) AS latest FROM uniq
    ),
    top AS (SELECT * EXCLUDE (latest) FROM ranked WHERE loaded_at = latest),
    single AS (SELECT row_id FROM top GROUP BY row_id HAVING count(*) = 1)
    SELECT top.* FROM top SEMI JOIN single USING (row_id)
)"""

STAGING_LATEST_VERSIONS_SQL = "WITH " + CURRENT_LINES_CTE + "\nSELECT * FROM current_lines"


def staging_versions(order_lines: DataFrame, columns: list[str] | None = None) -> Versions:
    """Current lines plus the quarantine of conflicting row ids.

    ``columns`` names those that the caller needs beside ``row_id``; only they are read for most lines.
    """
    return latest_versions(order_lines.select(*ORDER_LINE_COLUMNS), columns=columns)


def is_yes(flag) -> F.Column:
    """Return-notice flag test: 'yes' ignoring case and surrounding spaces."""
    return F.lower(F.trim(flag)) == F.lit("yes")


def returned_order_ids(returned_orders: DataFrame) -> DataFrame:
    """Distinct order ids with at least one 'yes' notice (partial aggregation folds repeats)."""
    return (returned_orders
            .where(F.col("order_id").isNotNull() & is_yes(F.col("returned")))
            .select("order_id").distinct())


def order_return_status(current: DataFrame, returned_orders: DataFrame) -> DataFrame:
    """One row per distinct order id of the current lines with its returned flag."""
    orders = current.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    flagged = returned_order_ids(returned_orders).withColumn("returned", F.lit(True))
    return (orders.join(flagged, "order_id", "left")
            .select("order_id", F.coalesce(F.col("returned"), F.lit(False)).alias("returned")))


ORDER_RETURN_STATUS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT o.order_id,
       EXISTS (SELECT 1 FROM returned_orders r
               WHERE r.order_id = o.order_id AND lower(trim(r.returned)) = 'yes') AS returned
FROM (SELECT DISTINCT order_id FROM current_lines WHERE order_id IS NOT NULL) o
"""


def repair_postal_codes(lines: DataFrame, postal_fixes: DataFrame) -> DataFrame:
    """Fill NULL postal codes from (city, state) rules; other codes are kept.

    Rules are one per (city, state).  Matching is exact text, case and spaces
    included.  The repair is idempotent.
    """
    rules = (postal_fixes.where(F.col("city").isNotNull() & F.col("state").isNotNull())
             .groupBy("city", "state").agg(F.min("postal_code").alias("__fix")))
    cols = [F.coalesce(F.col("postal_code"), F.col("__fix")).alias("postal_code") if c == "postal_code"
            else F.col(c) for c in lines.columns]
    return lines.join(rules, ["city", "state"], "left").select(*cols)


STAGING_POSTAL_REPAIR_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT c.row_id, c.city, c.state, coalesce(c.postal_code, f.postal_code) AS postal_code
FROM current_lines c
LEFT JOIN (SELECT DISTINCT city, state, postal_code FROM postal_fixes) f
  ON c.city = f.city AND c.state = f.state
"""


def manager_lookup(current: DataFrame, region_managers: DataFrame) -> DataFrame:
    """Each current line with the first (code-point order) manager of its region."""
    looked = lookup_first(current.select("row_id", "region"), region_managers,
                          "region", "person", "manager_name")
    return looked.select("row_id", "region", "manager_name")


MANAGER_LOOKUP_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT c.row_id, c.region, m.manager_name
FROM current_lines c
LEFT JOIN (SELECT region, min(person) AS manager_name FROM region_managers GROUP BY region) m
  ON c.region = m.region
"""


STAGING_QUARANTINE_SQL = """
WITH uniq AS (SELECT DISTINCT * FROM order_lines),
ranked AS (SELECT *, max(loaded_at) OVER (PARTITION BY row_id) AS latest FROM uniq),
conflicted AS (SELECT row_id FROM ranked WHERE loaded_at = latest GROUP BY row_id HAVING count(*) > 1)
SELECT o.* FROM order_lines o SEMI JOIN conflicted USING (row_id)
"""
