"""Data-quality audits and the warehouse quality gate.

Audits return small tables of findings; none of them collects rows to the
driver.  Each audit is one aggregation pass (plus one keyed shuffle where a
key's repeats must be counted).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import round_dec, to_dec
from salesmart.plans.dimensions import GEOGRAPHY_COLUMNS, distinct_non_null
from salesmart.plans.facts import EXTRACT_CTE, LOADABLE_LINES_CTE, Star
from salesmart.plans.staging import CURRENT_LINES_CTE
from salesmart.schemas import NARROW_AMOUNT_LIMIT, ORDER_LINE_COLUMNS, STAGING_COLUMNS, TEXT_LIMITS


def null_geography_audit(current: DataFrame) -> DataFrame:
    """Distinct places lacking a country, city or postal code (run before repair)."""
    missing = F.col("country").isNull() | F.col("city").isNull() | F.col("postal_code").isNull()
    return current.where(missing).select(*GEOGRAPHY_COLUMNS).distinct()


def not_null_audit(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every staging column, zero counts included."""
    cols = columns or STAGING_COLUMNS
    wide = current.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count"))


def primary_key_audit(order_lines: DataFrame, key: str = "row_id") -> DataFrame:
    """Keys occurring in more than one row: all copies, and distinct versions among them.

    Copies are first folded per distinct row (partial aggregation collapses
    them before the shuffle, so a huge group of copies costs one row per map
    task); only the distinct versions are then counted per key.
    """
    cols = ORDER_LINE_COLUMNS
    per_version = order_lines.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_version.groupBy(key).agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1).select(
        key, F.col("copies").cast("bigint"), F.col("versions").cast("bigint"))


STAGING_TEXT_LIMITS = {c: TEXT_LIMITS[c] for c in STAGING_COLUMNS if c in TEXT_LIMITS}


def type_bounds_audit(current: DataFrame) -> DataFrame:
    """Values that would not fit the warehouse types: long text, amounts beyond the narrow range."""
    text = [F.count_if(F.length(c) > n).alias(c) for c, n in STAGING_TEXT_LIMITS.items()]
    money = [F.count_if(F.abs(c) >= NARROW_AMOUNT_LIMIT).alias(c) for c in ("sales", "profit")]
    wide = current.agg(*text, *money)
    names = list(STAGING_TEXT_LIMITS) + ["sales", "profit"]
    limits = {**STAGING_TEXT_LIMITS, "sales": NARROW_AMOUNT_LIMIT, "profit": NARROW_AMOUNT_LIMIT}
    long_form = wide.unpivot([], names, "column_name", "violations")
    limit_expr = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(limits[c]))])
    return long_form.select("column_name", limit_expr[F.col("column_name")].cast("int").alias("limit_value"),
                            F.col("violations").cast("bigint").alias("violations"))


def variants_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keys carrying two or more distinct non-NULL descriptions, with how many.

    Descriptions are de-duplicated first (partial aggregation folds a hot
    key's many lines into a few rows per map task), then counted per key.
    """
    described = distinct_non_null(df, cols)
    per_key = described.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("variants") >= 2).select(key, F.col("variants").cast("bigint"))


def conflicting_product_ids(current: DataFrame) -> DataFrame:
    return variants_per_key(current, "product_id", ["product_id", "product_name", "category", "subcategory"])


def conflicting_customer_ids(current: DataFrame) -> DataFrame:
    return variants_per_key(current, "customer_id", ["customer_id", "customer_name", "segment"])


def region_manager_coverage(current: DataFrame, region_managers: DataFrame) -> DataFrame:
    """Per region: distinct managers and current lines, regions of either side included."""
    managers = (region_managers.where(F.col("region").isNotNull())
                .groupBy("region").agg(F.count_distinct("person").alias("managers")))
    lines = current.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
    both = lines.join(managers, lines["region"].eqNullSafe(managers["region"]), "full")
    return both.select(
        F.coalesce(lines["region"], managers["region"]).alias("region"),
        F.coalesce(F.col("managers"), F.lit(0)).cast("bigint").alias("managers"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def row_reconciliation(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Current staging lines against fact rows, as one row."""
    s = current.agg(F.count(F.lit(1)).alias("staging_rows"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return s.crossJoin(f).select("staging_rows", "fact_rows",
                                 (F.col("staging_rows") == F.col("fact_rows")).alias("matches"))


def yearly_totals_iso(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact profit and sales per ISO week-numbering year of the order date."""
    # The calendar's size is fixed by its date bounds (about 11,000 days), not by the data.
    cal = F.broadcast(calendar.select(F.col("date_id").alias("order_date_id"), "year"))
    return (fact.join(cal, "order_date_id").groupBy("year")
            .agg(round_dec(F.sum("profit"), 1).alias("profit"),
                 round_dec(F.sum("sales_amount"), 1).alias("sales")))


def layer_totals(current: DataFrame, fact: DataFrame, extract: DataFrame) -> DataFrame:
    """Line counts and exact sales and profit totals of staging, fact and extract."""
    def totals(df: DataFrame, layer: str, sales: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("lines"), to_dec(F.sum(sales), 4).alias("sales"),
                      to_dec(F.sum("profit"), 4).alias("profit")).select(
            F.lit(layer).alias("layer"), "lines", "sales", "profit")
    return (totals(current, "staging", "sales")
            .unionByName(totals(fact, "fact", "sales_amount"))
            .unionByName(totals(extract, "extract", "sales_amount")))


# Columns whose length the gate checks, by warehouse table.
GATE_LENGTH_COLUMNS = {
    "customer_dim": ["customer_id", "customer_name", "segment"],
    "product_dim": ["product_id", "product_name", "category", "subcategory"],
    "geography_dim": ["country", "city", "state", "postal_code", "region", "manager_name"],
    "shipping_dim": ["ship_mode"],
    "calendar_dim": ["year_month", "week_day"],
}
GATE_RANGE_COLUMNS = {"sales_fact": ["sales_amount", "profit"]}
GATE_CHECKS = ("primary_key", "max_length", "numeric_range")


def quality_gate(star: Star) -> DataFrame:
    """One row per check of the built star: key uniqueness, text lengths, numeric ranges.

    All checks of a table are counted per key, then summed, so that each table is computed once.
    """
    parts = []
    for table, df in star.tables().items():
        first = df.columns[0]
        checks = {f"max_length:{c}": F.count_if(F.length(c) > TEXT_LIMITS[c]) for c in GATE_LENGTH_COLUMNS.get(table, [])}
        checks |= {f"numeric_range:{c}": F.count_if(F.abs(c) >= NARROW_AMOUNT_LIMIT)
                   for c in GATE_RANGE_COLUMNS.get(table, [])}
        per_key = df.groupBy(first).agg(F.count(F.lit(1)).alias("__n"), *[n.alias(name) for name, n in checks.items()])
        violations = {f"primary_key:{first}": F.when(F.col("__n") > 1, F.col("__n"))} | {
            name: F.col(f"`{name}`") for name in checks}
        wide = per_key.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in violations.items()])
        long_form = wide.unpivot([], [f"`{name}`" for name in violations], "__check", "violations")
        parts.append(long_form.select(
            F.lit(table).alias("table_name"),
            F.split_part(F.col("__check"), F.lit(":"), F.lit(2)).alias("column_name"),
            F.split_part(F.col("__check"), F.lit(":"), F.lit(1)).alias("check_name"),
            "violations"))
    gate = reduce(DataFrame.unionByName, parts)
    return gate.select("table_name", "column_name", "check_name",
                       F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def blocking_failures(gate: DataFrame, blocking: tuple[str, ...] = GATE_CHECKS) -> int:
    """Number of failed checks among the ``blocking`` kinds (a tiny aggregate)."""
    row = gate.where(F.col("check_name").isin(list(blocking)) & ~F.col("passed")).agg(
        F.count(F.lit(1)).alias("n")).first()
    return int(row["n"])


# DuckDB statements of the audits over the current lines.
NULL_GEOGRAPHY_AUDIT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT DISTINCT country, city, state, postal_code, region FROM current_lines
WHERE country IS NULL OR city IS NULL OR postal_code IS NULL
"""

NOT_NULL_AUDIT_SQL = "WITH " + CURRENT_LINES_CTE + ",\nw AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in STAGING_COLUMNS) + """ FROM current_lines)
UNPIVOT w ON """ + ", ".join(STAGING_COLUMNS) + " INTO NAME column_name VALUE null_count"

PRIMARY_KEY_AUDIT_SQL = """
SELECT row_id, count(*) AS copies, count(DISTINCT o) AS versions
FROM (SELECT row_id, o FROM order_lines o)
GROUP BY row_id HAVING count(*) > 1
"""

TYPE_BOUNDS_AUDIT_SQL = "WITH " + CURRENT_LINES_CTE + ",\nw AS (SELECT " + ", ".join(
    [f"count(*) FILTER (WHERE length({c}) > {n}) AS {c}" for c, n in STAGING_TEXT_LIMITS.items()]
    + [f"count(*) FILTER (WHERE abs({c}) >= {NARROW_AMOUNT_LIMIT}) AS {c}" for c in ("sales", "profit")]
) + """ FROM current_lines),
u AS (UNPIVOT w ON """ + ", ".join(list(STAGING_TEXT_LIMITS) + ["sales", "profit"]) + """
      INTO NAME column_name VALUE violations)
SELECT column_name, CASE column_name """ + " ".join(
    f"WHEN '{c}' THEN {n}" for c, n in {**STAGING_TEXT_LIMITS, "sales": NARROW_AMOUNT_LIMIT,
                                         "profit": NARROW_AMOUNT_LIMIT}.items()) + """ END AS limit_value, violations
FROM u
"""

CONFLICTING_PRODUCT_IDS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT product_id, count(*) AS variants FROM (
    SELECT DISTINCT product_id, product_name, category, subcategory FROM current_lines
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL
) GROUP BY product_id HAVING count(*) >= 2
"""

CONFLICTING_CUSTOMER_IDS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT customer_id, count(*) AS variants FROM (
    SELECT DISTINCT customer_id, customer_name, segment FROM current_lines
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
) GROUP BY customer_id HAVING count(*) >= 2
"""

REGION_MANAGER_COVERAGE_SQL = "WITH " + CURRENT_LINES_CTE + """,
m AS (SELECT region, count(DISTINCT person) AS managers FROM region_managers GROUP BY region),
l AS (SELECT region, count(*) AS lines FROM current_lines GROUP BY region)
SELECT coalesce(l.region, m.region) AS region, coalesce(m.managers, 0) AS managers, coalesce(l.lines, 0) AS lines
FROM l FULL JOIN m ON l.region = m.region
"""

ROW_RECONCILIATION_SQL = "WITH " + LOADABLE_LINES_CTE + """
SELECT (SELECT count(*) FROM current_lines) AS staging_rows, (SELECT count(*) FROM loadable) AS fact_rows,
       (SELECT count(*) FROM current_lines) = (SELECT count(*) FROM loadable) AS matches
"""

YEARLY_TOTALS_ISO_SQL = "WITH " + LOADABLE_LINES_CTE + """
SELECT isoyear(order_date)::INTEGER AS year, round(sum(profit), 1) AS profit, round(sum(sales), 1) AS sales
FROM loadable WHERE order_date BETWEEN DATE '2000-01-01' AND DATE '2030-01-01'
GROUP BY 1
"""

LAYER_TOTALS_RECONCILIATION_SQL = "WITH " + EXTRACT_CTE + """
SELECT 'staging' AS layer, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit FROM current_lines
UNION ALL SELECT 'fact', count(*), sum(sales), sum(profit) FROM loadable
UNION ALL SELECT 'extract', count(*), sum(sales_amount), sum(profit) FROM extract
"""


def table_preview(df: DataFrame, order_by: list[str] | None = None, with_count: bool = True) -> DataFrame:
    """A loaded table, optionally sorted, with the table's row count on every row.

    The count is a one-row aggregate broadcast to every task; an unpartitioned
    ``count(*) OVER ()`` would pull all rows into one partition instead.
    """
    out = df
    if with_count:
        total = df.agg(F.count(F.lit(1)).alias("row_count"))
        out = out.crossJoin(F.broadcast(total))
    if order_by:
        out = out.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return out


def anomaly_checks() -> dict:
    """Plausibility checks on the current lines: name -> condition.  NULLs never count."""
    return {
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
        "negative_quantity": F.col("quantity") < 0,
        "order_before_calendar": F.col("order_date") < F.lit("2000-01-01").cast("date"),
        "discount_outside_0_to_0.8": (F.col("discount") < 0) | (F.col("discount") > F.lit(0.8)),
        "sales_at_or_over_100000": F.abs(F.col("sales")) >= NARROW_AMOUNT_LIMIT,
        "ship_mode_padded_or_cased": F.col("ship_mode") != F.initcap(F.trim(F.col("ship_mode"))),
        "customer_name_padded": F.col("customer_name") != F.trim(F.col("customer_name")),
        "missing_postal_code": F.col("postal_code").isNull() & F.col("city").isNotNull(),
    }


def value_anomaly_audit(current: DataFrame) -> DataFrame:
    """How many current lines carry each kind of implausible value, in one pass."""
    checks = anomaly_checks()
    wide = current.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    names = [f"`{n}`" for n in checks]
    return wide.unpivot([], names, "check_name", "violations").select(
        "check_name", F.col("violations").cast("bigint").alias("violations"))


VALUE_ANOMALY_AUDIT_SQL = "WITH " + CURRENT_LINES_CTE + """,
w AS (SELECT
    count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order,
    count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
    count(*) FILTER (WHERE order_date < DATE '2000-01-01') AS order_before_calendar,
    count(*) FILTER (WHERE discount < 0 OR discount > 0.8) AS "discount_outside_0_to_0.8",
    count(*) FILTER (WHERE abs(sales) >= 100000) AS sales_at_or_over_100000,
    count(*) FILTER (WHERE ship_mode <> (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ')
                                        FROM (SELECT unnest(string_split(trim(ship_mode), ' ')) AS w))) AS ship_mode_padded_or_cased,
    count(*) FILTER (WHERE customer_name <> trim(customer_name)) AS customer_name_padded,
    count(*) FILTER (WHERE postal_code IS NULL AND city IS NOT NULL) AS missing_postal_code
  FROM current_lines)
UNPIVOT w ON COLUMNS(*) INTO NAME check_name VALUE violations
"""
