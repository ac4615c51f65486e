"""Tables behind the dashboards, computed from the wide extract.

Each function takes the extract (or the current lines, where noted) and
returns a small result table; every filter is an exact text or date-range
predicate, so Catalyst can push it as far down as the plan allows.
Calendar-aligned comparisons ("same month a year earlier") go by month
numbers, never by row offsets, so a missing month cannot shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_range_filter, month_start, period_start
from salesmart.functions.metrics import EXTRACT, METRIC_WORK, STAGING, metric_aggregates, select_metrics
from salesmart.functions.numbers import percent_change, round_dec, to_dec
from salesmart.operators.materialise import materialise
from salesmart.plans.facts import EXTRACT_CTE
from salesmart.plans.staging import CURRENT_LINES_CTE


def apply_filters(df: DataFrame, filters: dict[str, list] | None) -> DataFrame:
    """AND of ``column IN (values)`` for each entry; text compared exactly."""
    for col, values in (filters or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return df


def _month_bounds(month: str) -> tuple[Column, Column]:
    start = F.lit(f"{month}-01").cast("date")
    return start, F.add_months(start, 1)


def month_vs_last_year(extract: DataFrame, month: str = "2019-11",
                       filters: dict[str, list] | None = None,
                       metrics=("sales", "profit", "orders", "customers", "margin")) -> DataFrame:
    """One month against the same month a year earlier, as absolute differences per metric."""
    df = apply_filters(extract, filters)
    cur_lo, cur_hi = _month_bounds(month)
    prev_lo, prev_hi = F.add_months(cur_lo, -12), F.add_months(cur_hi, -12)
    d = F.col("order_date")
    in_cur = (d >= cur_lo) & (d < cur_hi)
    in_prev = (d >= prev_lo) & (d < prev_hi)
    both = df.where(in_cur | in_prev)
    cur = metric_aggregates(EXTRACT, in_cur, empty_as_zero=True)
    prev = metric_aggregates(EXTRACT, in_prev, empty_as_zero=True)
    wide = both.agg(*[cur[m].alias(f"c_{m}") for m in metrics], *[prev[m].alias(f"p_{m}") for m in metrics])
    rows = [F.struct(F.lit(m).alias("metric"),
                     round_dec(F.col(f"c_{m}"), 4).alias("current_value"),
                     round_dec(F.col(f"p_{m}"), 4).alias("previous_value"),
                     round_dec(F.col(f"c_{m}") - F.col(f"p_{m}"), 4).alias("difference"))
            for m in metrics]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _monthly_profit(extract: DataFrame) -> DataFrame:
    return extract.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("profit").alias("profit"))


def year_earlier(value: str) -> Column:
    """``value`` of the same month a year earlier, NULL without that month; for results of one row per month."""
    month_number = F.year("order_month") * 12 + F.month("order_month")
    return F.max(value).over(Window.orderBy(month_number).rangeBetween(-12, -12))


def change_abs_base(extract: DataFrame) -> DataFrame:
    """Monthly profit against the same calendar month a year earlier, over the absolute base."""
    monthly = _monthly_profit(extract)
    return monthly.withColumn("prev", year_earlier("profit")).select(
        "order_month",
        to_dec(F.col("profit"), 4).alias("current_value"),
        to_dec(F.col("prev"), 4).alias("previous_value"),
        round_dec(percent_change(F.col("profit"), F.col("prev"), abs_base=True), 1).alias("percent_change"))


def month_series(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """One row per month start from ``first_month`` to ``last_month`` (``yyyy-MM``) inclusive."""
    y0, m0 = map(int, first_month.split("-"))
    y1, m1 = map(int, last_month.split("-"))
    n = (y1 - y0) * 12 + (m1 - m0) + 1
    return spark.range(0, n).select(
        F.add_months(F.lit(f"{first_month}-01").cast("date"), F.col("id").cast("int")).alias("order_month"))


def gap_filled_profit_series(spark: SparkSession, extract: DataFrame, filters: dict[str, list] | None = None,
                             first_month: str = "2015-01", last_month: str = "2020-12") -> DataFrame:
    """Monthly profit of a slice over a fixed period, 0 for months without rows."""
    months = month_series(spark, first_month, last_month)
    lo = F.lit(f"{first_month}-01").cast("date")
    hi = F.add_months(F.lit(f"{last_month}-01").cast("date"), 1)
    d = F.col("order_date")
    sliced = apply_filters(extract, filters).where((d >= lo) & (d < hi))
    agg = _monthly_profit(sliced)
    return (months.join(agg, "order_month", "left")
            .select("order_month", to_dec(F.coalesce(F.col("profit"), F.lit(0)), 4).alias("profit")))


def yearly_trend(extract: DataFrame, filters: dict[str, list] | None = None) -> DataFrame:
    """Yearly sales, profit, orders, customers and margin of a filtered slice."""
    aggs = metric_aggregates(EXTRACT)
    return (apply_filters(extract, filters)
            .groupBy(F.year("order_date").alias("year"))
            .agg(to_dec(aggs["sales"], 4).alias("sales"), to_dec(aggs["profit"], 4).alias("profit"),
                 aggs["orders"].cast("bigint").alias("orders"),
                 aggs["customers"].cast("bigint").alias("customers"),
                 round_dec(aggs["margin"], 1).alias("profit_margin")))


def category_breakdown(extract: DataFrame, filters: dict[str, list] | None = None,
                       date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Sales and profit per category and subcategory under filters and a date range."""
    df = apply_filters(extract, filters)
    if date_from and date_to:
        df = df.where(date_range_filter(F.col("order_date"), date_from, date_to))
    return df.groupBy("category", "subcategory").agg(
        to_dec(F.sum("sales_amount"), 4).alias("sales"), to_dec(F.sum("profit"), 4).alias("profit"))


def filtered_scorecard(extract: DataFrame, date_from: str, date_to: str,
                       filters: dict[str, list] | None = None) -> DataFrame:
    """Headline totals under a date range and filter controls; always exactly one row."""
    df = apply_filters(extract, filters).where(date_range_filter(F.col("order_date"), date_from, date_to))
    aggs = metric_aggregates(EXTRACT, empty_as_zero=True)
    return df.agg(
        to_dec(aggs["sales"], 4).alias("sales"), to_dec(aggs["profit"], 4).alias("profit"),
        aggs["quantity"].cast("bigint").alias("quantity"),
        aggs["orders"].cast("bigint").alias("orders"), aggs["customers"].cast("bigint").alias("customers"),
        round_dec(aggs["mean_discount"], 2).alias("mean_discount"),
        round_dec(aggs["margin"], 1).alias("profit_margin"))


def highlight_range_series(extract: DataFrame, first: str = "2019-01", last: str = "2019-06") -> DataFrame:
    """Monthly profit over the full history beside a copy kept only inside a range."""
    g = extract.groupBy("year_month").agg(F.sum("profit").alias("total"))
    in_range = (F.col("year_month") >= first) & (F.col("year_month") <= last)
    return g.select("year_month", to_dec(F.col("total"), 4).alias("total"),
                    to_dec(F.when(in_range, F.col("total")), 4).alias("selected"))


def metric_by_state(extract: DataFrame, metrics=("profit", "sales")) -> DataFrame:
    """Chosen metrics (from the shared list) per state in long form, for a metric switch."""
    aggs = metric_aggregates(EXTRACT)
    g = extract.groupBy("state").agg(*[to_dec(aggs[m], 4).alias(m) for m in metrics])
    return g.unpivot(["state"], list(metrics), "metric", "value")


DRILL_GRAINS = ("day", "month", "quarter", "year")


def date_drilldown(extract: DataFrame, grains=DRILL_GRAINS) -> DataFrame:
    """Sales and profit per period at several grains: lines are summed per day, then days per period."""
    daily = extract.groupBy("order_date").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("profit").alias("profit"))
    tags = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(F.col("order_date"), g).alias("period"))
                     for g in grains])
    tagged = daily.select(F.explode(tags).alias("t"), "sales_amount", "profit")
    return (tagged.groupBy(F.col("t.grain").alias("grain"), F.col("t.period").alias("period"))
            .agg(to_dec(F.sum("sales_amount"), 4).alias("sales"), to_dec(F.sum("profit"), 4).alias("profit")))


def top_bottom(extract: DataFrame, dim: str = "product_name", year: int = 2020, n: int = 5) -> DataFrame:
    """Best and worst ``n`` members of a dimension by profit in one year (ties by name)."""
    d = F.col("order_date")
    in_year = (d >= F.lit(f"{year}-01-01").cast("date")) & (d < F.lit(f"{year + 1}-01-01").cast("date"))
    # One row per member; materialised so both sides read it instead of
    # recomputing the extract (union branches do not share work otherwise).
    g = materialise(extract.where(in_year).groupBy(dim).agg(F.sum("profit").alias("profit")), "top-bottom")
    sides = []
    for side, order in (("top", F.desc("profit")), ("bottom", F.asc("profit"))):
        top = g.orderBy(order, F.asc_nulls_last(dim)).limit(n)
        sides.append(top.select(F.lit(side).alias("side"), dim, "profit"))
    both = sides[0].unionByName(sides[1])
    # Rank inside each side: at most n rows per side, so this window is bounded.
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "top", -F.col("profit")).otherwise(F.col("profit")), F.asc_nulls_last(dim))
    return both.select("side", F.row_number().over(w).cast("int").alias("rank_no"), dim,
                       to_dec(F.col("profit"), 4).alias("profit"))


def period_over_period(extract: DataFrame, current: tuple[str, str], previous: tuple[str, str],
                       metrics=("sales", "profit", "orders", "customers")) -> DataFrame:
    """A date range against another, with percent change over |previous| and a direction flag.

    Both ranges are aggregated in one pass with masked metrics, so
    overlapping ranges are handled: a row in both counts in both.
    """
    d = F.col("order_date")
    in_cur = date_range_filter(d, *current)
    in_prev = date_range_filter(d, *previous)
    df = extract.where(in_cur | in_prev)
    cur = metric_aggregates(EXTRACT, in_cur, empty_as_zero=True)
    prev = metric_aggregates(EXTRACT, in_prev, empty_as_zero=True)
    wide = df.agg(*[cur[m].alias(f"c_{m}") for m in metrics], *[prev[m].alias(f"p_{m}") for m in metrics])
    rows = []
    for m in metrics:
        c, p = F.col(f"c_{m}"), F.col(f"p_{m}")
        direction = F.when(c > p, "up").when(c < p, "down").when(c == p, "flat")
        rows.append(F.struct(F.lit(m).alias("metric"), to_dec(c, 4).alias("current_value"),
                             to_dec(p, 4).alias("previous_value"),
                             round_dec(percent_change(c, p, METRIC_WORK[m], abs_base=True), 1).alias("percent_change"),
                             direction.alias("direction")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


KPI_SCORECARD_METRICS = ("sales", "profit", "orders", "customers", "mean_discount", "margin", "sales_per_customer")


def monthly_kpi_scorecard(current: DataFrame, metrics=KPI_SCORECARD_METRICS) -> DataFrame:
    """Every headline metric per month, against the same calendar month a year earlier (long form)."""
    monthly = (current.where(F.col("order_date").isNotNull())
               .groupBy(month_start(F.col("order_date")).alias("order_month"))
               .agg(*select_metrics(metrics, STAGING)))
    joined = monthly.select("*", *[year_earlier(m).alias(f"p_{m}") for m in metrics])
    rows = [F.struct(F.lit(m).alias("metric"),
                     round_dec(F.col(m), 4).alias("value"),
                     round_dec(F.col(f"p_{m}"), 4).alias("prev_year_value"),
                     round_dec(percent_change(F.col(m), F.col(f"p_{m}"), METRIC_WORK[m], abs_base=True), 1)
                     .alias("percent_change"))
            for m in metrics]
    return joined.select("order_month", F.explode(F.array(*rows)).alias("r")).select("order_month", "r.*")


def state_month_profit(current: DataFrame) -> DataFrame:
    """Sales, profit and line counts per state and month (map with a date slider)."""
    return (current.where(F.col("order_date").isNotNull())
            .groupBy("state", month_start(F.col("order_date")).alias("order_month"))
            .agg(to_dec(F.sum("sales"), 4).alias("sales"), to_dec(F.sum("profit"), 4).alias("profit"),
                 F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------------------
# DuckDB statements of the dashboard tables, with the filters the registered
# jobs use.  Ratios are doubles in DuckDB; checks allow one unit in the last
# rounded place.

MONTH_VS_LAST_YEAR_SQL = "WITH " + EXTRACT_CTE + """,
f AS (SELECT * FROM extract WHERE region = 'West' AND category IN ('Furnishings', 'Devices')),
c AS (SELECT coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM f WHERE order_date >= DATE '2019-11-01' AND order_date < DATE '2019-12-01'),
p AS (SELECT coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM f WHERE order_date >= DATE '2018-11-01' AND order_date < DATE '2018-12-01'),
v AS (
    SELECT 'sales' AS metric, c.sales::DOUBLE AS cv, p.sales::DOUBLE AS pv FROM c, p
    UNION ALL SELECT 'profit', c.profit, p.profit FROM c, p
    UNION ALL SELECT 'orders', c.orders, p.orders FROM c, p
    UNION ALL SELECT 'customers', c.customers, p.customers FROM c, p
    UNION ALL SELECT 'margin', CASE WHEN c.sales <> 0 THEN 100.0 * c.profit / c.sales END,
                               CASE WHEN p.sales <> 0 THEN 100.0 * p.profit / p.sales END FROM c, p
)
SELECT metric, round(cv, 4) AS current_value, round(pv, 4) AS previous_value, round(cv - pv, 4) AS difference FROM v
"""

CHANGE_ABS_BASE_SQL = "WITH " + EXTRACT_CTE + """,
m AS (SELECT date_trunc('month', order_date)::DATE AS order_month, sum(profit) AS profit FROM extract GROUP BY 1)
SELECT m.order_month, m.profit AS current_value, p.profit AS previous_value,
       round(CASE WHEN p.profit <> 0 THEN 100.0 * (m.profit - p.profit) / abs(p.profit) END, 1) AS percent_change
FROM m LEFT JOIN m p ON p.order_month = m.order_month - INTERVAL 12 MONTH
"""

GAP_FILLED_PROFIT_SERIES_SQL = "WITH " + EXTRACT_CTE + """,
months AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2020-12-01', INTERVAL 1 MONTH))::DATE AS order_month),
s AS (SELECT date_trunc('month', order_date)::DATE AS order_month, sum(profit) AS profit FROM extract
      WHERE state = 'Vermont' AND category = 'Furnishings' GROUP BY 1)
SELECT months.order_month, coalesce(s.profit, 0) AS profit FROM months LEFT JOIN s USING (order_month)
"""

YEARLY_TREND_SQL = "WITH " + EXTRACT_CTE + """
SELECT year(order_date)::INTEGER AS year, sum(sales_amount) AS sales, sum(profit) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       round(CASE WHEN sum(sales_amount) <> 0 THEN 100.0 * sum(profit) / sum(sales_amount) END, 1) AS profit_margin
FROM extract WHERE segment = 'Consumer' GROUP BY 1
"""

CATEGORY_BREAKDOWN_FILTERED_SQL = "WITH " + EXTRACT_CTE + """
SELECT category, subcategory, sum(sales_amount) AS sales, sum(profit) AS profit FROM extract
WHERE region IN ('East', 'South') AND order_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
GROUP BY category, subcategory
"""

FILTERED_SCORECARD_SQL = "WITH " + EXTRACT_CTE + """
SELECT coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
       coalesce(sum(quantity), 0) AS quantity, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       round(100.0 * avg(discount_percent), 2) AS mean_discount,
       round(CASE WHEN sum(sales_amount) <> 0 THEN 100.0 * sum(profit) / sum(sales_amount) END, 1) AS profit_margin
FROM extract
WHERE order_date BETWEEN DATE '2018-07-01' AND DATE '2019-06-30' AND region = 'Central'
  AND ship_mode IN ('Standard', 'Priority') AND segment = 'Corporate'
"""

HIGHLIGHT_RANGE_SERIES_SQL = "WITH " + EXTRACT_CTE + """
SELECT year_month, sum(profit) AS total,
       CASE WHEN year_month BETWEEN '2019-01' AND '2019-06' THEN sum(profit) END AS selected
FROM extract GROUP BY year_month
"""

METRIC_BY_STATE_SQL = "WITH " + EXTRACT_CTE + """
SELECT state, 'profit' AS metric, sum(profit) AS value FROM extract GROUP BY state
UNION ALL SELECT state, 'sales', sum(sales_amount) FROM extract GROUP BY state
"""

DATE_DRILLDOWN_SQL = "WITH " + EXTRACT_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, date_trunc('{g}', order_date)::DATE AS period, sum(sales_amount) AS sales, "
    f"sum(profit) AS profit FROM extract GROUP BY 2" for g in DRILL_GRAINS)

TOP_BOTTOM_PRODUCTS_SQL = "WITH " + EXTRACT_CTE + """,
g AS (SELECT product_name, sum(profit) AS profit FROM extract
      WHERE order_date >= DATE '2020-01-01' AND order_date < DATE '2021-01-01' GROUP BY 1),
r AS (SELECT product_name, profit,
             row_number() OVER (ORDER BY profit DESC, product_name) AS t,
             row_number() OVER (ORDER BY profit ASC, product_name) AS b FROM g)
SELECT 'top' AS side, t::INTEGER AS rank_no, product_name, profit FROM r WHERE t <= 5
UNION ALL SELECT 'bottom', b::INTEGER, product_name, profit FROM r WHERE b <= 5
"""

PERIOD_OVER_PERIOD_SQL = "WITH " + EXTRACT_CTE + """,
c AS (SELECT coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM extract WHERE order_date BETWEEN DATE '2020-03-01' AND DATE '2020-05-31'),
p AS (SELECT coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM extract WHERE order_date BETWEEN DATE '2019-03-01' AND DATE '2019-05-31'),
v AS (
    SELECT 'sales' AS metric, c.sales::DECIMAL(38, 4) AS cv, p.sales::DECIMAL(38, 4) AS pv FROM c, p
    UNION ALL SELECT 'profit', c.profit, p.profit FROM c, p
    UNION ALL SELECT 'orders', c.orders, p.orders FROM c, p
    UNION ALL SELECT 'customers', c.customers, p.customers FROM c, p
)
SELECT metric, cv AS current_value, pv AS previous_value,
       round(CASE WHEN pv <> 0 THEN 100.0 * (cv - pv) / abs(pv) END, 1) AS percent_change,
       CASE WHEN cv > pv THEN 'up' WHEN cv < pv THEN 'down' ELSE 'flat' END AS direction
FROM v
"""

MONTHLY_KPI_SCORECARD_SQL = "WITH " + CURRENT_LINES_CTE + """,
m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           sum(sales)::DOUBLE AS sales, sum(profit)::DOUBLE AS profit,
           count(DISTINCT order_id)::DOUBLE AS orders, count(DISTINCT customer_id)::DOUBLE AS customers,
           100.0 * sum(discount) / nullif(count(discount), 0) AS mean_discount,
           CASE WHEN sum(sales) <> 0 THEN 100.0 * sum(profit) / sum(sales) END AS margin,
           CASE WHEN count(DISTINCT customer_id) <> 0 THEN sum(sales) / count(DISTINCT customer_id) END
               AS sales_per_customer
    FROM current_lines WHERE order_date IS NOT NULL GROUP BY 1
),
l AS (UNPIVOT m ON sales, profit, orders, customers, mean_discount, margin, sales_per_customer
      INTO NAME metric VALUE value),
j AS (SELECT l.order_month, l.metric, l.value, p.value AS prev
      FROM l LEFT JOIN l p ON p.metric = l.metric AND p.order_month = l.order_month - INTERVAL 12 MONTH)
SELECT order_month, metric, round(value, 4) AS value, round(prev, 4) AS prev_year_value,
       round(CASE WHEN prev <> 0 THEN 100.0 * (value - prev) / abs(prev) END, 1) AS percent_change
FROM j
"""

STATE_MONTH_PROFIT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT state, date_trunc('month', order_date)::DATE AS order_month, sum(sales) AS sales, sum(profit) AS profit,
       count(*) AS lines
FROM current_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""
