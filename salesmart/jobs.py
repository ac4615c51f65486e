"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``order_lines.parquet``, ``landing_csv.parquet``, ``returned_orders.parquet``,
``region_managers.parquet``, ``postal_fixes.parquet``) and returns the job's
result as a DataFrame.  Jobs that write tables add a run to the job's own
folder under ``spark.checkpoint.dir``; the newest published run replaces the
ones before it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.materialise import materialise
from salesmart.operators.together import run_together
from salesmart.operators.versions import decide_table, split_versions
from salesmart.plans import (approx, catalogue, cohorts, dashboard, dimensions, filter_cube, history, identities, insights,
                             models, place_repair, quality, reports, restatements, shifts, staging)
from salesmart.plans.delivery import ingest_delivery, merge_and_write
from salesmart.plans.delta_load import load_delta
from salesmart.plans.extract_refresh import refresh_extract
from salesmart.plans.facts import extract_rows
from salesmart.plans.facts import wide_extract as flatten
from salesmart.plans.quality import quality_gate
from salesmart.plans.warehouse import KEY_CHECKS, build_star, full_refresh, publish_extract
from salesmart.session import job_root, work_dir
from salesmart.sinks.snapshots import latest_published, new_run_id, publish, run_path, write_new
from salesmart.sources.csv_delivery import parse_delivery
from salesmart.sources.tables import InputTables, read_input, read_inputs
from salesmart.streaming.common import stream_table
from salesmart.streaming.delivery import DeliveryStreamPaths, delivery_staging, ingest_delivery_stream
from salesmart.streaming.monitor import (load_monitor_totals, load_monitor_view, return_status_totals,
                                         return_status_view, run_totals)
from salesmart.streaming.monthly_profit import monthly_profit_view, run_monthly_profit
from salesmart.streaming.returned_sales import returned_sales_view, run_returned_sales


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Current order lines: ``row_id`` with the named columns, or with all."""
    return staging.staging_versions(read_input(spark, folder, "order_lines"), columns=list(columns) or None).current


class _Run:
    """A new run of a job under the job's own root; readers see it once it is published."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.run_id = spark, job_root(spark, job), new_run_id()

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table and read it back."""
        path = write_new(df, run_path(self.root, self.run_id, name), partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        publish(self.spark, self.root, self.run_id)


def _write_run(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a job's tables as one new run, publish it, read them back."""
    run = _Run(spark, job)
    written = run_together(spark, [partial(run.write, name, df) for name, df in tables.items()])
    run.publish()
    return dict(zip(tables, written))


# --- staging ---------------------------------------------------------------

def staging_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every order line (latest load wins; disagreeing latest versions are left out).

    Writes one row per line id, marked as current or conflicting, and the
    quarantine, which is looked up by the few conflicting ids.
    """
    raw = read_input(spark, folder, "order_lines")
    run = _Run(spark, "staging")
    decided = run.write("line_versions", decide_table(raw))
    versions = split_versions(raw, decided)
    run.write("quarantine", versions.quarantine)
    run.publish()
    return versions.current


def staging_postal_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with missing postal codes filled from the (city, state) repair rules.

    The repaired staging is written to a new location, never over its input.
    """
    repaired = staging.repair_postal_codes(_current(spark, folder), read_input(spark, folder, "postal_fixes"))
    written = _write_run(spark, "repaired_staging", {"repaired_staging": repaired})
    return written["repaired_staging"].select("row_id", "city", "state", "postal_code")


def order_return_status(spark: SparkSession, folder: str) -> DataFrame:
    """Returned flag of every order in the current lines, from de-duplicated return notices."""
    lines = _current(spark, folder, "order_id")
    return staging.order_return_status(lines, read_input(spark, folder, "returned_orders"))


def manager_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each current line with its region's first manager, never adding or losing lines."""
    return staging.manager_lookup(_current(spark, folder, "region"), read_input(spark, folder, "region_managers"))


# --- KPI reports -----------------------------------------------------------

def profit_yoy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit against the month twelve rows earlier, with percent change."""
    return reports.profit_yoy_monthly(_current(spark, folder, "order_date", "profit"))


def orders_yoy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly distinct orders against the month twelve rows earlier, with percent change."""
    return reports.orders_yoy_monthly(_current(spark, folder, "order_date", "order_id"))


def discount_yoy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean discount (percent) against the month twelve rows earlier."""
    return reports.discount_yoy_monthly(_current(spark, folder, "order_date", "discount"))


def customers_yoy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly distinct customers against the month twelve rows earlier, with percent change."""
    return reports.customers_yoy_monthly(_current(spark, folder, "order_date", "customer_id"))


def sales_per_customer_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per distinct customer against twelve rows earlier, with percent change."""
    return reports.sales_per_customer_yoy(_current(spark, folder, "order_date", "customer_id", "sales"))


def yearly_kpi_change(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly profit, sales, orders and margin with their change on the previous year present."""
    return reports.yearly_kpi_change(_current(spark, folder, "order_date", "order_id", "sales", "profit"))


def returns_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and line counts of orders with return notices, per state and notice flag."""
    lines = _current(spark, folder, "order_id", "state", "sales")
    return reports.returns_by_state(lines, read_input(spark, folder, "returned_orders"))


def profit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per calendar month of order date, to two places."""
    return reports.profit_by_month(_current(spark, folder, "order_date", "profit"))


def profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per calendar year of order date, to two places."""
    return reports.profit_by_year(_current(spark, folder, "order_date", "profit"))


def category_month_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per category and subcategory in March 2019, by profit."""
    lines = _current(spark, folder, "order_date", "category", "subcategory", "sales", "profit")
    return reports.category_month_breakdown(lines)


def top_product_days(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten (product name, order day) groups of 2018 by profit."""
    return reports.top_product_days(_current(spark, folder, "order_date", "product_name", "profit"))


def top_products_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten product names of 2018 by total profit."""
    return reports.top_products_by_name(_current(spark, folder, "order_date", "product_name", "profit"))


def manager_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per regional manager over the regions they manage."""
    lines = _current(spark, folder, "region", "profit")
    return reports.manager_profit(lines, read_input(spark, folder, "region_managers"))


def kpi_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all sales reports as tables of one run, from one state of the input; returns their row counts."""
    lines = materialise(_current(spark, folder), "report-lines")
    notices, managers = read_input(spark, folder, "returned_orders"), read_input(spark, folder, "region_managers")
    made = {
        "profit_yoy_monthly": reports.profit_yoy_monthly(lines), "yearly_kpi_change": reports.yearly_kpi_change(lines),
        "orders_yoy_monthly": reports.orders_yoy_monthly(lines), "discount_yoy_monthly": reports.discount_yoy_monthly(lines),
        "customers_yoy_monthly": reports.customers_yoy_monthly(lines),
        "sales_per_customer_yoy": reports.sales_per_customer_yoy(lines),
        "returns_by_state": reports.returns_by_state(lines, notices), "profit_by_month": reports.profit_by_month(lines),
        "category_month_breakdown": reports.category_month_breakdown(lines),
        "top_product_days": reports.top_product_days(lines), "manager_profit": reports.manager_profit(lines, managers)}
    written = _write_run(spark, "kpi_reports", made)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
        for name, df in written.items()])


# --- warehouse -------------------------------------------------------------

def _inputs(spark: SparkSession, folder: str):
    return read_inputs(spark, folder)


def _star(spark: SparkSession, folder: str):
    return build_star(spark, _inputs(spark, folder))


def geography_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Place dimension: repaired complete places paired with their region's managers, keyed.

    Runs the NULL audit (before repair) and the postal repair first; writes audit, repaired
    staging and the dimension as one new run.
    """
    current = staging.staging_versions(read_input(spark, folder, "order_lines")).current
    run = _Run(spark, "geography")
    run.write("null_geography_audit", quality.null_geography_audit(current))
    repaired = staging.repair_postal_codes(current, read_input(spark, folder, "postal_fixes"))
    repaired = run.write("repaired_staging", repaired)
    geography = run.write("geography_dim", dimensions.geography_dim(
        repaired, read_input(spark, folder, "region_managers")))
    run.publish()
    return geography


def shipping_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping-mode dimension, keyed; written as a new run."""
    lines = _current(spark, folder, "ship_mode")
    return _write_run(spark, "shipping", {"shipping_dim": dimensions.shipping_dim(lines)})["shipping_dim"]


def customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension (id, name, segment combinations), keyed; written as a new run."""
    lines = _current(spark, folder, *dimensions.CUSTOMER_COLUMNS)
    return _write_run(spark, "customer", {"customer_dim": dimensions.customer_dim(lines)})["customer_dim"]


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension (every distinct description of a product id), keyed; written as a new run."""
    lines = _current(spark, folder, *dimensions.PRODUCT_COLUMNS)
    return _write_run(spark, "product", {"product_dim": dimensions.product_dim(lines)})["product_dim"]


def discount_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Discount dimension (distinct discount fractions), keyed; written as a new run."""
    lines = _current(spark, folder, "discount")
    return _write_run(spark, "discount", {"discount_dim": dimensions.discount_dim(lines)})["discount_dim"]


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: loadable current lines with dimension keys, date keys, measures and status.

    Written as a new run together with the dimensions its keys point to.
    """
    star = _star(spark, folder).star
    tables = {name: df for name, df in star.tables().items() if name != "calendar_dim"}
    return _write_run(spark, "sales_fact", tables)["sales_fact"]


def wide_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-column dataset dashboards read, without building the warehouse."""
    return _extract(spark, folder)


def star_schema_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full warehouse refresh into a new run; returns each written table's row count.

    The run holds the findings of every quality check.  Broken keys keep it unpublished; long texts
    and large amounts, which the stored types can hold, do not.
    """
    return full_refresh(spark, _inputs(spark, folder), job_root(spark, "warehouse"), blocking=KEY_CHECKS).row_counts


def bi_extract_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the wide extract as Parquet partitioned by year_month and read it back.

    Broken keys stop the publication; long texts and large amounts, which dashboards can show, do not.
    """
    extract, gate = _checked_extract(spark, _inputs(spark, folder))
    return publish_extract(spark, extract, gate, job_root(spark, "bi_extract"), blocking=KEY_CHECKS)


def incremental_delivery_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the CSV delivery and rewrite only the months of the extract that it changes; returns those changes.

    ``root`` names the folder of the extract to bring up to date.  Without one, the extract of the
    tables as they were before the delivery is published to a new folder first.
    """
    inputs = _inputs(spark, folder)
    root = root or work_dir(spark, "incremental-extract")
    if latest_published(spark, root) is None:
        refresh_extract(spark, *_checked_extract(spark, inputs), root, blocking=KEY_CHECKS)
    inputs = _with_delivery(spark, inputs, f"{root}/staging")
    return refresh_extract(spark, *_checked_extract(spark, inputs), root, blocking=KEY_CHECKS)


def star_schema_delta_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the CSV delivery into the star schema, keeping all dimension keys; returns each table's changes.

    ``root`` names the folder of the warehouse to bring up to date.  Without one, the warehouse of the
    tables as they were before the delivery is built in a new folder first.
    """
    inputs = _inputs(spark, folder)
    root = root or work_dir(spark, "delta-warehouse")
    if latest_published(spark, root) is None:
        full_refresh(spark, inputs, root, blocking=KEY_CHECKS)
    return load_delta(spark, _with_delivery(spark, inputs, f"{root}/staging"), root, blocking=KEY_CHECKS)


def _with_delivery(spark: SparkSession, inputs: InputTables, root: str) -> InputTables:
    """The inputs with the CSV delivery merged into the order lines; staging and quarantine are written to ``root``."""
    current = staging.staging_versions(inputs.order_lines).current
    merged = merge_and_write(spark, current, parse_delivery(inputs.landing_csv), root)
    # One version of each line is left, so any load time will do.
    return replace(inputs, order_lines=merged.withColumn("loaded_at", F.timestamp_seconds(F.lit(0))))


def _checked_extract(spark: SparkSession, inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    """The extract and the findings of the quality gate on the star it comes from."""
    star = build_star(spark, inputs).star
    star = replace(star, sales_fact=materialise(star.sales_fact, "sales-fact"))  # read by the gate and the extract
    return flatten(star), quality_gate(star)


def warehouse_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Key, length and range checks of the built star, one row per check."""
    return quality_gate(_star(spark, folder).star)


# --- audits ----------------------------------------------------------------

def null_geography_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Places in the current lines lacking country, city or postal code (before repair)."""
    return quality.null_geography_audit(_current(spark, folder, *dimensions.GEOGRAPHY_COLUMNS))


def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every staging column of the current lines."""
    return quality.not_null_audit(_current(spark, folder))


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids occurring more than once, with copies and distinct versions."""
    return quality.primary_key_audit(read_input(spark, folder, "order_lines"))


def type_bounds_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Values too long or too large for the warehouse column types, per column."""
    return quality.type_bounds_audit(_current(spark, folder))


def conflicting_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids carrying more than one description."""
    return quality.conflicting_product_ids(_current(spark, folder, *dimensions.PRODUCT_COLUMNS))


def conflicting_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids recorded with more than one name or segment."""
    return quality.conflicting_customer_ids(_current(spark, folder, *dimensions.CUSTOMER_COLUMNS))


def region_manager_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Managers and current lines per region, exposing regions with none or several."""
    lines = _current(spark, folder, "region")
    return quality.region_manager_coverage(lines, read_input(spark, folder, "region_managers"))


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Current staging lines against sales-fact rows, as one row."""
    build = _star(spark, folder)
    return quality.row_reconciliation(build.current, build.star.sales_fact)


def yearly_totals_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Fact profit and sales per ISO week-numbering year of the calendar."""
    star = _star(spark, folder).star
    return quality.yearly_totals_iso(star.sales_fact, star.calendar_dim)


def layer_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and profit of staging, fact and extract side by side."""
    build = _star(spark, folder)
    star = replace(build.star, sales_fact=materialise(build.star.sales_fact, "sales-fact"))
    return quality.layer_totals(build.current, star.sales_fact, flatten(star))


# --- dashboard tables ------------------------------------------------------

def _extract(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The extract's rows with the named columns, or with all."""
    return extract_rows(_inputs(spark, folder), list(columns) or None)


def month_vs_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """November 2019 against November 2018 for West furnishings and devices, per metric."""
    extract = _extract(spark, folder, "order_date", "order_id", "customer_id", "sales_amount", "profit", "region",
                       "category")
    return dashboard.month_vs_last_year(
        extract, "2019-11", {"region": ["West"], "category": ["Furnishings", "Devices"]})


def change_abs_base(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit against the same month a year earlier, change over the absolute base."""
    return dashboard.change_abs_base(_extract(spark, folder, "order_date", "profit"))


def gap_filled_profit_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit of Vermont furnishings, 2015-2020, zero for empty months."""
    extract = _extract(spark, folder, "order_date", "profit", "state", "category")
    return dashboard.gap_filled_profit_series(
        spark, extract, {"state": ["Vermont"], "category": ["Furnishings"]}, "2015-01", "2020-12")


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales, profit, orders, customers and margin of the Consumer segment."""
    extract = _extract(spark, folder, "order_date", "order_id", "customer_id", "sales_amount", "profit", "segment")
    return dashboard.yearly_trend(extract, {"segment": ["Consumer"]})


def category_breakdown_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit by category and subcategory, East and South, 2019."""
    extract = _extract(spark, folder, "order_date", "region", "category", "subcategory", "sales_amount", "profit")
    return dashboard.category_breakdown(extract, {"region": ["East", "South"]}, "2019-01-01", "2019-12-31")


def filtered_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Headline totals for Central, Standard or Priority, Corporate, mid-2018 to mid-2019."""
    extract = _extract(spark, folder, "order_date", "order_id", "customer_id", "sales_amount", "profit",
                       "quantity", "discount_percent", "region", "ship_mode", "segment")
    return dashboard.filtered_scorecard(
        extract, "2018-07-01", "2019-06-30",
        {"region": ["Central"], "ship_mode": ["Standard", "Priority"], "segment": ["Corporate"]})


def highlight_range_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit beside a copy kept only for January to June 2019."""
    return dashboard.highlight_range_series(_extract(spark, folder, "year_month", "profit"), "2019-01", "2019-06")


def metric_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and sales per state in long form."""
    return dashboard.metric_by_state(_extract(spark, folder, "state", "sales_amount", "profit"))


def date_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit at day, month, quarter and year grain."""
    return dashboard.date_drilldown(_extract(spark, folder, "order_date", "sales_amount", "profit"))


def top_bottom_products(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst five product names by 2020 profit."""
    extract = _extract(spark, folder, "order_date", "product_name", "profit")
    return dashboard.top_bottom(extract, "product_name", 2020, 5)


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    """March-May 2020 against March-May 2019 with change and direction per metric."""
    extract = _extract(spark, folder, "order_date", "order_id", "customer_id", "sales_amount", "profit")
    return dashboard.period_over_period(extract, ("2020-03-01", "2020-05-31"), ("2019-03-01", "2019-05-31"))


def monthly_kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline metric per month against the same month a year earlier, long form."""
    lines = _current(spark, folder, "order_date", "order_id", "customer_id", "sales", "profit", "discount")
    return dashboard.monthly_kpi_scorecard(lines)


def state_month_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, profit and lines per state and month."""
    return dashboard.state_month_profit(_current(spark, folder, "order_date", "state", "sales", "profit"))


# --- CSV delivery ----------------------------------------------------------

def csv_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV delivery into typed rows (written with its quarantine as a new run)."""
    return ingest_delivery(spark, read_input(spark, folder, "landing_csv"), job_root(spark, "delivery")).valid


def delivery_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with the CSV delivery merged in by row_id (written as a new run)."""
    parsed = parse_delivery(read_input(spark, folder, "landing_csv"))
    return merge_and_write(spark, _current(spark, folder), parsed, job_root(spark, "merged_staging"))


# --- further analyses --------------------------------------------------------

def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines and sales lost to returns per category and year."""
    lines = _current(spark, folder, "order_id", "order_date", "category", "sales")
    return insights.return_rate_by_category(lines, read_input(spark, folder, "returned_orders"))


def shipping_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode, early shipments included."""
    return insights.shipping_delay_by_mode(_current(spark, folder, "ship_mode", "order_date", "ship_date"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order, orders, lines, sales and profit per customer."""
    lines = _current(spark, folder, "customer_id", "order_date", "order_id", "sales", "profit")
    return insights.customer_lifetime_summary(lines)


def discount_band_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales, profit and margin per discount level."""
    return insights.discount_band_profitability(_current(spark, folder, "discount", "sales", "profit"))


def regional_manager_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per manager: regions, lines, orders, sales, profit, returned sales and margin."""
    lines = _current(spark, folder, "region", "order_id", "sales", "profit")
    return insights.regional_manager_scorecard(
        lines, read_input(spark, folder, "region_managers"), read_input(spark, folder, "returned_orders"))


# --- approximate aggregates ------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_customers_monthly(_current(spark, folder, "order_date", "customer_id"))


def approx_orders_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per state and year (HyperLogLog++)."""
    return approx.approx_orders_by_state_year(_current(spark, folder, "order_date", "state", "order_id"))


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th profit percentiles per category."""
    return approx.approx_profit_quantiles(_current(spark, folder, "category", "profit"))


# --- streaming -------------------------------------------------------------
# A stream keeps its output and checkpoint under ``root``: called again with the same one, it resumes and reads
# only files it has not seen.  Without a root it starts anew.

def streaming_delivery_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the CSV delivery into typed staging, exactly once across restarts."""
    paths = DeliveryStreamPaths.under(root or work_dir(spark, "delivery_stream"))
    ingest_delivery_stream(stream_table(spark, folder, "landing_csv"), paths)
    schema = parse_delivery(read_input(spark, folder, "landing_csv")).valid.schema
    return delivery_staging(spark, paths, schema)


def streaming_monthly_profit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream line versions into monthly totals that follow corrections."""
    root = root or work_dir(spark, "monthly_profit_stream")
    run_monthly_profit(stream_table(spark, folder, "order_lines"), f"{root}/log", f"{root}/_checkpoint")
    return monthly_profit_view(spark, f"{root}/log")


def streaming_load_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream arrivals per UTC load day: rows, late rows, undated rows."""
    root = root or work_dir(spark, "load_monitor_stream")
    run_totals(load_monitor_totals(stream_table(spark, folder, "order_lines")), f"{root}/log", f"{root}/_checkpoint")
    return load_monitor_view(spark, f"{root}/log")


def streaming_return_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream return notices into each order's returned flag."""
    root = root or work_dir(spark, "return_status_stream")
    run_totals(return_status_totals(stream_table(spark, folder, "returned_orders")), f"{root}/log",
               f"{root}/_checkpoint")
    return return_status_view(spark, f"{root}/log")


def streaming_returned_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream order lines and return notices into the returned sales of each state."""
    root = root or work_dir(spark, "returned_sales_stream")
    run_returned_sales(stream_table(spark, folder, "order_lines"), stream_table(spark, folder, "returned_orders"), root)
    return returned_sales_view(spark, root)


# --- quarantines -------------------------------------------------------------

def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the order lines whose latest versions disagree."""
    return staging.staging_versions(read_input(spark, folder, "order_lines"), columns=[]).quarantine


def delivery_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable delivery lines with file, line number, text and reason."""
    return parse_delivery(read_input(spark, folder, "landing_csv")).quarantine


# --- models ------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments from k-means on recency, frequency and spend."""
    return models.customer_kmeans_segments(_current(spark, folder, "customer_id", "order_date", "order_id", "sales"))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month sales forecast per category (trend plus month-of-year)."""
    return models.monthly_sales_forecast(_current(spark, folder, "order_date", "category", "sales"))


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return probability of every order from a logistic regression on order features."""
    return models.return_risk_model(_current(spark, folder), read_input(spark, folder, "returned_orders"))


def value_anomaly_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of implausible values in the current lines."""
    return quality.value_anomaly_audit(_current(spark, folder))


# --- restatements and previews -------------------------------------------------

def late_arrival_by_order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines first delivered more than 30 days after their order, per order month."""
    return restatements.late_arrival_by_order_month(read_input(spark, folder, "order_lines"))


def restated_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals as first loaded against those of the current lines."""
    return restatements.restated_month_report(read_input(spark, folder, "order_lines"))


def segment_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's share of the sales, profit and orders of a year."""
    return insights.segment_share_by_year(
        _extract(spark, folder, "order_date", "order_id", "segment", "sales_amount", "profit"))


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every order line with the time in which it held, written as a new run."""
    lines = history.order_line_history(read_input(spark, folder, "order_lines"))
    return _write_run(spark, "order_line_history", {"order_line_history": lines})["order_line_history"]


def reported_profit_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of each order month as known at the end of every later month."""
    return history.reported_profit_triangle(read_input(spark, folder, "order_lines"))


def dashboard_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly metrics for every combination of the four dashboard filters, written as a new run."""
    cube = filter_cube.dashboard_filter_cube(materialise(_extract(
        spark, folder, "order_date", "order_id", "customer_id", "sales_amount", "profit", "quantity",
        "discount_percent", *filter_cube.FILTERS), "cube-lines"))
    return _write_run(spark, "filter_cube", {"filter_cube": cube})["filter_cube"]


def product_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Products told apart within their id, with spellings of one name merged."""
    return catalogue.product_id_repair(_current(spark, folder, *dimensions.PRODUCT_COLUMNS))


def subcategory_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which subcategories orders hold together more often than by chance."""
    return catalogue.subcategory_affinity(_current(spark, folder, "order_id", "subcategory"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers won per month, and how many of them order again in later months."""
    return cohorts.customer_cohort_retention(_extract(spark, folder, "order_date", "customer_id", "sales_amount"))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Web shop accounts grouped by the customer they belong to."""
    return identities.customer_identity_groups(read_input(spark, folder, "customer_accounts"))


def place_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a gap in their place, completed where only one full place fits; written as a new run."""
    repaired = staging.repair_postal_codes(
        _current(spark, folder, *place_repair.PLACE), read_input(spark, folder, "postal_fixes"))
    places = place_repair.place_gap_repair(materialise(repaired, "repaired-places"))
    return _write_run(spark, "place_gap_repair", {"repaired_places": places})["repaired_places"]


def sales_shift_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which the sales of a category in a state moved to another level."""
    return shifts.sales_shift_detection(materialise(
        _extract(spark, folder, "order_date", "state", "category", "sales_amount"), "shift-lines"))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension sorted by product id, with its row count on every row."""
    return quality.table_preview(product_dim(spark, folder), ["product_id"])
