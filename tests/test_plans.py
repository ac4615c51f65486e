"""Plan checks: stay on the JVM, shuffle once for current lines, bounded windows, pushdown."""

from __future__ import annotations

import os

from salesmart import jobs
from salesmart.operators.versions import decide_versions
from salesmart.plans.staging import staging_versions
from salesmart.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_lines_shuffle_once(spark, data_dir):
    cur = staging_versions(read_input(spark, os.path.join(data_dir, "sf0.001"), "order_lines")).current
    plan = _plan(cur)
    assert plan.count("Exchange hashpartitioning(row_id") == 0
    assert "SinglePartition" not in plan


def test_reports_use_no_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("profit_yoy_monthly", "yearly_kpi_change", "returns_by_state", "monthly_kpi_scorecard",
                 "csv_delivery_ingest", "manager_profit"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.region_manager_coverage(spark, folder))
    assert "ReadSchema: struct<person:string,region:string>" in plan


def test_top_k_is_planned_as_take_ordered(spark, data_dir):
    plan = _plan(jobs.top_product_days(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_filters_reach_the_published_scan(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from salesmart.plans import dashboard
    from salesmart.plans.facts import wide_extract
    from salesmart.plans.quality import quality_gate
    from salesmart.plans.warehouse import KEY_CHECKS, build_star, publish_extract
    from salesmart.sources.tables import read_inputs
    star = build_star(spark, read_inputs(spark, os.path.join(data_dir, "sf0.001"))).star
    published = publish_extract(spark, wide_extract(star), quality_gate(star), str(tmp_path / "bi"), blocking=KEY_CHECKS)
    sliced = dashboard.apply_filters(published, {"region": ["West"]}).where(
        (F.col("year_month") >= "2019-01") & (F.col("order_date") >= F.lit("2019-01-01").cast("date")))
    plan = _plan(dashboard.category_breakdown(sliced))
    assert "PartitionFilters: [isnotnull(year_month" in plan
    assert "PushedFilters: [" in plan and "EqualTo(region,West)" in plan


def test_dashboard_rows_equal_the_flattened_warehouse(spark, data_dir):
    from salesmart.plans.facts import extract_rows
    from salesmart.sources.tables import read_inputs
    folder = os.path.join(data_dir, "odd")
    direct = extract_rows(read_inputs(spark, folder))
    flattened = jobs.wide_extract(spark, folder)
    assert sorted(map(repr, map(tuple, direct.collect()))) == sorted(map(repr, map(tuple, flattened.collect())))


def test_current_lines_shuffle_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.profit_by_year(spark, folder))
    assert "hashpartitioning(row_id" not in plan
    assert "ReadSchema: struct<row_id:bigint,order_date:date,profit:decimal(18,4)>" in plan
    compared = decide_versions(read_input(spark, folder, "order_lines"), columns=["order_date", "profit"])
    optimized = compared._jdf.queryExecution().optimizedPlan().toString()
    newest = next(line for line in optimized.splitlines() if "AS newest" in line)
    kept = newest[newest.index("max(struct("):newest.index("AS newest")]
    assert "v_order_date" in kept and "v_profit" in kept and kept.count(", v_") == 2


def test_orders_are_not_shuffled_on_region(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.regional_manager_scorecard(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(region#" in line]
    assert shuffles and all("order_id#" in line or "person#" in line for line in shuffles)
