"""Surrogate keys, the full refresh, the quality gate and extract publishing."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from salesmart.operators.together import run_together
from salesmart.plans.facts import wide_extract
from salesmart.plans.quality import quality_gate
from salesmart.plans.warehouse import KEY_CHECKS, PublishRefused, build_star, full_refresh, publish_extract
from salesmart.sinks.snapshots import latest_published
from salesmart.sources.tables import read_inputs
from tests.builders import line, write_inputs


def test_jobs_side_by_side_keep_their_order_and_report_failures(spark):
    assert run_together(spark, [lambda n=n: spark.range(n).count() for n in (5, 0, 3)]) == [5, 0, 3]
    assert run_together(spark, []) == []
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: spark.range(2).count(), lambda: 1 // 0])


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return read_inputs(spark, os.path.join(data_dir, "sf0.001"))


def test_full_refresh_is_repeatable(spark, inputs, tmp_path):
    root = str(tmp_path / "wh")
    first = full_refresh(spark, inputs, root, blocking=KEY_CHECKS)
    second = full_refresh(spark, inputs, root, blocking=KEY_CHECKS)
    a = {r.table_name: r.row_count for r in first.row_counts.collect()}
    b = {r.table_name: r.row_count for r in second.row_counts.collect()}
    assert a == b and len(a) == 8 and a["calendar_dim"] == 10959 and a["order_status_dim"] == 2
    assert first.published and second.published
    assert latest_published(spark, root) == second.run_id
    fact = second.star.sales_fact
    assert fact.select("row_id").distinct().count() == fact.count()
    for name, key in [("geography_dim", "geo_id"), ("customer_dim", "cust_id"), ("product_dim", "prod_id")]:
        t = getattr(second.star, name)
        keys = sorted(r[0] for r in t.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_gate_blocks_strict_publish(spark, inputs, tmp_path):
    star = build_star(spark, inputs).star
    gate = quality_gate(star)
    failed = {(r.table_name, r.column_name) for r in gate.where(~F.col("passed")).collect()}
    assert ("sales_fact", "sales_amount") in failed or ("product_dim", "product_name") in failed
    with pytest.raises(PublishRefused):
        publish_extract(spark, wide_extract(star), gate, str(tmp_path / "strict"))
    assert latest_published(spark, str(tmp_path / "strict")) is None
    recorded = spark.read.parquet(str(tmp_path / "strict" / "runs" / "*" / "_quality_gate"))
    assert recorded.exceptAll(gate).isEmpty() and not recorded.where("not passed").isEmpty()
    root = str(tmp_path / "bi")
    extract = wide_extract(star)
    published = publish_extract(spark, extract, gate, root, blocking=KEY_CHECKS)
    assert published.exceptAll(extract).count() == 0 and extract.exceptAll(published).count() == 0
    republished = publish_extract(spark, extract, gate, root, blocking=KEY_CHECKS)
    assert republished.count() == extract.count()


def test_preview_and_sql_views(spark, inputs):
    from salesmart.plans.quality import table_preview
    from salesmart.plans.warehouse import register_star_views
    star = build_star(spark, inputs).star
    preview = table_preview(star.shipping_dim, ["ship_mode"]).collect()
    assert all(r.row_count == len(preview) for r in preview)
    assert [r.ship_mode for r in preview] == sorted(r.ship_mode for r in preview)
    names = register_star_views(star)
    assert "dw_sales_fact" in names
    n = spark.sql("SELECT count(*) AS n FROM dw_sales_fact f JOIN dw_calendar_dim c "
                  "ON f.order_date_id = c.date_id").first().n
    assert n == wide_extract(star).count()


def test_keys_follow_natural_order_and_repeat(spark, data_dir):
    from salesmart import jobs
    folder = os.path.join(data_dir, "sf0.001")
    first = [(r.cust_id, r.customer_id, r.customer_name, r.segment) for r in jobs.customer_dim(spark, folder).collect()]
    again = [(r.cust_id, r.customer_id, r.customer_name, r.segment) for r in jobs.customer_dim(spark, folder).collect()]
    assert sorted(first) == sorted(again)
    by_key = [t[1:] for t in sorted(first)]
    assert by_key == sorted(by_key)


def test_refresh_with_findings_stays_unpublished(spark, inputs, tmp_path):
    result = full_refresh(spark, inputs, str(tmp_path / "strict"))
    assert result.gate.where(~F.col("passed")).count() > 0
    assert not result.published and not (tmp_path / "strict" / "_published").exists()


def test_second_call_of_a_job_becomes_the_newest_run(spark, data_dir):
    from salesmart import jobs
    from salesmart.session import job_root
    folder = os.path.join(data_dir, "sf0.001")
    runs = []
    for _ in range(2):
        written = jobs.shipping_dim(spark, folder)
        runs.append(latest_published(spark, job_root(spark, "shipping")))
        assert runs[-1] in written.inputFiles()[0]
    assert runs[0] < runs[1]


def test_refresh_job_publishes_with_accepted_findings(spark, data_dir):
    from salesmart import jobs
    from salesmart.session import job_root
    root = job_root(spark, "warehouse")
    counts = dict(jobs.star_schema_full_refresh(spark, os.path.join(data_dir, "sf0.001")).collect())
    run = latest_published(spark, root)
    assert spark.read.parquet(f"{root}/runs/{run}/sales_fact").count() == counts["sales_fact"]
    assert not spark.read.parquet(f"{root}/runs/{run}/_quality_gate").where("not passed").isEmpty()


def test_duplicate_keys_stop_any_publication(spark, inputs, tmp_path):
    star = build_star(spark, inputs).star
    doubled = replace(star, sales_fact=star.sales_fact.unionByName(star.sales_fact.limit(1)))
    with pytest.raises(PublishRefused):
        publish_extract(spark, wide_extract(doubled), quality_gate(doubled), str(tmp_path), blocking=KEY_CHECKS)


def test_delta_load_keeps_keys_and_repeats_without_changes(spark, data_dir, tmp_path):
    from salesmart import jobs
    from salesmart.plans.delta_load import published_star
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    full_refresh(spark, read_inputs(spark, folder), root, blocking=KEY_CHECKS)
    before = published_star(spark, root)
    first = {r["table_name"]: r for r in jobs.star_schema_delta_load(spark, folder, root).collect()}
    after = published_star(spark, root)
    assert first["sales_fact"]["rows_added"] > 0 and first["customer_dim"]["rows_removed"] == 0
    for name, table in before.tables().items():
        if name != "sales_fact":
            assert table.exceptAll(getattr(after, name)).isEmpty()
    assert after.sales_fact.join(after.product_dim, "prod_id").count() == first["sales_fact"]["rows_after"]
    again = jobs.star_schema_delta_load(spark, folder, root).collect()
    assert all(r["rows_added"] == r["rows_changed"] == r["rows_removed"] == 0 for r in again)


def test_lines_meet_customers_without_product_texts(spark, tmp_path, monkeypatch):
    """Where customers are too many to broadcast, the lines shuffled to them carry keys for all other texts."""
    folder = write_inputs(spark, str(tmp_path), order_lines=[line(1), line(2)], region_managers=[("Ann Example", "East")])
    monkeypatch.setattr("salesmart.operators.joins.HELD_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_star(spark, read_inputs(spark, folder)).star.sales_fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [below for above, below in zip(plan.splitlines(), plan.splitlines()[1:])
                if "Exchange hashpartitioning(digest" in above and "xxhash64(customer_id" in below]
    assert shuffled and not any("product_name" in below for below in shuffled)


def test_lines_stay_in_place_where_tables_can_be_held(spark, tmp_path):
    """Lines are shuffled neither to customers and products nor to returned orders, whatever Spark would broadcast."""
    folder = write_inputs(spark, str(tmp_path), order_lines=[line(1), line(2)], region_managers=[("Ann Example", "East")])
    star = build_star(spark, read_inputs(spark, folder)).star
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (star.sales_fact, wide_extract(star))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:
        assert not any(f"Exchange hashpartitioning({key}" in plan
                       for key in ("digest", "customer_id", "cust_id", "product_id", "prod_id", "order_id"))


def test_gate_computes_each_table_once(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path), order_lines=[line(1), line(2)], region_managers=[("Ann Example", "East")])
    star = build_star(spark, read_inputs(spark, folder)).star
    twice = spark.range(7).select((F.col("id") % 6).alias("row_id"), F.lit(200000).alias("sales_amount"),
                                  F.lit(1).alias("profit"))
    gate = quality_gate(replace(star, sales_fact=twice))
    assert gate._jdf.queryExecution().executedPlan().toString().count("Range (0, 7") == 1
    found = {(r.column_name, r.check_name): r.violations for r in gate.where("table_name = 'sales_fact'").collect()}
    assert found == {("row_id", "primary_key"): 2, ("sales_amount", "numeric_range"): 7, ("profit", "numeric_range"): 0}
