"""Analyses that no SQL states briefly, on small made-up input, and laws of the others."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.identities import customer_identity_groups
from salesmart.plans.shifts import level_parts, sales_shift_detection
from tests.builders import write_inputs


def naive_parts(values, start=0):
    """The rule of the search in plain floating-point arithmetic."""
    n, mean = len(values), sum(values) / len(values)
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    strays = [abs(sum(values[:k]) - k * mean) for k in range(1, n)]
    if strays and max(strays) > 1.358 * spread * math.sqrt(n):
        at = strays.index(max(strays)) + 1
        return naive_parts(values[:at], start) + naive_parts(values[at:], start + at)
    return [(start, start + n)]


def test_shifts_follow_the_rule():
    pick = random.Random(2)
    for _ in range(300):
        values = [pick.randint(0, 90) + pick.choice([0, 0, 300]) * (i > 20) for i in range(pick.randint(1, 60))]
        assert list(level_parts(values)) == naive_parts(values)


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    pick = random.Random(3)
    rows = []
    for month in range(48):
        day = dt.date(2016 + month // 12, month % 12 + 1, 15)
        rows += [("Ohio", "Steady", day, 100.0 + pick.randint(-20, 20)), ("Ohio", "Rising", day, 300.0 if month > 29 else 100.0)]
    extract = spark.createDataFrame(rows, "state string, category string, order_date date, sales_amount double").withColumn(
        "sales_amount", F.col("sales_amount").cast("decimal(18,4)"))
    found = [tuple(r) for r in sales_shift_detection(extract).collect()]
    assert found == [("Ohio", "Rising", dt.date(2018, 7, 1), 100, 300)]


def test_shifts_cover_the_given_tables(spark, data_dir):
    found = jobs.sales_shift_detection(spark, os.path.join(data_dir, "sf0.001"))
    assert found.count() == found.select("state", "category", "shift_month").distinct().count()


def test_accounts_with_one_edit_are_linked(spark):
    """All accounts are made up."""
    rows = [(9, "Ann Lee", "a@x.example", "1"), (2, " ann  LEE", "b@x.example", "1"), (3, "Ann Le", None, "1"),
            (4, "Ann Leé", "A@x.example ", None), (5, "Anna Leee", "a@x.example", "1"), (6, "Ann Lee", None, "2"),
            (7, "", "a@x.example", "1"), (8, None, "a@x.example", "1"), (10, "nAn Lee", "a@x.example", "1"), (1, "B", "", "")]
    accounts = spark.createDataFrame(rows, "account_id long, customer_name string, email string, postal_code string")
    found = {r[0]: (r[1], r[2]) for r in customer_identity_groups(accounts).collect()}
    assert found == {i: (2, 4) if i in (2, 3, 4, 9) else (i, 1) for i, *_ in rows}


def test_reports_of_one_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = dict(jobs.kpi_report_run(spark, folder).collect())
    assert len(counts) == 11 and counts == dict(jobs.kpi_report_run(spark, folder).collect())
    assert counts["profit_yoy_monthly"] == jobs.profit_yoy_monthly(spark, folder).count()


def test_history_agrees_with_the_current_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    present = jobs.order_line_history(spark, folder).where("valid_to is null").drop("valid_from", "valid_to")
    current = jobs.staging_latest_versions(spark, folder).drop("loaded_at")
    assert present.exceptAll(current).isEmpty() and current.exceptAll(present).isEmpty()


def test_analyses_of_empty_tables(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path))
    for job in (jobs.order_line_history, jobs.reported_profit_triangle, jobs.dashboard_filter_cube, jobs.product_id_repair,
                jobs.subcategory_affinity, jobs.customer_cohort_retention, jobs.sales_shift_detection, jobs.place_gap_repair):
        assert job(spark, folder).isEmpty()
