"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans import approx
from salesmart.plans.staging import staging_versions
from salesmart.sources.tables import read_input


def _current(spark, data_dir):
    return staging_versions(read_input(spark, os.path.join(data_dir, "sf0.01"), "order_lines")).current


def test_distinct_estimates_within_five_percent(spark, data_dir):
    cur = _current(spark, data_dir)
    est = {r.order_month: r.customers_estimate for r in approx.approx_distinct_customers_monthly(cur).collect()}
    exact = {r.m: r.n for r in cur.where(F.col("order_date").isNotNull()).groupBy(
        month_start(F.col("order_date")).alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est2 = {(r.state, r.year): r.orders_estimate for r in approx.approx_orders_by_state_year(cur).collect()}
    exact2 = {(r.state, r.y): r.n for r in cur.where(F.col("order_date").isNotNull()).groupBy(
        "state", F.year("order_date").alias("y")).agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(est2) == set(exact2)
    assert all(abs(est2[k] - exact2[k]) <= 0.05 * exact2[k] for k in exact2)


def test_quantiles_within_rank_error(spark, data_dir):
    cur = _current(spark, data_dir)
    got = {r.category: r for r in approx.approx_profit_quantiles(cur).collect()}
    values = {}
    for r in cur.where(F.col("profit").isNotNull()).select("category", "profit").collect():
        values.setdefault(r.category, []).append(r.profit)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].lines == n
        for q, v in ((0.1, got[cat].p10), (0.5, got[cat].p50), (0.9, got[cat].p90)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi))) <= 0.01 * n + 1
