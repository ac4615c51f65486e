"""A small invented fixture whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart import jobs
from tests.builders import line, write_inputs

D = Decimal


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("known"))
    rows = [
        line(1, order_id="A", order_date=dt.date(2017, 1, 1), ship_date=dt.date(2017, 1, 1), city="Burlington",
             state="Vermont", postal_code=None, product_id="P1", product_name="Lamp", sales=100, profit=-50),
        line(2, order_id="A", order_date=dt.date(2017, 1, 1), ship_date=dt.date(2017, 1, 1), city="Burlington",
             state="Vermont", postal_code=None, product_id="P2", product_name="Desk", sales=200, profit=-50),
        line(3, order_id="B", order_date=dt.date(2018, 1, 15), ship_date=dt.date(2018, 1, 15), city="Burlington",
             state="Iowa", postal_code="52601", product_id="P1", product_name="Lamp", sales=300, profit=30),
        line(4, order_id="C", order_date=dt.date(2018, 1, 20), ship_date=dt.date(2018, 1, 20), city="Burlington",
             state="Iowa", postal_code="52601", product_id="P1", product_name="Lamp XL", sales=150, profit=20),
        line(5, order_id="D", order_date=dt.date(2018, 3, 5), ship_date=dt.date(2018, 3, 5), city="Burlington",
             state="Iowa", postal_code="52601", product_id="P1", product_name="Lamp", sales=80, profit=25),
    ]
    return write_inputs(spark, folder, order_lines=rows,
                        returned_orders=[("A", "Yes"), ("A", "Yes")],
                        region_managers=[("Pat Example", "East")],
                        postal_fixes=[("Burlington", "Vermont", "05401")])


def test_null_audit_and_repair(spark, fixture_dir):
    audit = jobs.null_geography_audit(spark, fixture_dir).collect()
    assert [(r.city, r.state, r.postal_code) for r in audit] == [("Burlington", "Vermont", None)]
    repaired = {r.row_id: r.postal_code for r in jobs.staging_postal_repair(spark, fixture_dir).collect()}
    assert repaired == {1: "05401", 2: "05401", 3: "52601", 4: "52601", 5: "52601"}


def test_fact_rows_and_status(spark, fixture_dir):
    fact = sorted((r.row_id, r.status_id) for r in jobs.sales_fact(spark, fixture_dir).collect())
    assert fact == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    rec = jobs.row_reconciliation(spark, fixture_dir).first()
    assert (rec.staging_rows, rec.fact_rows, rec.matches) == (5, 5, True)


def test_iso_year_totals(spark, fixture_dir):
    got = {r.year: (r.profit, r.sales) for r in jobs.yearly_totals_iso(spark, fixture_dir).collect()}
    assert got == {2016: (D("-100.0"), D("300.0")), 2018: (D("75.0"), D("530.0"))}


def test_conflicting_product_ids(spark, fixture_dir):
    got = [(r.product_id, r.variants) for r in jobs.conflicting_product_ids(spark, fixture_dir).collect()]
    assert got == [("P1", 2)]


def test_profit_yoy_has_no_comparisons(spark, fixture_dir):
    rows = jobs.profit_yoy_monthly(spark, fixture_dir).collect()
    assert len(rows) == 3
    assert all(r.profit_prev_period is None and r.percent_difference is None for r in rows)


def test_yearly_change_2018(spark, fixture_dir):
    r = [x for x in jobs.yearly_kpi_change(spark, fixture_dir).collect() if x.year == dt.date(2018, 1, 1)][0]
    assert (r.profit, r.profit_change) == (D("75.0"), D("-175.0"))
    assert (r.sales, r.sales_change) == (D("530.0"), D("76.7"))
    assert (r.orders, r.orders_change) == (3, D("200.0"))
    assert (r.profit_margin, r.profit_margin_change) == (D("14.2"), D("-142.5"))


def test_returns_by_state_counts_lines(spark, fixture_dir):
    got = [(r.state, r.returned_sales_sum, r.returned_order_count)
           for r in jobs.returns_by_state(spark, fixture_dir).collect()]
    assert got == [("Vermont", D("300.0000"), 2)]


def test_top_products(spark, fixture_dir):
    days = [(r.product_name, r.profit_sum) for r in jobs.top_product_days(spark, fixture_dir).collect()]
    assert days == [("Lamp", D("30.00")), ("Lamp", D("25.00")), ("Lamp XL", D("20.00"))]
    names = [(r.product_name, r.profit_sum) for r in jobs.top_products_by_name(spark, fixture_dir).collect()]
    assert names == [("Lamp", D("55.00")), ("Lamp XL", D("20.00"))]


def test_change_over_absolute_base(spark, fixture_dir):
    got = {r.order_month: r for r in jobs.change_abs_base(spark, fixture_dir).collect()}
    jan = got[dt.date(2018, 1, 1)]
    assert (jan.current_value, jan.previous_value, jan.percent_change) == (D("50"), D("-100"), D("150.0"))


def test_gap_filled_series(spark, fixture_dir):
    from salesmart.plans import dashboard
    from salesmart.plans.facts import wide_extract
    from salesmart.plans.warehouse import build_star
    from salesmart.sources.tables import read_inputs
    extract = wide_extract(build_star(spark, read_inputs(spark, fixture_dir)).star)
    got = {r.order_month: r.profit for r in
           dashboard.gap_filled_profit_series(spark, extract, None, "2018-01", "2018-03").collect()}
    assert got == {dt.date(2018, 1, 1): D("50"), dt.date(2018, 2, 1): D("0"), dt.date(2018, 3, 1): D("25")}
