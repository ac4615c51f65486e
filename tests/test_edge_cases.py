"""Edge cases on small made-up inputs: zero bases, rounding ties, shared regions, ties, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart import jobs
from tests.builders import line, write_inputs

D = Decimal


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = []
    # Twelve months of zero profit in 2017, then a profit in January 2018: the base is 0.
    for m in range(1, 13):
        rows.append(line(100 + m, order_id=f"Z{m}", order_date=dt.date(2017, m, 1), ship_date=dt.date(2017, m, 2),
                         sales=10, profit=0, discount=D("0.15") if m == 1 else D("0.1")))
    rows.append(line(200, order_id="Y1", order_date=dt.date(2018, 1, 3), ship_date=dt.date(2018, 1, 4),
                     sales=10, profit=5, discount=D("0.1")))
    # Mean discount 0.00125 -> 0.125 % -> rounds to 0.1 at one place; 0.0015 -> 0.15 % -> 0.2 (half away).
    rows.append(line(201, order_id="Y2", order_date=dt.date(2018, 2, 3), ship_date=dt.date(2018, 2, 4),
                     discount=D("0.0010"), region="West"))
    rows.append(line(202, order_id="Y2", order_date=dt.date(2018, 2, 3), ship_date=dt.date(2018, 2, 4),
                     discount=D("0.0020"), region="West"))
    # A customer recorded under two segments.
    rows.append(line(203, order_id="Y3", order_date=dt.date(2018, 3, 3), ship_date=dt.date(2018, 3, 4),
                     customer_id="CU-00002", segment="Consumer"))
    rows.append(line(204, order_id="Y3", order_date=dt.date(2018, 3, 3), ship_date=dt.date(2018, 3, 4),
                     customer_id="CU-00002", segment="Corporate"))
    # Eleven product-days of 2018 with equal profit: the tie at rank 10 goes by name.
    for i in range(11):
        rows.append(line(300 + i, order_id=f"T{i}", order_date=dt.date(2018, 6, 1), ship_date=dt.date(2018, 6, 2),
                         product_name=f"Item {chr(ord('K') - i)}", profit=1000))
    return write_inputs(spark, folder, order_lines=rows,
                        region_managers=[("Bea Example", "East"), ("Abe Example", "East"), ("Cy Example", "West")],
                        postal_fixes=[("Burlington", "Vermont", "05401")])


def test_zero_base_gives_null_change(spark, edge_dir):
    jan = [r for r in jobs.profit_yoy_monthly(spark, edge_dir).collect() if r.order_month == dt.date(2018, 1, 1)][0]
    assert jan.profit_prev_period == D("0.0") and jan.percent_difference is None
    got = {r.order_month: r for r in jobs.change_abs_base(spark, edge_dir).collect()}
    assert got[dt.date(2018, 1, 1)].percent_change is None


def test_discount_rounding_ties(spark, edge_dir):
    got = {r.order_month: r.discount_by_month for r in jobs.discount_yoy_monthly(spark, edge_dir).collect()}
    assert got[dt.date(2018, 2, 1)] == D("0.2")      # mean 0.0015 -> 0.15 % -> 0.2
    assert got[dt.date(2017, 1, 1)] == D("15.0")


def test_two_managers_share_a_region(spark, edge_dir):
    profit = {r.person: r.profit_manager for r in jobs.manager_profit(spark, edge_dir).collect()}
    assert profit["Abe Example"] == profit["Bea Example"]
    lookup = {r.row_id: r.manager_name for r in jobs.manager_lookup(spark, edge_dir).collect()}
    assert lookup[101] == "Abe Example" and lookup[201] == "Cy Example"
    geo = jobs.geography_dim(spark, edge_dir).collect()
    east = [r for r in geo if r.region == "East"]
    assert sorted(r.manager_name for r in east) == ["Abe Example", "Bea Example"]
    fact = {r.row_id: r.geo_id for r in jobs.sales_fact(spark, edge_dir).collect()}
    abe = {r.geo_id for r in east if r.manager_name == "Abe Example"}
    assert fact[101] in abe
    assert set(fact) == {r.row_id for r in jobs.staging_latest_versions(spark, edge_dir).collect()}


def test_customer_in_two_segments(spark, edge_dir):
    dims = [(r.customer_id, r.segment) for r in jobs.customer_dim(spark, edge_dir).collect()]
    assert ("CU-00002", "Consumer") in dims and ("CU-00002", "Corporate") in dims
    conflicts = {r.customer_id: r.variants for r in jobs.conflicting_customer_ids(spark, edge_dir).collect()}
    assert conflicts["CU-00002"] == 2
    fact_rows = {r.row_id for r in jobs.sales_fact(spark, edge_dir).collect()}
    assert {203, 204} <= fact_rows


def test_rank_ten_tie_broken_by_name(spark, edge_dir):
    names = [r.product_name for r in jobs.top_product_days(spark, edge_dir).collect()]
    assert len(names) == 10 and names == sorted(names) and "Item K" not in names


def test_empty_input(spark, tmp_path):
    folder = write_inputs(spark, str(tmp_path / "empty"))
    assert jobs.profit_yoy_monthly(spark, folder).count() == 0
    assert jobs.sales_fact(spark, folder).count() == 0
    card = jobs.filtered_scorecard(spark, folder).collect()
    assert len(card) == 1 and card[0].sales == D("0") and card[0].orders == 0 and card[0].mean_discount is None
    rec = jobs.row_reconciliation(spark, folder).first()
    assert (rec.staging_rows, rec.fact_rows, rec.matches) == (0, 0, True)
    gaps = jobs.gap_filled_profit_series(spark, folder).collect()
    assert len(gaps) == 72 and all(r.profit == 0 for r in gaps)
