"""The calendar around year ends, and the order of sorted reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesmart import jobs
from salesmart.plans.dimensions import calendar_dim


def test_calendar_columns(spark):
    days = calendar_dim(spark, "2014-12-20", "2021-01-10").collect()
    assert len(days) == (dt.date(2021, 1, 10) - dt.date(2014, 12, 20)).days + 1
    for day in days:
        date, (year, week, _) = day["date"], day["date"].isocalendar()
        assert tuple(day) == (int(f"{date:%Y%m%d}"), date, year, f"{date:%Y-%m}", (date.month + 2) // 3, date.month, week,
                              f"{date:%w}")


@pytest.mark.parametrize("name, keys", [
    ("returns_by_state", [("returned_sales_sum", True)]),
    ("category_month_breakdown", [("profit_sum", True), ("category", False)]),
    ("manager_profit", [("profit_manager", True)]),
])
def test_reports_come_sorted(spark, data_dir, name, keys):
    rows = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")).collect()
    expected = list(rows)
    for column, descending in reversed(keys):
        expected.sort(key=lambda r: r[column], reverse=descending)
    assert len(rows) > 1 and [[r[c] for c, _ in keys] for r in rows] == [[r[c] for c, _ in keys] for r in expected]
