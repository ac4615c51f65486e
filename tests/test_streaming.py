"""Streaming jobs converge to the batch answers, including across a restart from checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.plans.staging import staging_versions
from salesmart.schemas import ORDER_LINE_SCHEMA, RETURNED_ORDERS_SCHEMA
from salesmart.sources.tables import read_input
from salesmart.streaming.common import stream_path
from salesmart.streaming.monitor import (load_monitor_totals, load_monitor_view, return_status_totals,
                                         return_status_view, run_totals)
from salesmart.streaming.monthly_profit import monthly_profit_view, run_monthly_profit
from salesmart.streaming.returned_sales import returned_sales_view, run_returned_sales
from tests.builders import line


def _split(df, n):
    parts = df.randomSplit([1.0] * n, seed=3)
    return [p for p in parts]


def _batch_monthly(df):
    cur = staging_versions(df).current.where(F.col("order_date").isNotNull())
    return {r.m: (r.p, r.s, r.n) for r in cur.groupBy(month_start(F.col("order_date")).alias("m")).agg(
        F.sum("profit").alias("p"), F.sum("sales").alias("s"), F.count(F.lit(1)).alias("n")).collect()}


def test_monthly_profit_follows_corrections(spark, tmp_path):
    t0 = dt.datetime(2021, 1, 1)
    first = [line(1, order_date=dt.date(2020, 1, 5), sales=10, profit=1, loaded_at=t0),
             line(2, order_date=dt.date(2020, 1, 6), sales=20, profit=None, loaded_at=t0),
             line(3, order_date=dt.date(2020, 2, 1), sales=30, profit=3, loaded_at=t0),
             line(4, order_date=None, sales=5, profit=5, loaded_at=t0)]
    second = [line(1, order_date=dt.date(2020, 3, 5), sales=11, profit=2, loaded_at=t0.replace(month=2)),
              line(3, order_date=dt.date(2020, 2, 1), sales=31, profit=3, loaded_at=t0),   # tie -> conflict
              line(5, order_date=dt.date(2019, 6, 1), sales=7, profit=-7, loaded_at=t0.replace(month=3)),
              line(1, order_date=dt.date(2020, 1, 5), sales=10, profit=1, loaded_at=t0)]  # stale repeat
    src = str(tmp_path / "lines")
    spark.createDataFrame(first, ORDER_LINE_SCHEMA).write.parquet(f"{src}/a")
    out, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    run_monthly_profit(stream_path(spark, f"{src}/*", ORDER_LINE_SCHEMA), out, ck)
    spark.createDataFrame(second, ORDER_LINE_SCHEMA).write.parquet(f"{src}/b")
    run_monthly_profit(stream_path(spark, f"{src}/*", ORDER_LINE_SCHEMA), out, ck)
    got = {r.order_month: (r.profit, r.sales, r.lines) for r in monthly_profit_view(spark, out).collect()}
    expected = _batch_monthly(spark.createDataFrame(first + second, ORDER_LINE_SCHEMA))
    assert got == expected
    assert got[dt.date(2020, 1, 1)] == (None, Decimal("20.0000"), 1)


def test_monthly_profit_runs_no_python_per_line(spark, tmp_path, capsys):
    spark.createDataFrame([line(1), line(2)], ORDER_LINE_SCHEMA).write.parquet(str(tmp_path / "lines" / "a"))
    query = run_monthly_profit(stream_path(spark, str(tmp_path / "lines" / "*"), ORDER_LINE_SCHEMA),
                               str(tmp_path / "log"), str(tmp_path / "ck"))
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_monitors_survive_restart(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_input(spark, folder, "order_lines")
    notices = read_input(spark, folder, "returned_orders")
    for name, df, schema in (("lines", lines, ORDER_LINE_SCHEMA), ("notices", notices, RETURNED_ORDERS_SCHEMA)):
        a, b = _split(df, 2)
        a.write.parquet(str(tmp_path / name / "a"))
        src = str(tmp_path / name / "*")
        totals = load_monitor_totals if name == "lines" else return_status_totals
        log, ck = str(tmp_path / f"{name}_log"), str(tmp_path / f"{name}_ck")
        run_totals(totals(stream_path(spark, src, schema)), log, ck)
        b.write.parquet(str(tmp_path / name / "b"))
        run_totals(totals(stream_path(spark, src, schema)), log, ck)
    view = {r.load_date: (r.loaded_rows, r.late_rows, r.undated_rows)
            for r in load_monitor_view(spark, str(tmp_path / "lines_log")).collect()}
    batch = {r.load_date: (r.loaded_rows, r.late_rows, r.undated_rows) for r in load_monitor_totals(lines).collect()}
    assert view == batch
    status = {r.order_id: r.returned for r in return_status_view(spark, str(tmp_path / "notices_log")).collect()}
    assert status == {r.order_id: r.returned for r in return_status_totals(notices).collect()}


def test_returned_sales_in_any_order_of_arrival(spark, tmp_path):
    """Notices before and after their lines, and a correction that moves a line to another order and state."""
    t0 = dt.datetime(2021, 1, 1)
    arrivals = [
        ([line(1, order_id="A", state="Ohio", sales=10, profit=1, loaded_at=t0),
          line(2, order_id="B", state="Ohio", sales=20, profit=2, loaded_at=t0)], [("B", " yes "), ("C", "No"), (None, "Yes")]),
        ([line(1, order_id="C", state="Utah", sales=11, profit=None, loaded_at=t0.replace(month=2)),
          line(3, order_id=None, state="Ohio", sales=5, profit=5, loaded_at=t0)], [("C", "YES"), ("B", "Yes")]),
        ([line(1, order_id="A", state="Ohio", sales=10, profit=1, loaded_at=t0)], [("A", "Yes")])]
    root, seen = str(tmp_path), []
    for i, (lines, notices) in enumerate(arrivals):
        spark.createDataFrame(lines, ORDER_LINE_SCHEMA).write.parquet(f"{root}/in/lines/{i}")
        spark.createDataFrame(notices, RETURNED_ORDERS_SCHEMA).write.parquet(f"{root}/in/notices/{i}")
        run_returned_sales(stream_path(spark, f"{root}/in/lines/*", ORDER_LINE_SCHEMA),
                           stream_path(spark, f"{root}/in/notices/*", RETURNED_ORDERS_SCHEMA), f"{root}/out")
        seen.append({r[0]: tuple(map(int, r[1:])) for r in returned_sales_view(spark, f"{root}/out").collect()})
    both = {"Ohio": (1, 20, 2), "Utah": (1, 11, 0)}
    assert seen == [{"Ohio": (1, 20, 2)}, both, both]


def test_load_day_is_utc_in_any_session_zone(spark):
    import datetime as dt2
    from salesmart.functions.dates import utc_day
    df = spark.createDataFrame([(dt2.datetime(2021, 1, 1, 23, 30, tzinfo=dt2.timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_day(F.col("ts")).alias("d")).first().d == dt2.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
