"""Model-based analytics: brute-force, exact-recovery and held-out checks."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.plans import models
from salesmart.plans.staging import staging_versions
from salesmart.schemas import ORDER_LINE_SCHEMA, RETURNED_ORDERS_SCHEMA
from salesmart.sources.tables import read_input
from tests.builders import line


def test_segments_are_nearest_centres(spark, data_dir):
    cur = staging_versions(read_input(spark, os.path.join(data_dir, "sf0.01"), "order_lines")).current
    seg = models.customer_kmeans_segments(cur, k=4).toPandas()
    assert seg["customer_id"].is_unique and set(seg["segment"]) == {0, 1, 2, 3}
    x = np.array(seg["scaled_features"].tolist())
    centres = np.array([x[seg["segment"] == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == seg["segment"].to_numpy()).mean() > 0.95
    spend = seg.groupby("segment")["sales"].apply(lambda s: float(np.mean([float(v) for v in s])))
    assert list(spend.sort_values(ascending=False).index) == [0, 1, 2, 3]


def test_forecast_recovers_trend_and_season():
    months = pd.date_range("2017-01-01", periods=36, freq="MS")
    season = [5, -3, 0, 2, 4, -1, -6, 1, 3, 0, -2, 7]
    sales = [100 + 2.5 * i + season[m.month - 1] for i, m in enumerate(months)]
    hist = pd.DataFrame({"category": "Lamps", "order_month": months.date, "sales": sales})
    out = models.fit_and_forecast(hist, 12, "2020-01-01")
    expected = [100 + 2.5 * (36 + i) + season[i] for i in range(12)]
    assert np.allclose(out["sales_forecast"], expected) and out["method"].iloc[0] == "trend+seasonal"


def test_short_history_and_idle_category_are_forecast(spark):
    # Made-up sales: ten months of lamps, and desks that stopped selling four years earlier.
    rows = [line(m, order_date=dt.date(2019, m, 5), category="Lamps", sales=100) for m in range(1, 11)]
    rows.append(line(99, order_date=dt.date(2015, 3, 1), category="Desks", sales=100))
    out = models.monthly_sales_forecast(spark.createDataFrame(rows, ORDER_LINE_SCHEMA)).toPandas()
    assert out.groupby("category").size().to_dict() == {"Lamps": 12, "Desks": 12}
    assert np.isfinite(out["sales_forecast"]).all()


def test_missing_input_column_is_an_error(spark, scratch):
    spark.createDataFrame([("Ann",)], "person string").write.parquet(f"{scratch}/region_managers.parquet")
    with pytest.raises(ValueError, match="region"):
        read_input(spark, scratch, "region_managers")


def test_forecast_job_shape(spark, data_dir):
    cur = staging_versions(read_input(spark, os.path.join(data_dir, "sf0.01"), "order_lines")).current
    f = models.monthly_sales_forecast(cur).toPandas()
    cats = {r.category for r in cur.where(F.col("category").isNotNull()).select("category").distinct().collect()}
    assert set(f["category"]) == cats
    assert (f.groupby("category").size() == 12).all()
    assert f["order_month"].min() == dt.date(2021, 1, 1)


def test_return_risk_separates_held_out_orders(spark):
    # Made-up orders: deep discounts are returned far more often.
    rnd = random.Random(5)
    rows, notices = [], []
    for i in range(3000):
        discount = rnd.choice([0.0, 0.1, 0.2, 0.6, 0.7, 0.8])
        oid = f"O-{i:05d}"
        rows.append(line(i, order_id=oid, discount=discount, sales=rnd.randint(10, 500),
                         profit=rnd.randint(-50, 50), ship_mode=rnd.choice(["Standard", "Express"])))
        if rnd.random() < (0.8 if discount >= 0.6 else 0.05):
            notices.append((oid, "Yes"))
    scored = models.return_risk_model(spark.createDataFrame(rows, ORDER_LINE_SCHEMA),
                                      spark.createDataFrame(notices, RETURNED_ORDERS_SCHEMA)).toPandas()
    assert len(scored) == 3000
    test = scored[scored["held_out"]]
    pos = test[test["returned"]]["return_probability"].to_numpy()
    neg = test[~test["returned"]]["return_probability"].to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.8


def test_models_of_no_orders_return_no_rows(spark):
    lines = spark.createDataFrame([], ORDER_LINE_SCHEMA)
    returned = spark.createDataFrame([], RETURNED_ORDERS_SCHEMA)
    assert models.customer_kmeans_segments(lines).collect() == []
    assert models.return_risk_model(lines, returned).collect() == []
