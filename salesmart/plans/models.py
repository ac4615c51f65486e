"""Model-based analytics: customer segments, sales forecast, return risk.

Feature tables are built with grouped aggregations; models are fitted with
Spark MLlib (distributed k-means|| and logistic regression), except the
forecast, whose per-category fit runs on the already aggregated monthly
history (a few dozen rows per category) with ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import month_start
from salesmart.operators.materialise import materialise
from salesmart.plans.staging import order_return_status

# The forecast fit runs on Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


# --- customer segments -------------------------------------------------------

def customer_features(current: DataFrame) -> DataFrame:
    """Recency (days before the latest order date), frequency (orders) and spend per customer."""
    dated = current.where(F.col("customer_id").isNotNull())
    latest = dated.agg(F.max("order_date").alias("__latest"))
    per_customer = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales"))
    return (per_customer.crossJoin(F.broadcast(latest))
            .withColumn("recency_days",
                        F.coalesce(F.datediff("__latest", "last_order_date"), F.lit(0)).cast("double"))
            .drop("__latest"))


def customer_kmeans_segments(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers on scaled recency, order frequency and spend.

    Segment 0 is the cluster with the highest mean spend, then descending,
    so segment numbers keep their meaning between runs.  Without customers the
    result is empty.
    """
    feats = materialise(customer_features(current).select(
        "customer_id", "recency_days", "orders", "sales",
        F.log1p("recency_days").alias("f_recency"), F.log1p("orders").alias("f_orders"),
        _signed_log(F.col("sales")).alias("f_sales")), "customer-features")
    if feats.isEmpty():
        return feats.select("customer_id", F.lit(0).alias("segment"), F.col("recency_days").cast("int"), "orders",
                            F.col("sales").cast("decimal(38,4)"), F.array("f_sales").alias("scaled_features"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_orders", "f_sales"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    # Order clusters by mean spend: k rows, so ranking them is trivially bounded.
    rank = (scored.groupBy("cluster").agg(F.avg("sales").alias("__m"))
            .select("cluster", (F.row_number().over(Window.orderBy(F.desc("__m"), "cluster")) - 1)
                    .cast("int").alias("segment")))
    return (scored.join(F.broadcast(rank), "cluster")
            .select("customer_id", "segment", F.col("recency_days").cast("int").alias("recency_days"),
                    F.col("orders").cast("bigint").alias("orders"),
                    F.col("sales").cast("decimal(38,4)").alias("sales"),
                    vector_to_array("features").alias("scaled_features")))


# --- monthly sales forecast --------------------------------------------------

FORECAST_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("order_month", T.DateType()),
    T.StructField("sales_forecast", T.DoubleType()),
    T.StructField("method", T.StringType()),
])


def _months_between(a: pd.Timestamp, b: pd.Timestamp) -> int:
    return (b.year - a.year) * 12 + (b.month - a.month)


def fit_and_forecast(history: pd.DataFrame, horizon: int, start: str) -> pd.DataFrame:
    """Least-squares trend plus month-of-year effects on one category's monthly sales.

    Months missing from the history count as zero sales.  A slight penalty on
    trend and month effects settles what a short history leaves open, so every
    length of history is forecast in the same way.
    """
    category = history["category"].iloc[0]
    first_forecast = pd.Timestamp(start)
    months = pd.to_datetime(history["order_month"])
    t_hist = np.array([_months_between(first_forecast, m) for m in months], dtype=float)
    span = int(-t_hist.min()) if len(t_hist) else 0
    full_t = np.arange(-span, 0, dtype=float)
    y = np.zeros(len(full_t))
    for t, v in zip(t_hist, history["sales"].astype(float)):
        y[int(t) + span] = v
    future_t = np.arange(0, horizon, dtype=float)

    def design(t):
        moy = ((first_forecast.month - 1 + t) % 12).astype(int)
        X = np.zeros((len(t), 13))
        X[:, 0] = 1.0
        X[:, 1] = t / 12
        for i, m in enumerate(moy):
            if m > 0:
                X[i, 1 + m] = 1.0
        return X

    penalty = np.diag([0.0] + [1e-6] * 12)
    X = design(full_t)
    pred = design(future_t) @ np.linalg.solve(X.T @ X + penalty, X.T @ y)
    out_months = [(first_forecast + pd.DateOffset(months=int(t))).date() for t in future_t]
    return pd.DataFrame({"category": category, "order_month": out_months,
                         "sales_forecast": pred, "method": "trend+seasonal"})


def monthly_sales_forecast(current: DataFrame, horizon: int = 12,
                           calendar_start: str = "2000-01-01") -> DataFrame:
    """Next ``horizon`` months of sales per category from its whole monthly history.

    The history runs from the category's first month in the warehouse calendar
    (dates before ``calendar_start`` are typing errors) to the latest month
    that has lines, so a category without recent sales is forecast too.
    """
    dated = current.where((F.col("order_date") >= F.lit(calendar_start).cast("date")) & F.col("category").isNotNull())
    monthly = dated.groupBy("category", month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("sales").cast("double").alias("sales"))
    last = monthly.agg(F.max("order_month").alias("__last"))
    window = monthly.crossJoin(F.broadcast(last)).withColumn("__start", F.add_months("__last", 1))
    start_col = F.date_format("__start", "yyyy-MM-dd")

    def per_category(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_and_forecast(pdf, horizon, pdf["__start"].iloc[0])

    return (window.select("category", "order_month", "sales", start_col.alias("__start"))
            .groupBy("category").applyInPandas(per_category, FORECAST_SCHEMA))


# --- return risk -----------------------------------------------------------------

ORDER_CATEGORICAL = ["ship_mode", "segment", "region"]
ORDER_NUMERIC = ["lines", "log_sales", "quantity", "mean_discount", "margin", "ship_days"]


def order_features(current: DataFrame, returned_orders: DataFrame) -> DataFrame:
    """One row per order: size, value, discount, margin, shipping and category mix, plus the label."""
    lines = current.where(F.col("order_id").isNotNull())
    g = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity"),
        F.coalesce(F.avg("discount"), F.lit(0)).cast("double").alias("mean_discount"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("double").alias("profit"),
        F.coalesce(F.avg(F.datediff("ship_date", "order_date")), F.lit(0)).cast("double").alias("ship_days"),
        F.collect_set(F.coalesce("category", F.lit("unknown"))).alias("categories"),
        *[F.coalesce(F.min(c), F.lit("unknown")).alias(c) for c in ORDER_CATEGORICAL])
    g = g.select("*", _signed_log(F.col("sales")).alias("log_sales"),
                 F.when(F.col("sales") != 0, F.col("profit") / F.abs(F.col("sales"))).otherwise(0.0).alias("margin"))
    status = order_return_status(current, returned_orders)
    return g.join(status, "order_id").withColumn("label", F.col("returned").cast("double"))


def _is_test(order_id) -> F.Column:
    """Deterministic 20% hold-out by a hash of the order id."""
    return F.pmod(F.xxhash64(order_id), F.lit(5)) == 0


def return_risk_model(current: DataFrame, returned_orders: DataFrame, reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the training orders and score every order.

    Output: one row per order with its return probability, its actual
    returned flag and whether it was held out of training.  Without orders to
    train on the probability is NULL.
    """
    feats = materialise(order_features(current, returned_orders).withColumn("held_out", _is_test(F.col("order_id"))),
                        "order-features")
    training = feats.where(~F.col("held_out"))
    if training.isEmpty():
        return feats.select("order_id", F.lit(None).cast("double").alias("return_probability"), "returned", "held_out")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ORDER_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in ORDER_CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in ORDER_CATEGORICAL], handleInvalid="keep")
    pipeline = Pipeline(stages=[
        *indexers, encoder,
        CountVectorizer(inputCol="categories", outputCol="category_flags", binary=True),
        VectorAssembler(inputCols=[*ORDER_NUMERIC, "category_flags", *[f"{c}_oh" for c in ORDER_CATEGORICAL]],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    model = pipeline.fit(training)
    scored = model.transform(feats)
    return scored.select("order_id", vector_to_array("probability")[1].alias("return_probability"),
                         "returned", "held_out")
