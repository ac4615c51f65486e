"""The shared list of headline metrics.

Every report and dashboard table that shows "sales, profit, orders,
customers, mean discount, margin, sales per customer" builds them here, so
the definitions agree everywhere.  A metric can be restricted to a row mask
(``F.when(mask, x)``), which lets one aggregation pass compute the same
metric for several periods side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.numbers import COUNT_WORK, MEAN_WORK, RATIO_WORK, SUM_WORK, margin_pct, ratio

METRIC_NAMES = ("sales", "profit", "orders", "customers", "quantity", "mean_discount", "margin",
                "sales_per_customer")

# Work type used when comparing two values of a metric exactly.
METRIC_WORK: dict[str, T.DecimalType] = {
    "sales": SUM_WORK, "profit": SUM_WORK, "quantity": COUNT_WORK,
    "orders": COUNT_WORK, "customers": COUNT_WORK,
    "mean_discount": MEAN_WORK, "margin": RATIO_WORK, "sales_per_customer": RATIO_WORK,
}


@dataclass(frozen=True)
class Columns:
    """Which input columns hold the measures (staging and extract name them differently)."""

    sales: str = "sales"
    profit: str = "profit"
    order_id: str = "order_id"
    customer_id: str = "customer_id"
    quantity: str = "quantity"
    discount: str = "discount"


STAGING = Columns()
EXTRACT = Columns(sales="sales_amount", discount="discount_percent")


def metric_aggregates(cols: Columns = STAGING, mask: Column | None = None,
                      empty_as_zero: bool = False) -> dict[str, Column]:
    """Aggregate expressions of every metric, optionally over masked rows only.

    With ``empty_as_zero`` sums over no (non-NULL) rows are 0 instead of NULL;
    counts are always 0 then, while means and ratios stay NULL.
    """
    def m(name: str) -> Column:
        c = F.col(name)
        return F.when(mask, c) if mask is not None else c

    def total(name: str) -> Column:
        s = F.sum(m(name))
        return F.coalesce(s, F.lit(0)) if empty_as_zero else s

    sales = total(cols.sales)
    profit = total(cols.profit)
    orders = F.count_distinct(m(cols.order_id))
    customers = F.count_distinct(m(cols.customer_id))
    quantity = total(cols.quantity)
    return {
        "sales": sales,
        "profit": profit,
        "orders": orders,
        "customers": customers,
        "quantity": quantity,
        "mean_discount": ratio(F.sum(m(cols.discount)) * 100, F.count(m(cols.discount))),
        "margin": margin_pct(profit, sales),
        "sales_per_customer": ratio(sales, customers),
    }


def select_metrics(names, cols: Columns = STAGING, mask: Column | None = None,
                   empty_as_zero: bool = False, suffix: str = "") -> list[Column]:
    aggs = metric_aggregates(cols, mask, empty_as_zero)
    return [aggs[n].alias(n + suffix) for n in names]
