"""Months in which the sales of a category in a state moved to another level for good.

A series of monthly sales is cut where the sum so far strays furthest from what
the overall mean predicts, if it strays further than chance allows; each part is
then searched likewise.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shipped to the Python workers by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A level series strays further than this only once in twenty times (Kolmogorov's distribution).
LIMIT_PER_MILLE = 1358
SHIFTS_SCHEMA = "state string, category string, shift_month date, mean_before decimal(38,2), mean_after decimal(38,2)"


def find_shift(values: list[int]) -> int | None:
    """How many values stand before the shift; None without one.  Whole numbers keep the comparison exact."""
    n, total = len(values), sum(values)
    spread = n * sum(v * v for v in values) - total * total
    so_far, furthest, at = 0, 0, None
    for k, value in enumerate(values[:-1], 1):
        so_far += value
        if abs(n * so_far - k * total) > furthest:
            furthest, at = abs(n * so_far - k * total), k
    return at if 10 ** 6 * furthest ** 2 > LIMIT_PER_MILLE ** 2 * n * spread else None


def level_parts(values: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the parts without a shift, in order."""
    waiting = [(0, len(values))]
    while waiting:
        start, end = waiting.pop()
        shift = find_shift(values[start:end])
        if shift is None:
            yield start, end
        else:
            waiting += [(start + shift, end), (start, start + shift)]


def sales_shift_detection(extract: DataFrame) -> DataFrame:
    """One row per shift of a state and category, with the mean monthly sales on both sides.

    Lines are summed by month first, so a series is as long as the calendar, however many lines it has.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    months = extract.groupBy("state", "category", number.alias("month")).agg(
        (F.sum("sales_amount") * 10_000).cast("decimal(38,0)").alias("sales"))
    first, last = extract.agg(F.min(number), F.max(number)).first()

    def search(series: pd.DataFrame) -> pd.DataFrame:
        values = [0] * (last - first + 1)
        for month, sales in zip(series["month"], series["sales"]):
            values[month - first] = int(sales)
        parts = list(level_parts(values))
        means = [(Decimal(sum(values[a:b])) / (b - a) / 10_000).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in parts]
        rows = [(series["state"].iloc[0], series["category"].iloc[0], dt.date((first + a) // 12, (first + a) % 12 + 1, 1),
                 before, after) for (a, _), before, after in zip(parts[1:], means, means[1:])]
        return pd.DataFrame(rows, columns=["state", "category", "shift_month", "mean_before", "mean_after"])

    return months.groupBy("state", "category").applyInPandas(search, SHIFTS_SCHEMA)
