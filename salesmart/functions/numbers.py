"""Exact decimal arithmetic for reports.

Money stays decimal end to end.  Spark sizes the scale of a decimal quotient
from the operands' precision, so operands are first cast to a *work type*
whose integer digits bound the real values; that leaves room for 10-20
fractional digits in the quotient.  Rounding happens once, at the end, half
away from zero (``round`` on decimals), and results get a fixed output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Work types: integer digits cover any realistic total, fraction digits keep
# quotients exact to well beyond the reported precision.
SUM_WORK = T.DecimalType(24, 4)      # sums of money or fractions
COUNT_WORK = T.DecimalType(19, 0)    # counts
MEAN_WORK = T.DecimalType(24, 14)    # means of fractions, scaled to percent
RATIO_WORK = T.DecimalType(28, 8)    # money per customer and similar ratios


def round_dec(x: Column, places: int) -> Column:
    """Round half away from zero and type the result as decimal(38, places)."""
    return F.round(x, places).cast(T.DecimalType(38, places))


def to_dec(x: Column, places: int) -> Column:
    """Exact (unrounded) value typed as decimal(38, places)."""
    return x.cast(T.DecimalType(38, places))


def ratio(num: Column, den: Column, num_work=SUM_WORK, den_work=COUNT_WORK) -> Column:
    """num / den with decimal arithmetic; NULL when den is 0 or NULL."""
    d = den.cast(den_work)
    return F.when(d != 0, F.try_divide(num.cast(num_work), d))


def margin_pct(profit: Column, sales: Column) -> Column:
    """100 * profit / sales, exact; NULL when sales is 0 or NULL."""
    s = sales.cast(SUM_WORK)
    return F.when(s != 0, F.try_divide(profit.cast(SUM_WORK) * 100, s))


def percent_change(cur: Column, prev: Column, work: T.DecimalType = SUM_WORK,
                   abs_base: bool = False) -> Column:
    """100 * (cur - prev) / prev, or over |prev| when ``abs_base``.

    Computed exactly in decimals; NULL when prev is NULL or 0; a
    total too large for ``work`` is an error.  With a signed
    base, a loss turning into a profit reads as a negative change; the
    absolute base makes it read as growth.
    """
    c = cur.cast(work)
    p = prev.cast(work)
    base = F.abs(p) if abs_base else p
    return F.when(p != 0, F.try_divide(c - p, base) * 100)
