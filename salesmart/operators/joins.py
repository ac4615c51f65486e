"""Lookup joins.

Whether a side is broadcast is mostly left to Spark: small tables are read from
Parquet, so the planner knows their size, and adaptive execution can still
switch a join once it sees the real shuffle sizes.  Where many rows meet a table
of medium size, the table's row count decides: shuffling all those rows would
cost far more than holding the table on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many rows of a few short texts (some 300 MB) are held by every executor.
HELD_ROWS = 2_000_000


def lookup_first(left: DataFrame, table: DataFrame, key: str, value: str, alias: str, how: str = "left") -> DataFrame:
    """Spreadsheet-style lookup: add ``alias`` = least ``value`` per ``key``.

    The table is first reduced to one row per key, so the join never adds
    rows to ``left``; keys without a match (or NULL keys) get NULL, or are
    dropped with ``how="inner"``.
    """
    one_per_key = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(alias))
    return left.join(one_per_key, key, how)


def held(table: DataFrame, most: int | None = None) -> DataFrame:
    """``table`` as the smaller side of a join: held by every executor up to ``most`` rows, else hashed by parts.

    Neither way sorts the rows that meet it.  The rows are counted first, so ``table`` should be a stored one.
    """
    return table.hint("broadcast" if table.count() <= (most or HELD_ROWS) else "shuffle_hash")


def number_rows(rows: DataFrame, table: DataFrame, columns: list[str], number: str) -> DataFrame:
    """Inner join that replaces ``columns`` by the ``number`` of the ``table`` row that agrees in all of them.

    A 64-bit digest stands for the columns, which keeps both the table and any
    rows that have to be shuffled narrow.  Should two rows of the table share a
    digest, the columns themselves are compared.
    """
    digest = F.xxhash64(*columns).alias("digest")
    numbers = table.dropna(subset=columns).select(digest, number)
    if not numbers.groupBy("digest").count().where("count > 1").isEmpty():
        return rows.join(table.select(number, *columns), columns).drop(*columns)
    others = [c for c in rows.columns if c not in columns]
    return rows.dropna(subset=columns).select(*others, digest).join(held(numbers), "digest").drop("digest")
