"""Reduce re-delivered rows to the current version of each key.

A key may arrive several times: exact repeats, corrections with a later load
time, and occasionally two different rows with the same load time.  The
current version is the row with the greatest load time; when two *different*
rows share it, the key is quarantined instead of guessing.

Most keys arrive once, and their rows are current as they are.  So a count per
key, which shuffles nothing but keys, first finds those that arrive again.  Only
their rows are compared; all others stay where they were read.

Rows are compared in a single aggregation keyed by the row key.  A digest stands
for the whole row, so only the columns a caller needs cross the shuffle.  For each
key the greatest ``(load time, digest)`` and the least ``(-load time, digest)`` both
come from the rows at the latest load time, and their digests agree exactly
when all those rows are identical.  Partial aggregation folds every key to one
row per map task before the shuffle, so a key delivered millions of times (or
a large group of exact copies) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialise import materialise

# Load times are compared in microseconds; a missing one is older than any other.
_OLDEST = -(2 ** 62)
# Up to so many keys (about 100 MB) are held by every executor; more are met by shuffling rows to them.
HELD_KEYS = 4_000_000
# Rows whose keys one task counts, about; their tables of keys take some 200 MB.
COUNTED_ROWS = 1_000_000


@dataclass(frozen=True)
class Versions:
    """Current rows and the quarantined keys (all versions of each)."""

    current: DataFrame
    rows: DataFrame
    decided: DataFrame
    key: str

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every row of the keys in conflict.  They are written first, so that few of them are not met by a shuffle."""
        conflicts = materialise(self.decided.where(~F.col("is_current")).select(F.col(self.key).alias("conflicting")),
                                "conflicting-keys")
        held = F.broadcast(conflicts) if conflicts.count() <= HELD_KEYS else conflicts
        return self.rows.join(held, self.rows[self.key].eqNullSafe(F.col("conflicting")), "left_semi")


def row_digest(columns: list[str]) -> Column:
    """64-bit digest of a row; the NULL flags tell which column lacks a value, which the hash alone skips."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def decide_versions(rows: DataFrame, key: str = "row_id", order_col: str = "loaded_at",
                    columns: list[str] | None = None, also: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key``: its latest version and ``is_current``, false where the latest versions differ.

    ``columns`` are the ones to keep beside the key, by default all; whole
    rows are compared in any case.  ``also`` adds named aggregates over all
    versions of a key.
    """
    payload = [c for c in rows.columns if c != key]
    kept = _kept(rows, key, columns)
    loaded = F.coalesce(F.unix_micros(F.col(order_col)), F.lit(_OLDEST))
    digest = row_digest(payload).alias("digest")
    newest = F.max(F.struct(loaded.alias("loaded"), digest, *[F.col(c).alias(f"v_{c}") for c in kept]))
    other = F.min(F.struct((-loaded).alias("loaded"), digest))
    folded = rows.groupBy(key).agg(newest.alias("newest"), other.alias("other"), *also)
    return folded.select(key, *[F.col("newest")[f"v_{c}"].alias(c) for c in kept],
                         *folded.columns[3:],
                         (F.col("newest")["digest"] == F.col("other")["digest"]).alias("is_current"))


def _kept(rows: DataFrame, key: str, columns: list[str] | None) -> list[str]:
    return [c for c in rows.columns if c != key and (columns is None or c in columns)]


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several of ``rows`` have, without NULL.

    Keys are dealt to so many tasks that each holds about as many, however large the table is.
    """
    tasks = rows.count() // COUNTED_ROWS + 1
    return rows.where(F.col(key).isNotNull()).select(key).repartition(tasks, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("copies")).where("copies > 1").select(key)


def decide_table(rows: DataFrame, key: str = "row_id", order_col: str = "loaded_at",
                 columns: list[str] | None = None) -> DataFrame:
    """The result of :func:`decide_versions` for a stored table, comparing only rows whose key occurs again.

    The comparison is written to the shared work folder, so the result can be read several times.
    """
    again = materialise(repeated_keys(rows, key), "repeated-keys")
    if again.count() > HELD_KEYS:
        return materialise(decide_versions(rows, key, order_col, columns), "line-versions")
    repeated = rows.join(F.broadcast(again), key, "left_semi").unionByName(rows.where(F.col(key).isNull()))
    compared = materialise(decide_versions(repeated, key, order_col, columns), "line-versions")
    single = rows.where(F.col(key).isNotNull()).join(F.broadcast(again), key, "left_anti")
    return single.select(key, *_kept(rows, key, columns), F.lit(True).alias("is_current")).unionByName(compared)


def split_versions(rows: DataFrame, decided: DataFrame, key: str = "row_id") -> Versions:
    """The current rows among ``decided``, and every row of ``rows`` whose key has conflicting latest versions."""
    kept = [c for c in rows.columns if c in decided.columns]
    return Versions(decided.where("is_current").select(*kept), rows, decided, key)


def latest_versions(rows: DataFrame, key: str = "row_id", order_col: str = "loaded_at",
                    columns: list[str] | None = None) -> Versions:
    """Per ``key``, the row with the greatest ``order_col``; conflicting keys quarantined.

    Exact repeats count once.  ``current`` keeps the key and ``columns`` (by
    default all) unchanged, NULLs included; ``quarantine`` holds every input
    row of a key whose latest rows differ.
    """
    return split_versions(rows, decide_table(rows, key, order_col, columns), key)
