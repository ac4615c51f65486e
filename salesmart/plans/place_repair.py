"""Completion of ship-to places from places that other lines state in full."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.facts import LOADABLE_LINES_CTE

PLACE = ["country", "city", "state", "postal_code", "region"]


def place_gap_repair(repaired: DataFrame) -> DataFrame:
    """Lines with a gap in their place: how many full places fit, and the place itself where exactly one does.

    Every full place stands once under each choice of missing parts, so a line
    finds all places that fit by one equality join, whatever it lacks.
    """
    lines = repaired.select("row_id", *PLACE)
    full = lines.select(*PLACE).dropna().distinct()
    gaps = [gone for gone in product([False, True], repeat=len(PLACE)) if any(gone)]
    partial = F.array(*[F.struct(*[(F.lit(None).cast("string") if is_gone else F.col(c)).alias(f"has_{c}")
                                   for c, is_gone in zip(PLACE, gone)]) for gone in gaps])
    fitting = full.select(F.struct(*PLACE).alias("place"), F.inline(partial)).groupBy(*[f"has_{c}" for c in PLACE]).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("place").alias("place"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"has_{c}")) for c in PLACE])
    incomplete = lines.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PLACE]))
    return incomplete.join(fitting, same, "left").select(
        "row_id", *[F.when(F.col("candidates") == 1, F.col("place")[c]).otherwise(F.col(c)).alias(c) for c in PLACE],
        F.coalesce("candidates", F.lit(0)).alias("candidates"))


PLACE_GAP_REPAIR_SQL = "WITH " + LOADABLE_LINES_CTE + """,
places AS (
    SELECT DISTINCT country, city, state, postal_code, region FROM repaired
    WHERE country IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL AND region IS NOT NULL
),
gaps AS (SELECT * FROM repaired WHERE country IS NULL OR city IS NULL OR state IS NULL OR postal_code IS NULL OR region IS NULL),
fits AS (
    SELECT g.row_id, count(p.city) AS candidates, min(p) AS place
    FROM gaps g LEFT JOIN places p
      ON coalesce(g.country = p.country, true) AND coalesce(g.city = p.city, true) AND coalesce(g.state = p.state, true)
     AND coalesce(g.postal_code = p.postal_code, true) AND coalesce(g.region = p.region, true)
    GROUP BY g.row_id
)
SELECT row_id, candidates, """ + ", ".join(
    f"CASE WHEN candidates = 1 THEN place.{c} ELSE g.{c} END AS {c}" for c in PLACE) + """
FROM gaps g JOIN fits USING (row_id)
"""
