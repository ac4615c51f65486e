"""Positions of pattern matches in texts, with DataFrame operations only.

Offsets are code points, ends exclusive.  Spark's functions return matched
strings without their places, so a text is also split at the pattern: the
running length of the pieces between matches gives every start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.materialise import materialise

BEFORE = 24


def _pieces(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Matches of one pattern in order, each with the length and the end of the text before it."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    pieces = F.transform(zipped, lambda piece, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(piece["gap"]).alias("gap"), piece["found"].alias("found"),
        F.substring(piece["gap"], -BEFORE, BEFORE).alias("before")))
    empty = F.array().cast("array<struct<kind:string,i:int,gap:int,found:string,before:string>>")
    return F.when(text.rlike(needs) & text.rlike(pattern), pieces).otherwise(empty)


def scan(docs: DataFrame, id_column: str, text_column: str,
         patterns: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Search every row once; returns (row, doc_id) and the matches (row, kind, start, end, found, before).

    ``patterns`` maps a kind to its pattern, which must not match the empty
    string, and to a simple pattern that stands in every text with a match.  Matches of a kind are leftmost and do not overlap; ``before``
    holds up to 24 characters between a match and the one before it.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    found = docs.select(F.col(id_column).alias("doc_id"), text).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*[_pieces(F.col("text"), kind, *how) for kind, how in patterns.items()]).alias("pieces"))
    found = materialise(found, "text-matches")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("found")
    # The text after the last match is a piece without a match.
    matches = (found.select("row", F.explode("pieces").alias("p")).select("row", "p.*").where("found is not null")
               .withColumn("end", F.sum(F.col("gap") + length).over(so_far).cast("int"))
               .select("row", "kind", (F.col("end") - length).alias("start"), "end", "found", "before"))
    return found.select("row", "doc_id"), matches


def beside_known(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``candidates`` with ``touches`` and ``holds``: whether they overlap, or contain, a span of ``known`` in their row.

    Both need ``row``, ``start`` and ``end``.  A candidate may start one character
    after the span it holds.  Spans are compared in order, never each with each, as
    one text may hold very many.
    """
    both = candidates.withColumn("is_known", F.lit(False)).unionByName(
        known.select("row", "start", "end", F.lit(True).alias("is_known")), allowMissingColumns=True)
    earlier = Window.partitionBy("row").orderBy(
        F.when(F.col("is_known"), F.col("start")).otherwise(F.col("end")), "is_known")
    later = Window.partitionBy("row").orderBy(
        F.when(F.col("is_known"), F.col("start")).otherwise(F.col("start") - 1).desc(), F.desc("is_known"))
    known_end = F.when(F.col("is_known"), F.col("end"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    return both.select(
        *candidates.columns, "is_known",
        F.coalesce(F.max(known_end).over(earlier.rowsBetween(*so_far)) > F.col("start"), F.lit(False)).alias("touches"),
        F.coalesce(F.min(known_end).over(later.rowsBetween(*so_far)) <= F.col("end"), F.lit(False)).alias("holds"),
    ).where("not is_known").drop("is_known")


def rank_of(kinds: list[str]) -> Column:
    """Position of the column ``kind`` in a list of kinds."""
    return reduce(lambda rest, k: F.when(F.col("kind") == k, kinds.index(k)).otherwise(rest), kinds, F.lit(len(kinds)))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given; empty for NULL."""
    return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of a kind in an array column, as ``n_<kind>``."""
    return F.coalesce(F.size(F.filter(spans, lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")
