"""Removal of benchmark passages from training documents.

A document word is hit when it lies in 13 consecutive words that also stand in
a benchmark item (or in a shorter item's whole text).  Comparing every window
of every document is avoided by tiling: documents are cut into tiles of 7
words, and any 13 consecutive words contain one whole tile.  Tiles are looked
up in a broadcast set of the hashes of all 7-word runs of the benchmark; only
the few windows around a found tile are built and compared word by word.
Shorter items of m words use tiles of (m + 1) // 2 words in the same way.

Everything is a DataFrame expression.  The broadcast sets hold one block of
benchmark items of bounded size; a larger benchmark is scanned block by block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

WINDOW = 13
# Everything but letters, digits and characters beyond ASCII separates words.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Documents are searched in pieces of so many words, so that a found tile never carries a whole long text.
# Every tile length from 1 to 7 divides it.
PIECE = 420
# Words of benchmark text whose windows are broadcast at a time.
BLOCK_WORDS = 500_000


def words_of(text: Column) -> Column:
    """Words of a text as written; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BREAK), "")


def _joined(words: Column, start: Column, length: Column | int) -> Column:
    """``length`` words from the 0-based position ``start`` as one string."""
    return F.array_join(F.slice(words, start + 1, length), " ")


def _positions(count: Column) -> Column:
    """0 .. count - 1; an empty array for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _tile_hash(text: Column) -> Column:
    """Hash of a tile; lower-casing all letters here only adds candidates."""
    return F.xxhash64(F.lower(text))


def benchmark_windows(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item_id, size, window) for every window of every item."""
    words = items.select(F.col(id_column).alias("item_id"), words_of(
        F.translate(F.col(text_column).cast("string"), UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    return words.select("item_id", size.alias("size"), "words").select(
        "item_id", "size", F.explode(F.transform(
            _positions(F.size("words") - F.col("size") + 1),
            lambda at: _joined(F.col("words"), at, F.col("size")))).alias("window")).distinct()


def _pieces(words: Column) -> Column:
    """Pieces of a text: ``words`` from number ``first`` on, of which ``own`` after the first ``margin`` are the piece's own.

    The others lie within a window of them, on either side.
    """
    def piece(k: Column) -> Column:
        first = F.greatest(k * PIECE - (WINDOW - 1), F.lit(0))
        return F.struct(first.alias("first"), (k * PIECE - first).alias("margin"),
                        F.least(F.size(words) - k * PIECE, F.lit(PIECE)).alias("own"),
                        F.slice(words, first + 1, PIECE + 2 * (WINDOW - 1)).alias("words"))
    return F.transform(_positions(F.ceil(F.size(words) / PIECE).cast("int")), piece)


def _tiles(length: int) -> Column:
    """Consecutive tiles of ``length`` words that cut up a piece's own words."""
    at = lambda k: F.col("margin") + k * length
    return F.transform(_positions(F.floor(F.col("own") / length).cast("int")), lambda k: F.struct(
        F.lit(length).alias("tile"), at(k).alias("at"),
        _tile_hash(_joined(F.col("words"), at(k), length)).alias("hash")))


def _windows_around(size: int) -> Column:
    """Windows of ``size`` words that hold the whole tile at ``at``; NULL for tiles of other sizes."""
    first = F.greatest(F.col("at") + F.col("tile") - size, F.lit(0))
    last = F.least(F.col("at"), F.size("words") - size)
    return F.transform(F.when(
        (F.col("tile") == (size + 1) // 2) & (first <= last), F.sequence(first, last)), lambda at: F.struct(
        at.alias("start"), F.lit(size).alias("size"),
        F.translate(_joined(F.col("words"), at, size), UPPER, LOWER).alias("window")))


def _hits_of_block(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, size, items) of every benchmark window found in the documents."""
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]
    tile_sizes = sorted({(size + 1) // 2 for size in sizes})
    tile = F.floor((F.col("size") + 1) / 2).cast("int")
    window_words = F.split("window", " ")
    tiles = windows.select(F.explode(F.transform(
        _positions(F.col("size") - tile + 1), lambda at: _tile_hash(_joined(window_words, at, tile)))).alias("hash"))

    pieces = docs.select("doc_id", F.inline(_pieces(F.col("words"))))
    found = (pieces.select("doc_id", "first", "words", F.explode(F.concat(*map(_tiles, tile_sizes))).alias("t"))
             .select("doc_id", "first", "words", "t.tile", "t.at", "t.hash")
             .join(F.broadcast(tiles.distinct()), "hash", "left_semi"))
    around = F.flatten(F.array_compact(F.array(*map(_windows_around, sizes))))
    candidates = found.select("doc_id", "first", F.explode(around).alias("w")).select(
        "doc_id", (F.col("first") + F.col("w.start")).alias("start"), "w.size", "w.window")
    by_window = windows.groupBy("size", "window").agg(F.collect_set("item_id").alias("items"))
    return candidates.join(F.broadcast(by_window), ["size", "window"]).select("doc_id", "start", "size", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text",
                  min_percent: int = 5) -> DataFrame:
    """Words, hit words, found items and verdict per document.

    ``hit_starts`` lists the found windows as (start, size) in words.  A
    document is contaminated when at least ``min_percent`` percent of its words are hit.
    NULL and empty texts have no words and are clean; an empty benchmark leaves
    all documents clean; rows sharing an id count as one document with the
    words of the longest; other columns are ignored.
    """
    windows = benchmark_windows(benchmark, item_column, item_text_column)
    total = windows.agg(F.sum("size")).first()[0] or 0
    tokens = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words"))
    blocks = total // WINDOW // BLOCK_WORDS + 1
    if total:
        hits = reduce(DataFrame.unionByName, [
            _hits_of_block(tokens, windows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                           if blocks > 1 else windows) for block in range(blocks)])
    else:
        item_type = windows.schema["item_id"].dataType.simpleString()
        hits = tokens.where("false").select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"),
                                            F.array().cast(f"array<{item_type}>").alias("items"))
    per_doc = hits.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "size")).alias("hit_starts"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    hit_words = F.size(F.array_distinct(F.flatten(F.transform(
        "hit_starts", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))))
    counts = tokens.groupBy("doc_id").agg(F.max(F.size("words")).cast("long").alias("n_words"))
    joined = counts.join(per_doc.withColumn("n_hit", hit_words.cast("long")), "doc_id", "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.array_sort(F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>"))).alias("items"),
        "hit_starts",
        F.coalesce((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent),
                   F.lit(False)).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document of ``documents``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
