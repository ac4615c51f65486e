"""Removal of lines that several documents share, keeping each in its first document.

Most lines of a corpus occur once, so shuffling them all to find the repeated
ones is waste.  Two Bloom filters sort them out:

* every line's 64-bit hash, folded per batch, goes to a task that keeps a
  filter of hashes seen once; a hash met again enters the second filter.  The
  first filter never leaves its task, so its total size grows with the number
  of shuffle partitions;
* the second filter, of repeated hashes, has a fixed size (``TWICE_BITS``) and
  is sent to all tasks, which pick out the lines it suspects.

Only suspected lines are shuffled, as 128-bit digests of their keys, and
counted exactly.  False positives of the filters cost traffic, never results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bloom import TWICE_BITS, BloomFilter, repeated_hashes, segment_of
from salesmart.llm.tables import read_table
from salesmart.llm.text_arrays import (BYTE_VALUES, LOWER, RangeHash, count_between, is_character_start,
                                       line_bounds, text_groups, word_bounds)
from salesmart.operators.materialise import materialise

MIN_CHARACTERS = 10
# A line is handled as hot when it makes up more than one suspected line in so many.
HOT_SHARE = 2000
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def _keys(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of texts: row, hash, start and end of every key long enough, and the lower-cased bytes."""
    for first, _, data, offsets in text_groups(column):
        data = LOWER[data]
        word_start, word_end = word_bounds(data, offsets)
        line_start, line_end, text = line_bounds(data, offsets)
        first_word = np.searchsorted(word_start, line_start)
        last_word = np.searchsorted(word_start, line_end) - 1
        filled = last_word >= first_word
        start, end = word_start[first_word[filled]], word_end[last_word[filled]]
        long = count_between(is_character_start(data), start, end) >= MIN_CHARACTERS
        start, end = start[long], end[long]
        yield text[filled][long] + first, RangeHash(BYTE_VALUES[data])(start, end), start, end, data


def _once_per_text(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of the first occurrence of each (row, hash)."""
    order = np.lexsort((hashes, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct line hash of a batch, and whether several of its texts hold it."""
    for batch in batches:
        parts = []
        for row, hashes, *_ in _keys(batch.column(0)):
            parts.append(hashes[_once_per_text(row, hashes)])
        hashes = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        first = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
        several = np.diff(np.r_[np.flatnonzero(first), len(hashes)]) > 1
        hashes = hashes[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(segment_of(hashes)), pa.array(hashes.view(np.int64)), pa.array(several)], ["segment", "hash", "several"])


def repeated_line_filter(texts: DataFrame) -> BloomFilter:
    """Filter that holds the hash of every line found in at least two rows of the one text column."""
    return repeated_hashes(texts.mapInArrow(_hash_batches, "segment int, hash long, several boolean"))


def line_key(line: str) -> str:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return line.encode().strip(WHITE_SPACE).translate(LOWER.tobytes()).decode()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def shared_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, digest) of every line key that a document with a smaller id holds too."""
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(repeated_line_filter(source.select("text")).content)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = BloomFilter(TWICE_BITS, content.value)
        for batch in batches:
            rows, digests = [np.zeros(0, np.int64)], []
            for row, hashes, start, end, data in _keys(batch.column(1)):
                at = np.flatnonzero(repeated.holds(hashes))
                at = at[_once_per_text(row[at], hashes[at])]
                whole = data.tobytes()
                rows.append(row[at])
                digests += [_digest(whole[a:b]) for a, b in zip(start[at].tolist(), end[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(digests, pa.binary())],
                ["doc_id", "digest"])

    key_type = source.schema["doc_id"].dataType.simpleString()
    found = materialise(source.mapInArrow(suspects, f"doc_id {key_type}, digest binary"), "suspected-lines")
    holders = materialise(
        found.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                    F.count(F.lit(1)).alias("n")).where("first_id < last_id"), "shared-lines")
    # Fewer than HOT_SHARE keys can each hold more than that share of the rows, so the hot side is bounded.
    limit = found.count() // HOT_SHARE + 1
    hot = holders.where(F.col("n") > limit).select("digest", F.col("first_id").alias("hot_id"))
    cold = holders.where(F.col("n") <= limit).select("digest", "first_id")
    marked = found.join(F.broadcast(hot), "digest", "left")
    dropped = (marked.where("hot_id is not null").select("doc_id", "digest", F.col("hot_id").alias("first_id"))
               .unionByName(marked.where("hot_id is null").select("doc_id", "digest").join(cold, "digest")))
    return dropped.where("doc_id > first_id").select("doc_id", "digest")


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without lines that a document with a smaller id holds; adds ``n_lines`` and ``n_dropped``.

    Lines whose key is shorter than ten characters always stay.  NULL counts as
    an empty text, which is one empty line.  Rows that share an id count as one
    document.  Columns already named ``n_lines`` or ``n_dropped`` are replaced;
    an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    dropped = shared_lines(docs, id_column, text_column)
    lists = dropped.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("digest").alias("__dropped"))
    joined = docs.select(*[docs[c] for c in kept]).join(lists, F.col(id_column) == F.col("__id"), "left").drop("__id")
    at = kept.index(text_column)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines_before, lines_dropped = [], [], []
            for text, digests in zip(batch.column(at).to_pylist(), batch.column(len(kept)).to_pylist()):
                lines = (text or "").split("\n")
                lines_before.append(len(lines))
                if digests:
                    gone = set(digests)
                    lines = [line for line in lines
                             if len(key := line_key(line)) < MIN_CHARACTERS or _digest(key.encode()) not in gone]
                lines_dropped.append(lines_before[-1] - len(lines))
                texts.append("\n".join(lines))
            columns = batch.columns[:len(kept)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(lines_before, pa.int64()), pa.array(lines_dropped, pa.int64())],
                [*kept, "n_lines", "n_dropped"])

    fields = docs.select(*kept).withColumn(text_column, F.lit("").cast("string")).schema
    return joined.mapInArrow(rewrite, fields.add("n_lines", "long").add("n_dropped", "long"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after removing shared ones, and a digest of the text left, per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
