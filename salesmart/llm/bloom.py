"""Bloom filters built by many tasks and used by all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sizes of the filters: seen once (per task) and seen twice (whole, at most 32 MB).
ONCE_BITS = 1 << 27
TWICE_BITS = 1 << 28
SEGMENTS = 8192
PROBES = 4


def segment_of(hashes: np.ndarray) -> np.ndarray:
    """The part of the filter that holds all probes of a hash: its leading bits."""
    return (hashes >> np.uint64(64 - SEGMENTS.bit_length() + 1)).astype(np.int32)


class BloomFilter:
    """A set of 64-bit hashes in a bit array: no false negatives, few false positives."""

    def __init__(self, bits: int, content: np.ndarray | None = None):
        self.bits = bits
        self.content = np.zeros(bits // 8, np.uint8) if content is None else content

    def _positions(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of each probe; all probes of a hash stay in one segment."""
        segment_bits = np.uint64(self.bits // SEGMENTS)
        base = (hashes >> np.uint64(64 - SEGMENTS.bit_length() + 1)) * segment_bits
        step = (hashes >> np.uint64(24)) | np.uint64(1)
        for i in range(PROBES):
            at = base + (hashes + np.uint64(i) * step) % segment_bits
            yield (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._positions(hashes):
            np.bitwise_or.at(self.content, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._positions(hashes):
            found &= (self.content[byte] & bit) != 0
        return found


def _twice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass hashes through the once-seen filter; return the touched segments of the twice-seen filter."""
    once, twice = BloomFilter(ONCE_BITS), BloomFilter(TWICE_BITS)
    touched = np.zeros(SEGMENTS, bool)
    for batch in batches:
        segment, hashes = (np.asarray(batch.column(i)) for i in (0, 1))
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        hashes, segment = hashes.view(np.uint64)[order], segment[order]
        again = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool)[order]
        again[1:] |= hashes[1:] == hashes[:-1]
        again |= once.holds(hashes)
        once.add(hashes)
        twice.add(hashes[again])
        touched[segment[again]] = True
    size = TWICE_BITS // 8 // SEGMENTS
    for at in np.array_split(np.flatnonzero(touched), max(1, touched.sum() // 1024)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)),
             pa.array([twice.content[i * size:(i + 1) * size].tobytes() for i in at], pa.binary())],
            ["segment", "content"])


def repeated_hashes(hashes: DataFrame) -> BloomFilter:
    """Filter of the hashes met twice in (segment, hash, several), or once where ``several`` is true."""
    found = hashes.repartition("segment").mapInArrow(_twice_segments, "segment int, content binary")
    size = TWICE_BITS // 8 // SEGMENTS
    whole = BloomFilter(TWICE_BITS)
    # One job for all partitions. Each segment comes from one of them, so no more than the filter's size arrives.
    for batch in found.toArrow().to_batches():
        for segment, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            whole.content[segment * size:(segment + 1) * size] |= np.frombuffer(content.as_buffer(), np.uint8)
    return whole


def rows_with_key(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in the one column of ``keys``, and a few others.

    A cheap way to shrink a wide table before it is shuffled for an exact join.
    """
    spark = df.sparkSession
    number: Column = F.xxhash64(F.col(keys.columns[0]))
    content = spark.sparkContext.broadcast(repeated_hashes(keys.select(
        F.shiftrightunsigned(number, 64 - SEGMENTS.bit_length() + 1).cast("int").alias("segment"),
        number.alias("hash"), F.lit(True).alias("several"))).content)
    names = df.columns
    width = len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BloomFilter(TWICE_BITS, content.value)
        for batch in batches:
            kept = known.holds(np.asarray(batch.column(width)).view(np.uint64))
            yield pa.RecordBatch.from_arrays(batch.columns[:width], names).filter(pa.array(kept))

    return df.withColumn("__hash", F.xxhash64(column)).mapInArrow(run, df.schema)
