"""Detection of stretches in which a text repeats itself with a fixed period.

Generated and damaged texts often end in a loop: the same few words, or the
same paragraph, over and over.  A run is a stretch of consecutive words that
equals itself shifted by its period, four times the period long or longer.

Every word of a run occurs at least four times in it, which rules out most of
a text without comparing anything:

* a word that occurs too rarely in its segment belongs to no run, so it splits
  the segment; in the parts other words become rare, and the split goes on
  until no segment changes;
* the segments left are compared with themselves, shifted by every lag at which
  a run is possible.

Splitting takes time in proportion to n log n: the smaller part of each split is
counted anew, the larger keeps its counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import BYTE_VALUES, RangeHash, mix, text_groups, word_bounds

MIN_WORDS = 6
MIN_PERIODS = 4
# Splits made for all texts of a batch together, before each segment is split by itself.
COMMON_SPLITS = 3
# Lags up to this are all tried; longer ones only where a window recurs.
SHORT_LAG = 64

Run = tuple[int, int, int]


def _split_together(at: np.ndarray, segment: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take out words that are rare in their segment, and number the segments that stay long enough."""
    _, word, count = np.unique(words[at] ^ mix(segment.astype(np.uint64) + np.uint64(1)), return_inverse=True,
                               return_counts=True)
    frequent = count[word] >= MIN_PERIODS
    at, segment = at[frequent], segment[frequent]
    begins = np.ones(len(at), bool)
    begins[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
    segment = np.cumsum(begins) - 1
    long = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else frequent[:0]
    return at[long], segment[long]


def _split_fully(words: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches in which every word is frequent."""
    open_parts = [(0, len(words), Counter(words))]
    while open_parts:
        start, end, count = open_parts.pop()
        if end - start < MIN_WORDS:
            continue
        # Searching from both ends costs no more than the smaller part.
        from_both_ends = (i for step in range((end - start + 1) // 2) for i in (start + step, end - 1 - step))
        rare = next((i for i in from_both_ends if count[words[i]] < MIN_PERIODS), None)
        if rare is None:
            yield start, end
            continue
        small, large = sorted([(start, rare), (rare + 1, end)], key=lambda part: part[1] - part[0])
        counted = Counter(words[small[0]:small[1]])
        count[words[rare]] -= 1
        count.subtract(counted)
        open_parts += [(*small, counted), (*large, count)]


def _lags(words: np.ndarray) -> Iterator[int]:
    """All lags, in ascending order, at which the segment may hold a run.

    For periods over ``step`` and up to twice that, a run holds a window of
    ``2 * step`` words that starts at a multiple of ``step`` and recurs one
    period later.  Every later position belongs to one such window.
    """
    longest = len(words) // MIN_PERIODS
    yield from range(1, min(longest, SHORT_LAG) + 1)
    window_hash = RangeHash(words) if longest > SHORT_LAG else None
    step = SHORT_LAG
    while step < longest:
        starts = np.arange(len(words) - 2 * step + 1)
        hashes = window_hash(starts, starts + 2 * step)
        later = starts[step + 1:]
        first = ((later - 1) // step - 1) * step
        again = hashes[later] == hashes[first]
        _, nearest = np.unique(first[again], return_index=True)
        yield from np.unique((later - first)[again][nearest]).tolist()
        step *= 2


def _scan(words: np.ndarray) -> list[Run]:
    """Runs of one segment.  Of several periods that fit one stretch the smallest counts."""
    found: dict[tuple[int, int], int] = {}
    for lag in _lags(words):
        same = np.zeros(len(words) - lag + 2, bool)
        same[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + lag
        long = end - start >= max(MIN_WORDS, MIN_PERIODS * lag)
        for stretch in zip(start[long].tolist(), end[long].tolist()):
            found.setdefault(stretch, lag)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _runs(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[Run]]:
    """Runs (start, length, period) per text, in words, for the texts that have any."""
    starts, ends = word_bounds(data, offsets)
    words = RangeHash(BYTE_VALUES[data])(starts, ends)
    first_word = np.searchsorted(starts, offsets)
    at, segment = np.arange(len(words)), np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    text = segment
    for _ in range(COMMON_SPLITS):
        at, segment = _split_together(at, segment, words)
    found: dict[int, list[Run]] = {}
    for part in np.split(at, np.flatnonzero(np.diff(segment)) + 1) if len(at) else []:
        of_text = int(text[part[0]])
        for start, end in _split_fully(words[part].tolist()):
            before = int(part[0] + start - first_word[of_text])
            found.setdefault(of_text, []).extend(
                (before + a, length, period) for a, length, period in _scan(words[part[start:end]]))
    return {i: sorted(runs, key=lambda run: (run[0], run[2])) for i, runs in found.items() if runs}


def _collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words joined by one space, without what each run adds to its first period."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()] if runs else words)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): the runs of every text and the text with each run cut to one period.

    ``runs`` is ordered by start, then period, and counts in words from 0.
    NULL and empty texts have no runs and collapse to an empty text.  Repeated
    rows are each searched; other columns are ignored; an empty table gives an
    empty result.  Words are compared by 64-bit hashes.
    """
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, collapsed = [0], [], []
            for _, _, data, offsets in text_groups(batch.column(1)):
                found, whole = _runs(data, offsets), data.tobytes()
                for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    mine = found.get(i, [])
                    runs += mine
                    counts.append(len(runs))
                    collapsed.append(_collapse(whole[start:end], mine))
            fields = [pa.array([r[i] for r in runs], pa.int64()) for i in range(3)]
            listed = pa.ListArray.from_arrays(
                pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return source.mapInArrow(
        run, f"doc_id {key_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs`` the number of runs, the run with the most periods, and digests of all runs and of the text left.

    Among runs with equally many periods the first counts; without runs its columns are NULL.
    """
    more_periods = lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return periodic_runs(docs, id_column, text_column).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.reduce("runs", F.get("runs", F.lit(0)), more_periods).alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256
               ).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "longest.*", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
