"""Quality rules on repetition: how much of a text lies in repeated word windows and lines.

Rolling hashes of several window lengths find word windows that occur twice or
more in one text; the characters they cover, as a share of the characters of
all words, measure boilerplate and generated filler that no single window
length catches.  All texts of an Arrow batch are measured together in numpy,
so cost is linear in bytes and memory is bounded by the batch and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.tables import read_table
from salesmart.llm.text_arrays import (BYTE_VALUES, RangeHash, count_between, is_character_start, line_bounds, mix,
                                       repeated, text_groups, word_bounds)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits beyond which a text is rejected.

    ``max_window_share`` maps a window length in words to the greatest share of
    word characters that may lie in repeated windows of that length;
    ``max_line_share`` limits characters in repeated lines (all but the first
    of each), ``max_symbol_share`` the symbol characters ``#*$%&|<>`` per word
    character.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    base_window: int = 8
    max_window_share: dict[int, float] = field(default_factory=lambda: {3: 0.45, 5: 0.42, 10: 0.40})
    max_line_share: float = 0.30
    max_symbol_share: float = 0.07


IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
METRICS_SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", repeat_share double, dup_line_share double, " \
    "base_failed boolean, kept boolean"


def _covered(hashes: RangeHash, text_of_word: np.ndarray, length: int) -> np.ndarray:
    """Words that lie in a window of ``length`` words found at least twice in their text."""
    n = len(text_of_word)
    if n < length:
        return np.zeros(n, bool)
    at = np.flatnonzero(text_of_word[:n - length + 1] == text_of_word[length - 1:])
    at = at[repeated(hashes(at, at + length) ^ mix(text_of_word[at].astype(np.uint64) + np.uint64(1)))]
    change = np.zeros(n + 1, np.int64)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change[:n]) > 0


def measure(data: np.ndarray, offsets: np.ndarray, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """All metrics and verdicts of the texts in one UTF-8 buffer."""
    texts = len(offsets) - 1
    byte_hash = RangeHash(BYTE_VALUES[data])
    starts, ends = word_bounds(data, offsets)
    per_text = np.diff(np.searchsorted(starts, offsets))
    text_of_word = np.repeat(np.arange(texts), per_text)
    letters = count_between(is_character_start(data), starts, ends)
    total = lambda weights: np.bincount(text_of_word, weights, texts).astype(np.int64)
    out = {"n_words": per_text, "word_chars": total(letters),
           "n_symbols": count_between(IS_SYMBOL[data], offsets[:-1], offsets[1:])}

    line_start, line_end, text_of_line = line_bounds(data, offsets)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, text_of_line = line_start[has_word], line_end[has_word], text_of_line[has_word]
    line_key = byte_hash(line_start, line_end) ^ mix(text_of_line.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line_key, return_index=True)
    later = np.ones(len(line_key), bool)
    later[first] = False
    out["n_dup_lines"] = np.bincount(text_of_line[later], minlength=texts)
    letter_sums = np.r_[0, np.cumsum(letters)]
    in_line = letter_sums[np.searchsorted(starts, line_end)] - letter_sums[np.searchsorted(starts, line_start)]
    chars = np.maximum(out["word_chars"], 1)
    line_share = np.bincount(text_of_line[later], in_line[later], texts) / chars

    windows = RangeHash(byte_hash(starts, ends))
    out["n_repeat_words"] = total(_covered(windows, text_of_word, rules.base_window))
    worst = np.zeros(texts)
    rejected = (line_share > rules.max_line_share) | (out["n_symbols"] > rules.max_symbol_share * chars)
    for length, limit in rules.max_window_share.items():
        share = total(letters * _covered(windows, text_of_word, length)) / chars
        worst = np.maximum(worst, share)
        rejected |= share > limit
    failed = (out["n_words"] < rules.min_words) | (
        100 * out["n_repeat_words"] > rules.max_repeat_percent * out["n_words"])
    return out | {"repeat_share": worst, "dup_line_share": line_share,
                  "base_failed": failed, "kept": ~failed & ~rejected}


def _measured(column: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    parts = [measure(data, offsets, rules) for _, _, data, offsets in text_groups(column)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def repetition_metrics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row of metrics and verdicts per input row.

    NULL and empty texts have zero words and fail; repeated rows are each
    measured; other columns are ignored, so their names cannot clash.  An empty
    table gives an empty result.
    """
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measured(batch.column(1), rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(v) for v in found.values())], ["doc_id", *found])

    return source.mapInArrow(run, f"doc_id {key_type}, {METRICS_SCHEMA}")


def keep_good_texts(docs: DataFrame, text_column: str = "text",
                    rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, all columns unchanged."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_measured(batch.column(at), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition metrics and verdict of every document of ``documents``."""
    return repetition_metrics(read_table(spark, folder, "documents"))
