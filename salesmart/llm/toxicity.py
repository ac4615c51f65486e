"""Toxicity scores from compression: does toxic text predict a word better than ordinary text does?

Two Zstandard dictionaries are trained, one on ordinary documents, one on the
words characteristic of toxic documents.  Every word of a text is one window,
compressed once with ordinary content only and once with toxic content added.
A window that shrinks further with the toxic dictionary holds toxic wording;
inflected forms shrink too, since they share their stem with known ones.  How
much a saving means depends on the window's length, so labelled documents that
had no part in the dictionaries calibrate each (length, saving).  A document
scores as its most telling window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.llm.text_arrays import BYTE_VALUES, LOWER, RangeHash, text_groups, word_bounds

# Labelled documents used for training: about so many of each class, chosen by a hash of their id.
MAX_TOXIC, MAX_ORDINARY = 1500, 3000
# Longer texts are left out of training, so that the sample fits the driver; all texts are scored.
MAX_TRAINING_CHARS = 60_000
DECISION = 0.3
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 8_192
# Zstandard stores very short inputs as they are and matches nothing in their last bytes, so each
# word stands between two strings that both dictionaries hold.
LEAD, TAIL = b"@#~{window}", b"@#~{end}"
MAX_LENGTH = 64
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_BTOPT, min_match=3, window_log=17,
        hash_log=15, chain_log=15, search_log=5, target_length=32,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content + LEAD + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class WindowLengths:
    """Length and saving of every word window of many texts."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(ordinary + toxic)

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, end row, text of each word, its length and saving as one number)."""
        for first, end, data, offsets in text_groups(column):
            data = LOWER[data]
            starts, ends = word_bounds(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            if not len(starts):
                yield first, end, text, text
                continue
            # Equal words compress alike, so each distinct one is compressed once.
            _, example, number = np.unique(
                RangeHash(BYTE_VALUES[data])(starts, ends), return_index=True, return_inverse=True)
            whole = data.tobytes()
            windows = [LEAD + b" " + whole[a:b] + b" " + TAIL for a, b in zip(starts[example].tolist(), ends[example].tolist())]
            sizes = np.fromiter(map(len, windows), np.int64, len(windows))
            segments = np.stack([np.cumsum(sizes) - sizes, sizes], 1).astype(np.uint64).tobytes()
            source = zstandard.BufferWithSegments(b"".join(windows), segments)
            plain, with_toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(source)), np.int64, len(windows))
                                 for c in (self.ordinary, self.toxic))
            length = np.minimum(sizes - len(LEAD) - len(TAIL), MAX_LENGTH - 1)
            yield first, end, text, (length * MAX_LENGTH + np.clip(plain - with_toxic, 0, MAX_LENGTH - 1))[number]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the evidence of each (length, saving), scaled so that DECISION separates best."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        scores = np.zeros(len(column))
        for first, end, text, window in WindowLengths(self.ordinary, self.toxic)(column):
            np.maximum.at(scores[first:end], text, self.evidence[window])
        return scores


def _contexts(texts: list[str]) -> dict[str, int]:
    """In how many different words' company each word occurs; copies of a text add nothing."""
    found = defaultdict(set)
    for text in texts:
        words = WORD.findall(text.lower())
        for before, word in zip(["", *words], words):
            found[word].add(before)
    return {word: len(before) for word, before in found.items()}


def _trained(size: int, samples: list[bytes], segment: int) -> bytes:
    """Content of a trained dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel | None:
    """Fit on labelled texts: two thirds train the dictionaries, one third calibrates; None if a class has no texts.

    A single text of a class serves both.
    """
    if not toxic or not ordinary:
        return None
    fit_toxic, fit_ordinary = (texts[:max(1, len(texts) * 2 // 3)] for texts in (toxic, ordinary))
    rest_toxic, rest_ordinary = toxic[len(fit_toxic):] or toxic, ordinary[len(fit_ordinary):] or ordinary
    usual = _contexts(fit_ordinary)
    least = max(3, len(fit_toxic) // 100)
    telling = {w for w, n in _contexts(fit_toxic).items() if n >= least and usual.get(w, 0) <= 0.02 * n}
    samples = [" ".join(w for w in WORD.findall(text.lower()) if w in telling).encode() for text in fit_toxic]
    samples = [s for s in samples if s]
    pieces = [text.lower().encode()[i:i + 500] for text in fit_ordinary for i in range(0, len(text), 3000)]
    contents = (_trained(ORDINARY_BYTES, pieces, 64),
                _trained(max(256, min(TOXIC_BYTES, sum(map(len, samples)) // 10)), samples, 24))

    texts = rest_toxic + rest_ordinary
    is_toxic = np.arange(len(texts)) < len(rest_toxic)
    seen = np.zeros((2, MAX_LENGTH * MAX_LENGTH))
    windows = [(np.unique(text * MAX_LENGTH ** 2 + window), first) for first, _, text, window in
               WindowLengths(*contents)(pa.array(texts, pa.string()))]
    for pairs, first in windows:
        labels = is_toxic[first + pairs // MAX_LENGTH ** 2].astype(int)
        np.add.at(seen, (labels, pairs % MAX_LENGTH ** 2), 1)
    toxic_share = seen[1] / is_toxic.sum()
    evidence = toxic_share / (toxic_share + (seen[0] + 0.5) / (~is_toxic).sum())

    scores = ToxicityModel(*contents, evidence).score(pa.array(texts, pa.string()))
    limits = np.unique(scores[is_toxic])
    quality = [2 * (scores[is_toxic] >= t).sum() / ((scores >= t).sum() + is_toxic.sum()) for t in limits]
    limit = max(float(limits[int(np.argmax(quality))]) - 1e-9, 1e-9)
    scaled = np.where(evidence < limit, DECISION * evidence / limit * 0.999,
                      DECISION + (1 - DECISION) * (evidence - limit) / max(1 - limit, 1e-9))
    return ToxicityModel(*contents, np.clip(scaled, 0.0, 1.0))


def training_texts(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[str]]:
    """Toxic and ordinary texts outside the held-out quarter, about as many as the limits allow.

    The ids are drawn first, by a hash, so only the texts of the sample leave their tasks.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = dict(usable.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, MAX_TOXIC / sizes.get(1, 1)).otherwise(MAX_ORDINARY / sizes.get(0, 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) / 2 ** 30 < share)
    # Rows that share an id fold within their task.
    rows = (docs.select("doc_id", "text").where(F.length("text").between(1, MAX_TRAINING_CHARS))
            .join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .orderBy(F.xxhash64("doc_id")).collect())
    return [r["text"] for r in rows if r["toxic"] == 1], [r["text"] for r in rows if r["toxic"] == 0]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed quarter by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every row of ``docs``, from a model trained on the labelled ones.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    other columns are ignored.  NULL, empty and blank texts score 0; repeated
    rows are each scored; an empty table gives an empty result.  Without
    labelled texts of both classes every score is 0.
    """
    model = train(*training_texts(docs, labels))
    source = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string"))
    key_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(2)) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= DECISION).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return source.mapInArrow(run, f"doc_id {key_type}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of ``documents``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
