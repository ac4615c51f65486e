"""Byte-pair token counts by merging many words at once.

The words still to be counted lie end to end in one symbol array.  Each step
finds every word's lowest-rank pair of neighbouring symbols, replaces all its
occurrences in that word by the merged symbol, and closes the gaps.  A word is
done when no neighbours form a known pair; its tokens are the symbols left.

Replacing all occurrences of a word's lowest-rank pair together equals merging
them one by one from the left, because no pair holding a symbol ranks before
the pair that makes the symbol; :class:`PairTable` checks this for its file.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Words whose counts a Python worker remembers, and characters of text it splits at a time.
REMEMBERED_WORDS = 400_000
SPLIT_CHARS = 1_000_000
UNKNOWN = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairTable:
    """Merge ranks of a vocabulary file whose words end in a marked symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        made = dict(zip(merged.tolist(), range(len(merged))))
        if any(made.get(int(s), -1) >= rank for rank, key in enumerate(keys) for s in divmod(key, self.size)):
            raise ValueError(f"{path}: a pair ranks before one of its own symbols")
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int32), merged.astype(np.int32)
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int32)
        self.last = np.array([vocabulary[c + end] for c in characters], np.int32)
        # Special strings are cut out of a text before it is normalised; each is one token.
        self.special = [t["content"] for t in content["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, UNKNOWN where it never merges."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], UNKNOWN)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = lengths.copy()
        symbols = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), UNKNOWN, np.int32)
        stale = np.flatnonzero(word[:-1] == word[1:])
        while len(symbols):
            ranks[stale] = self.rank(symbols[stale], symbols[stale + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(ranks, starts)
            tokens[word[starts]] = sizes
            open_words = lowest != UNKNOWN
            if not open_words.all():
                kept = np.repeat(open_words, sizes)
                symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
                lowest, sizes = lowest[open_words], sizes[open_words]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" only every second pair, from the left, can merge.
            fresh = np.r_[True, np.diff(at) != 1]
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, word, ranks = symbols[kept], word[kept], ranks[kept]
            at = at - np.arange(len(at))
            ranks[at] = UNKNOWN
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            stale = np.flatnonzero(changed[:-1] & (word[:-1] == word[1:]))
        return tokens


class TokenCounter:
    """Counts tokens of whole texts, remembering words already counted."""

    WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.table = PairTable(path)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def words(self, text: str) -> tuple[list[str], int]:
        """Normalised words of a text and the number of special strings in it."""
        if "<|" in text:
            pieces = self.special.split(text)
            found = [self.words_of_piece(piece) for piece in pieces]
            return [w for words in found for w in words], len(pieces) - 1
        return self.words_of_piece(text), 0

    def words_of_piece(self, text: str) -> list[str]:
        if not text.isascii():
            # Lower-casing is per character: no final form of the letter sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.WORD.findall(text.lower())

    def count(self, texts: list[str]) -> list[int]:
        split = [self.words(text) for text in texts]
        distinct = set().union(*(words for words, _ in split))
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known = {}
        new = list(distinct - self.known.keys())
        if new:
            self.known.update(zip(new, self.table.count([w.encode() for w in new]).tolist()))
        return [sum(map(self.known.__getitem__, words)) + special for words, special in split]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def in_groups(texts: list[str], limit: int = SPLIT_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``limit`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, vocabulary: str, max_tokens: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``max_tokens``.

    ``vocabulary`` is the path of the vocabulary file on every executor.  NULL
    counts as an empty text with zero tokens; repeated rows are each counted;
    an empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = np.array([n for group in in_groups(texts) for n in counter.count(group)], np.int64)
            sizes = np.array([len(t.encode()) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return source.mapInArrow(run, f"doc_id {key_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document; ``tokenizers`` defaults to the folder named by TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, folder, "documents"), path)
