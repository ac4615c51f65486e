"""Byte-level BPE encoding by a transducer that is determinised as it runs, and streaming decoding.

The transducer reads a word byte by byte.  Its state is the string of bytes
whose tokens are not settled yet.  Every prefix of a word has one BPE
encoding, so each prefix has one last token, and following last tokens back
gives the encoding of any prefix.  After a byte, the final encoding can only
continue from positions where a vocabulary token could start and reach beyond
the bytes read.  A boundary that the encodings up to all these positions share
holds whatever follows: the tokens before it are emitted and their bytes leave
the state.  Lookahead is thus bounded by the longest token.

States and their transitions are computed on first use and then looked up.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Splits a text into the words that are encoded separately.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Bounds on what one Python worker keeps; beyond them it starts afresh.
MAX_STATES = 300_000
MAX_WORDS = 300_000
MAX_WORD_BYTES = 64
DECODE_TOKENS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Transducer:
    """Lazily determinised encoder of single words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the start."""
        self.pending = [b""]
        self.starts: list[tuple[int, ...]] = [()]
        self.steps: list[dict[int, tuple[int, bytes]]] = [{}]
        self.number = {b"": 0}

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens by rank gives these two tokens back."""
        known = self.together.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 60:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(self.together) > MAX_STATES:
                self.together = {}
            known = self.together[left, right] = parts == [part for part in (left, right) if part]
        return known

    def _last_start(self, text: bytes, starts: tuple[int, ...]) -> int:
        """Where the last token of the encoding of ``text`` starts, given those of its prefixes."""
        end = len(text)
        for start in range(max(0, end - self.longest), end):
            token = text[start:]
            if token in self.ranks and self._stay_apart(text[starts[start - 1]:start] if start else b"", token):
                return start
        raise ValueError("the vocabulary lacks a single byte")

    def _chain(self, starts: tuple[int, ...], end: int) -> list[int]:
        """Token boundaries of the encoding of the first ``end`` bytes, last first."""
        found = [end]
        while end:
            end = starts[end - 1]
            found.append(end)
        return found

    def _emit(self, text: bytes, boundaries: list[int]) -> bytes:
        marks = boundaries[::-1]
        return b"".join(self.ids[text[a:b]] for a, b in zip(marks, marks[1:]))

    def _step(self, state: int, byte: int) -> tuple[int, bytes]:
        text = self.pending[state] + bytes([byte])
        starts = self.starts[state]
        starts = (*starts, self._last_start(text, starts))
        end = len(text)
        shared = set(self._chain(starts, end))
        for position in range(max(0, end - self.longest), end):
            if text[position:] in self.openings:
                shared.intersection_update(self._chain(starts, position))
        settled = max(shared)
        output = self._emit(text, self._chain(starts, settled))
        rest = text[settled:]
        if rest not in self.number:
            again: tuple[int, ...] = ()
            for n in range(1, len(rest) + 1):
                again = (*again, self._last_start(rest[:n], again))
            self.number[rest] = len(self.pending)
            self.pending.append(rest)
            self.starts.append(again)
            self.steps.append({})
        found = self.steps[state][byte] = self.number[rest], output
        return found

    def encode(self, word: bytes) -> bytes:
        """Token ids of a word as little-endian unsigned 32-bit integers."""
        if len(self.pending) > MAX_STATES:
            self.reset()
        state, output, steps = 0, [], self.steps
        for byte in word:
            step = steps[state].get(byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                output.append(step[1])
        rest = self.pending[state]
        output.append(self._emit(rest, self._chain(self.starts[state], len(rest))))
        return b"".join(output)


class ByteLevelCodec:
    """Encodes whole texts to token ids and decodes ids back as a stream."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.transducer = Transducer(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode())
        if len(word) <= MAX_WORD_BYTES:
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        known = self.known
        return np.frombuffer(b"".join(
            [known.get(word) or self._encode_word(word) for word in WORD.findall(text)]), "<u4")

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of id arrays; a character split between tokens waits for its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, part.tolist())))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _codec(path: str) -> ByteLevelCodec:
    return ByteLevelCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Token count and digests of the ids and of the bytes decoded from them, per text.

    ``vocabulary`` is the path of the rank file on every executor;
    ``with_ids`` adds the ids themselves as ``token_ids``.  NULL counts as an
    empty text without tokens; repeated rows are each encoded; an empty table
    gives an empty result; other columns are ignored.
    """
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    key_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                counts, id_digests, text_digests, all_ids = [], [], [], []
                for text in part.column(1).to_pylist():
                    ids = codec.encode(text or "")
                    decoded = hashlib.sha256()
                    for piece in codec.decode(ids[i:i + DECODE_TOKENS] for i in range(0, len(ids), DECODE_TOKENS)):
                        decoded.update(piece.encode())
                    counts.append(len(ids))
                    id_digests.append(hashlib.sha256(ids).hexdigest())
                    text_digests.append(decoded.hexdigest())
                    if with_ids:
                        all_ids.append(ids.astype(np.int32))
                columns = {"doc_id": part.column(0), "n_tokens": pa.array(counts, pa.int64()),
                           "ids_sha256": pa.array(id_digests, pa.string()),
                           "decoded_sha256": pa.array(text_digests, pa.string())}
                if with_ids:
                    columns["token_ids"] = pa.array(all_ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return source.mapInArrow(run, schema + (", token_ids array<int>" if with_ids else ""))


def default_vocabulary(tokenizers: str | None = None) -> str:
    """Path of the rank file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and encoding digests of every document of ``documents``."""
    return encode_texts(read_table(spark, folder, "documents"), default_vocabulary())
