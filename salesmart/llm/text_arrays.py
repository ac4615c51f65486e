"""Words, lines and rolling hashes of many texts at once, as numpy arrays.

A batch of texts is one UTF-8 buffer with offsets.  Separators are ASCII, so
words and lines are found on bytes; a hash of any byte range is the difference
of two prefix sums, scaled to the range's start:

    H(s, e) = sum(T[b[i]] * p**i for s <= i < e) * p**-s   (mod 2**64)

with a random 64-bit number T per byte value and an odd multiplier p.  The
same identity over word hashes gives the hash of every n-word window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many bytes; a longer text is a group alone.
GROUP_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, GROUP_BYTES + 1)
        tables = []
        for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hash of any range of a value sequence after one pass over it."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for groups of texts; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not white space, within texts."""
    in_word = ~IS_SPACE[data]
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = in_word[1:] & in_word[:-1]
    goes_on[offsets] = False
    return np.flatnonzero(in_word & ~goes_on[:-1]), np.flatnonzero(in_word & ~goes_on[1:]) + 1


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    per_text = np.bincount(owner, minlength=len(offsets) - 1) + 1
    text = np.repeat(np.arange(len(offsets) - 1), per_text)
    last = np.cumsum(per_text) - 1
    is_last = np.zeros(len(text), bool)
    is_last[last] = True
    ends = np.empty(len(text), np.int64)
    ends[is_last] = offsets[1:]
    ends[~is_last] = breaks
    starts = np.empty(len(text), np.int64)
    starts[1:] = ends[:-1] + 1
    starts[np.r_[0, last[:-1] + 1]] = offsets[:-1]
    return starts, ends, text


def count_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def is_character_start(data: np.ndarray) -> np.ndarray:
    """True where a code point begins: every byte that does not continue one."""
    return (data & 0xC0) != 0x80


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys
