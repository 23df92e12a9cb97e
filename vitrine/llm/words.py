"""Words and rolling word windows of Arrow text columns, as numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Words are named by 64-bit hashes
of their bytes; a text is cut nowhere, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Word pattern for Spark's regular expression functions.
WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text handled at a time, so that the arrays over them stay near the processor's caches.
SLICE_BYTES = 1 << 20
# Most texts handled at a time.
SLICE_TEXTS = 50_000

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return _IN_WORD[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_BASE, _WORD_BASE = 0x5851F42D4C957F2D, 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: list[np.ndarray], base: int) -> list[np.ndarray]:
    """Polynomial hashes of values[start:end], equal for equal content wherever it stands; a row per array of ends."""
    length = 1 << int(len(values)).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, length)[: len(values)], out=sums[1:])
    before, scale = sums[starts], _powers(pow(base, -1, 1 << 64), length)[starts]
    return [(sums[end] - before) * scale for end in ends]


class Texts:
    """Some texts of one Arrow batch: their rows, joined bytes and the words in them."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
        self.first, self.count, self.data = first, len(offsets) - 1, data
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]  # texts follow each other without a gap
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        # word_offsets[i]:word_offsets[i + 1] are the words of text i
        self.word_offsets = np.searchsorted(self.starts, offsets)
        self.n_words = np.diff(self.word_offsets)

    def hashes(self, *prefixes: int) -> list[np.ndarray]:
        """A 64-bit hash per word, and one per length in `prefixes` of the word's first bytes."""
        ends = [self.ends, *(np.minimum(self.ends, self.starts + n) for n in prefixes)]
        return [mix(x) for x in _range_sums(_BYTE_VALUES[self.data], self.starts, ends, _BYTE_BASE)]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), self.n_words)

    def position_in_text(self) -> np.ndarray:
        return np.arange(len(self.starts)) - np.repeat(self.word_offsets[:-1], self.n_words)


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, by first word; the last length - 1 words start none."""
    n = max(0, len(words) - length + 1)
    starts = np.arange(n)
    return mix(_range_sums(words, starts, [starts + length], _WORD_BASE)[0]) if n else np.zeros(0, np.uint64)


def text_slices(
    column: pa.Array, inside: Callable[[np.ndarray], np.ndarray] = in_word, change: np.ndarray | None = None
) -> Iterator[Texts]:
    """The texts of a string column in order, a few megabytes at a time; null counts as empty.

    `inside` says which bytes belong to words; `change` maps bytes to others first.
    """
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        to = min(max(to, row + 1), row + SLICE_TEXTS, len(column))
        part = data[offsets[row] : offsets[to]]
        part = part if change is None else change[part]
        yield Texts(row, part, offsets[row : to + 1] - offsets[row], inside(part))
        row = to
