"""Words of a UTF-8 text column as numpy arrays, without a Python object per word.

Arrow hands a text column over as one byte buffer.  Word borders, and hashes
of words, affixes or any other byte range, are computed on that buffer at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Regular expression of a word: anything between blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in runs of about so many bytes, which bounds the arrays below.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_class(chars: bytes, invert: bool = False) -> np.ndarray:
    """A table that tells for each of the 256 byte values whether it is in ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return ~table if invert else table


NOT_BLANK = byte_class(b" \t\n\x0b\x0c\r", invert=True)
LETTER_OR_DIGIT = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; a longer text makes a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(first, after - first)
        first = after


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Words:
    """Borders of the words of some texts, and hashes of byte ranges.

    ``data`` is the joined bytes; word k is ``data[start[k]:end[k]]``; the words
    of text i are those from ``first[i]`` up to ``first[i + 1]``.  A null text
    has no words.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_BLANK, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data, self.bounds = data, bounds - bounds[0]
        size = len(data)
        within = inside[data]
        edge = np.zeros(size + 1, dtype=bool)
        edge[self.bounds] = True
        open_ = within.copy()
        open_[1:] &= ~within[:-1] | edge[1:size]
        close = within.copy()
        close[:-1] &= ~within[1:] | edge[1:size]
        self.start = np.flatnonzero(open_)
        self.end = np.flatnonzero(close) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``start`` to ``end``; equal bytes hash alike anywhere."""
        size = 1 << max(16, int(len(self.data) + 1).bit_length())
        powers, inverse = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data + np.uint64(1)) * powers[: len(self.data)], out=self._sums[1:])
        mixed = (self._sums[end] - self._sums[start]) * inverse[start]
        mixed ^= mixed >> np.uint64(31)
        mixed *= _MIX
        return mixed ^ (mixed >> np.uint64(29))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)
