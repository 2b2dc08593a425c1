"""Vectorised views of many texts at once: word spans and polynomial span hashes.

A column of texts arrives from Spark as one Arrow buffer of UTF-8 bytes. ``text_blocks``
cuts it into blocks of whole texts of about ``BLOCK_BYTES`` (a longer text is a block of
its own) and gives each block as a ``TextBlock``: one byte array, the offsets of its
texts, and prefix sums from which the hash of any byte span follows in constant time.

The hash of bytes c0..cm is sum T[ci] * B^i modulo 2^64, with T a table of mixed 64-bit
values and B odd. B has an inverse, so a span's hash does not depend on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# An arbitrary odd multiplier; any odd number with mixed bits serves.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Every ASCII byte that is neither letter nor digit.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA5CB9243F2CE4E4F)
    return x ^ (x >> np.uint64(32))


def _byte_values(seed: int) -> np.ndarray:
    steps = np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(_BASE)) | np.uint64(1)


_EXACT = _byte_values(1)
# Upper- and lower-case ASCII letters share a value, so hashes ignore ASCII case.
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, from a table that doubles as needed."""
    room = max(BLOCK_BYTES * 2, 1 << (size - 1).bit_length())
    return _powers(base, room)[:size]


class TextBlock:
    """Whole texts in one byte array: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        self.data = data
        self.offsets = offsets
        values = (_FOLDED if fold_case else _EXACT)[data]
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, len(data)) if len(data) else values, out=self._prefix[1:])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans ``[begin, end)``, equal for equal bytes anywhere."""
        raw = self._prefix[end] - self._prefix[begin]
        return mix(raw * powers(_INVERSE, len(self.data) + 1)[begin])

    def words(self, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes not in ``between``: their begins and ends, and the word offsets of texts."""
        white = between[self.data]
        before = np.empty_like(white)
        after = np.empty_like(white)
        if len(white):
            before[0] = after[-1] = True
            before[1:] = white[:-1]
            after[:-1] = white[1:]
            inner = self.offsets[(self.offsets > 0) & (self.offsets < len(white))]
            before[inner] = True
            after[inner - 1] = True
        begin = np.flatnonzero(~white & before)
        end = np.flatnonzero(~white & after) + 1
        return begin, end, np.searchsorted(begin, self.offsets)

    def characters(self) -> np.ndarray:
        """Byte positions at which a UTF-8 character begins."""
        return np.flatnonzero((self.data & 0xC0) != 0x80)


def text_blocks(column: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, TextBlock]]:
    """``(first row, block)`` for consecutive slices of a string or binary column.

    A NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = offsets[row : stop + 1]
        yield row, TextBlock(data[part[0] : part[-1]], part - part[0], fold_case)
        row = stop
