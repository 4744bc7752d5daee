"""Byte-level text arithmetic on whole Arrow columns.

Texts stay in the one UTF-8 buffer that Arrow delivers; words and substrings get
64-bit hashes from prefix sums over that buffer, so cost is a few array passes per
byte and never a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in slices of about this many bytes to keep the working set in cache.
SLICE_BYTES = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))
# The same with A-Z counted as a-z.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = np.ones(1, dtype=U64)
_inverse_powers = np.ones(1, dtype=U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        up, down = np.full(size, _BASE, dtype=U64), np.full(size, _INVERSE, dtype=U64)
        up[0] = down[0] = 1
        _powers, _inverse_powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers, _inverse_powers


class PrefixHash:
    """Hashes of any substrings of one buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of bytes [start, end) for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [i, j) of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = j


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, values: np.ndarray = FOLDED_BYTE_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the offsets of each text's words.

    ``separator`` flags the 256 byte values that end a word.
    """
    gap = separator[data]
    first = ~gap
    last = ~gap
    first[1:] &= gap[:-1] | _marks(offsets, len(data))[1:]
    last[:-1] &= gap[1:] | _marks(offsets, len(data))[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.searchsorted(starts, offsets)
    return PrefixHash(data, values).spans(starts, ends), counts


def _marks(offsets: np.ndarray, n: int) -> np.ndarray:
    """Flags of the positions where a text begins."""
    marks = np.zeros(n, dtype=bool)
    begin = offsets[:-1]
    marks[begin[begin < n]] = True
    return marks
