"""Words and their hashes for whole Arrow columns, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Its 64-bit hash comes from running sums over the bytes: the sum of
``code[byte] * BASE ** position`` between two positions, shifted back to position 0,
depends on the bytes alone. The same sums hash any other span, such as a line, a prefix
or a character n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> list[np.ndarray]:
    """BASE ** i and its inverse for i < n, modulo 2 ** 64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Texts(NamedTuple):
    """Consecutive texts of a column: their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null counts as empty) in slices of about ``slice_bytes``,
    which bounds the memory of what is computed from a slice; a longer text is a slice
    of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class SpanHash:
    """Hashes of spans ``[start, end)`` of a byte array."""

    def __init__(self, data: np.ndarray):
        powers, self.back = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def word_spans(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and for each text the number of its
    first word: text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""
    return spans(part, SPACE[part.data])


def spans(part: Texts, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans`` for runs of bytes at which ``gap`` is false."""
    starts, ends = ~gap, ~gap
    starts[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    filled = part.offsets[1:] > part.offsets[:-1]
    at = part.offsets[:-1][filled]
    starts[at] = ~gap[at]
    at = part.offsets[1:][filled] - 1
    ends[at] = ~gap[at]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, part.offsets)


def code_points(data: np.ndarray) -> np.ndarray:
    """How many code points begin before each byte position, one entry past the end."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
