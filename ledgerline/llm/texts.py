"""Vectorised words, lines and fingerprints of text columns.

The operators read texts as Arrow batches.  A slice holds the UTF-8 bytes of some
whole texts one after another; words and lines are found by array operations on
those bytes, and any byte range gets a 64-bit fingerprint from prefix sums, so the
cost per text does not depend on the number of Python objects.  Equal byte ranges
have equal fingerprints in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240601).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
#: Everything in ASCII but letters and digits ends a word.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**i modulo 2**64 for i < size."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive whole texts: row numbers ``first`` to ``first + len(offsets) - 2``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        prefix = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * _power_table(BASE, len(self.data)), out=prefix[1:])
        return prefix

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte ranges [start, end)."""
        inverse = _power_table(INVERSE, len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts]
                   + (ends - starts).astype(np.uint64))

    def runs(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of bytes that ``separator`` does not
        mark; a run never crosses texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separator[self.data]
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        opens[cuts] = closes[cuts] = True
        return np.flatnonzero(opens), np.flatnonzero(closes)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Row inside the slice that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each row are marked."""
        total = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``size`` bytes; a longer text is a
    slice of its own.  A null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        own = offsets[first:last + 1]
        yield TextSlice(first, data[own[0]:own[-1]], own - own[0])
        first = last


def combine(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprint of the values [start, end) in their order; other bases give
    independent fingerprints."""
    powers, inverse = ((BASE, INVERSE) if base == BASE else (INVERSE, BASE))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(powers, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _power_table(inverse, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the n-word windows that stay inside one row, and the index of
    each window's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    combined = np.zeros(size, np.uint64)
    for i in range(n):
        combined = combined * np.uint64(BASE) + words[i:i + size]
    first = np.flatnonzero(rows[:size] == rows[n - 1:])
    return mix(combined[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def in_row(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Fingerprints that are equal only for equal keys of the same row."""
    return mix(keys + (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(INVERSE))
