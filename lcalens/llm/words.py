"""Words of whole Arrow text columns as NumPy arrays: spans, hashes and window hashes.

A column is worked on in chunks of whole rows, so memory stays bounded by the
chunk size or by the longest single text, whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_class(chars: bytes, inside: bool = True) -> np.ndarray:
    """Lookup table over the 256 byte values: True for ``chars`` (or for all others)."""
    table = np.full(256, not inside)
    table[list(chars)] = inside
    return table


# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = byte_class(b" \t\n\v\f\r", inside=False)
# Letters: ASCII letters and every byte of a multi-byte character.
LETTER_BYTES = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_VALUES = mix(np.arange(256, dtype=np.uint64), 1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base², … modulo 2^64, at least ``n`` of them."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``; equal spans have equal hashes."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, n)[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, n + 1)[starts], 2)


@dataclass
class Words:
    """The words of consecutive rows; row ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash per word; ``fold_case`` treats A-Z as a-z."""
        data = LOWER[self.data] if fold_case else self.data
        return span_hashes(_VALUES[data], self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row, counted from ``first_row``, of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES, first_row: int = 0) -> Words:
    """Runs of ``word_bytes`` that do not cross a row's end."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of consecutive whole rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, raw[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def word_chunks(column: pa.Array, word_bytes: np.ndarray = WORD_BYTES, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, a bounded number of whole rows at a time."""
    for row, data, offsets in text_chunks(column, chunk_bytes):
        yield find_words(data, offsets, word_bytes, row)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which ``width`` consecutive words of one row begin."""
    starts = np.arange(bounds[-1])
    last = np.repeat(bounds[1:], np.diff(bounds)) - width
    return starts[starts <= last]


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word windows of each row: (row, hash), sorted by both.

    A row with fewer than ``width`` words, but any, has its whole word
    sequence as its only window.
    """
    first = window_starts(words.bounds, width)
    last = first + width
    row = np.repeat(np.arange(len(words.bounds) - 1), np.maximum(words.counts - width + 1, 0))
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    row = np.concatenate([row, short])
    h = span_hashes(hashes, np.concatenate([first, words.bounds[short]]), np.concatenate([last, words.bounds[short + 1]]))
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return row[new], h[new]
