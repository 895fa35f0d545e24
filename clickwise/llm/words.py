"""Vectorised words, word hashes and shingles over Arrow string columns.

The functions work on the UTF-8 bytes of a slice of an Arrow batch, so a task
handles millions of words per second without a Python object per word. A word
is a run of bytes other than the six white-space characters ``\\x20`` and
``\\x09-\\x0D``; nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_POWERS_KEPT = (4 << 20) + 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


#: Which byte values part words: white space, and white space with ASCII punctuation.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = WHITE_SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


class TextSlice(NamedTuple):
    """Rows ``first`` up to ``last`` of a column: their bytes and row offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order: byte range and row (relative to the slice)."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a longer text is a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(piece: TextSlice, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of a slice; a word never spans two rows."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _POWERS_KEPT), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= _POWERS_KEPT:
            _powers[base] = table
    return table


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every byte range; equal bytes hash alike wherever they stand.

    ``lower`` treats A-Z as a-z.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    codes = data.astype(np.uint64)
    if lower:
        codes[(data >= 65) & (data <= 90)] += np.uint64(32)
    codes += np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    value = (sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data))[start]
    return mix(value)


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, with their rows.

    A row of fewer words has one shingle, of all its words; a row without
    words has none.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = words.row
    total = hashes.copy()
    whole = np.ones(n, bool)
    for k in range(1, size):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k, 1 << 64))
        same = np.zeros(n, bool)
        same[: n - k] = row[k:] == row[: n - k]
        ahead = np.zeros(n, np.uint64)
        ahead[: n - k] = hashes[k:]
        total += np.where(same, ahead * factor, np.uint64(0))
        whole = same
    first = np.ones(n, bool)
    first[1:] = row[1:] != row[:-1]
    keep = whole | first
    return mix(total[keep]), row[keep]
