"""Vectorised word and shingle hashes over Arrow string columns.

Words are split and hashed for a whole Arrow batch at once with numpy, so no
Python loop runs per word.  Hashes are 64 bits wide and depend only on the
bytes of the words: they agree between workers, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, which bounds memory.
CHUNK_BYTES = 4 << 20

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry boolean table that is true for bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT)) * _MIX_B
    return values ^ (values >> _SHIFT)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about CHUNK_BYTES: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = SPACES,
                first_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of rows, and the number of words before each row.

    The second array has one more entry than there are rows.  ``lower`` maps
    A-Z to a-z first.  ``between`` is the table of bytes that part words, by
    default white space.  With ``first_bytes`` (up to 8), only so many bytes
    of each word are hashed.
    """
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~between[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    lengths = np.flatnonzero(stops) + 1 - starts
    if first_bytes:
        lengths = np.minimum(lengths, first_bytes)
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) * _MIX_A + (eight[starts] & _KEEP[np.minimum(lengths, 8)]))
    longer, at = np.flatnonzero(lengths > 8), 8
    while len(longer):
        part = eight[starts[longer] + at] & _KEEP[np.minimum(lengths[longer] - at, 8)]
        hashes[longer] = mix(hashes[longer] * _MIX_A + part)
        at += 8
        longer = longer[lengths[longer] > at]
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, regardless of rows; empty with fewer words."""
    count = max(0, len(words) - width + 1)
    hashes = words[:count].copy()
    for k in range(1, width):
        hashes = mix(hashes * _MIX_A + words[k:k + count])
    return hashes


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its lower-cased word shingles.

    A row with fewer than ``width`` words has its whole sequence as its one
    shingle; a row without words, or null, has an empty set.
    """
    for _, data, offsets in pieces(column):
        words, before = word_hashes(data, offsets, lower=True)
        windows = window_hashes(words, width)
        for low, high in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if high - low >= width:
                yield np.unique(windows[low:high - width + 1])
            elif high > low:
                yield window_hashes(words[low:high], high - low) ^ np.uint64(high - low)
            else:
                yield words[:0]
