"""Text columns as byte arrays, with words, windows and their fingerprints.

The helpers work on about a megabyte of UTF-8 text at a time, so a task's
memory follows its longest document, never the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on all input bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """64-bit fingerprints of byte ranges, all taken from one running sum.

    Equal bytes give equal fingerprints wherever the range starts.
    """

    def __init__(self) -> None:
        self._values = mix(np.arange(1, 257, dtype=np.uint64))
        self._multiplier = 0x9E3779B97F4A7C15
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n <= len(self._powers):
            return
        inverse = pow(self._multiplier, -1, 1 << 64)
        for name, base in (("_powers", self._multiplier), ("_inverses", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data``, the input of :meth:`ranges`."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Fingerprints of every range of ``width`` bytes, by start."""
        n = max(0, len(sums) - width)
        return mix((sums[width : width + n] - sums[:n]) * self._inverses[:n])


def chunks(
    column: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, row offsets)`` chunks.

    A null counts as an empty text.  A chunk holds at most ``limit`` bytes, or
    one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def not_space() -> np.ndarray:
    """Bytes other than the space and the control characters tab to return."""
    return ~byte_class((0x20, 0x20), (0x09, 0x0D))


def letters_and_digits() -> np.ndarray:
    """ASCII letters and digits, and every byte of a longer character."""
    return byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table[data]


def words(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and per-row first index of each run of ``inside`` bytes.

    The third array has one more entry than there are rows, so that row ``r``
    owns words ``firsts[r]`` to ``firsts[r + 1]``.  Words never cross rows.
    """
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens = member & edge[:-1]
    opens[1:] |= member[1:] & ~member[:-1]
    closes = member & edge[1:]
    closes[:-1] |= member[:-1] & ~member[1:]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingles(word_hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words inside a row, and their rows.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), n)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + firsts[:-1][rows]
    ends = firsts[1:][rows]
    out = np.zeros(len(rows), np.uint64)
    for i in range(size):
        at = starts + i
        live = at < ends
        value = word_hashes[np.where(live, at, 0)] if len(word_hashes) else out
        out = np.where(live, mix(out * np.uint64(3) + value + np.uint64(i)), out)
    return out, rows
