"""Stretches of a text that repeat themselves periodically, word for word.

A run is a longest stretch of words in which words ``period`` apart are equal.
Each run holds a Lyndon word of that length, under one of the two orders of
the words.  Grouping the places of a text as the first phase of a suffix
sorter does gives the longest Lyndon word at every place.  Comparing the text
with itself, shifted by that length, extends it to its run.

Every part of a long enough run occurs twice in its text.  So only stretches
whose windows of a few words recur are grouped; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsflow.llm import text_batches as tb

#: Words in the shortest run that counts.
LEAST_LENGTH = 12


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    ``symbols`` are numbers from 0 without gaps.  Places of symbol 0, the
    least one, end what comes before them and get length 0; the first place
    must be one.

    Places are grouped by their first symbol.  From the greatest group down,
    each member's word is appended to that of the nearest earlier place in a
    lesser group, which moves to a group of its own just above its old one.
    """
    order = np.argsort(symbols, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(symbols))[:-1])]
    top = len(members) - 1
    below, above = list(range(-1, top)), list(range(1, top + 2))
    lengths = [1] * (top + 1)
    lengths[0] = 0
    group_of = symbols.tolist()
    open_place = list(range(len(symbols)))  # leads to the nearest place not yet done, at or before each
    group = top
    while group > 0:
        current = [i for i in members[group] if group_of[i] == group]
        members[group] = None
        for i in current:
            open_place[i] = i - 1
        appended: dict[int, int] = {}
        for i in current:
            place = open_place[i]
            while open_place[place] != place:
                open_place[place] = place = open_place[open_place[place]]
            open_place[i] = place
            if group_of[place]:
                appended[place] = appended.get(place, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in appended.items():
            moved.setdefault((times, group_of[place]), []).append(place)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            members.append(moved[times, old])
            lengths.append(lengths[old] + times * lengths[group])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in moved[times, old]:
                group_of[place] = new
        group = below[group]
    return np.array(lengths, np.int64)[group_of]


class _Extension:
    """How far two places of one sequence agree, forwards and backwards.

    Blocks of 1, 2, 4, ... symbols are compared by 64-bit fingerprints.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self._levels = [tb.mix(symbols.astype(np.uint64) + np.uint64(1))]
        while 1 << len(self._levels) <= longest:
            last, half = self._levels[-1], 1 << (len(self._levels) - 1)
            self._levels.append(tb.mix(last[:-half] * np.uint64(3) + last[half:]))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from places ``a`` and the later ``b`` on."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self._levels) - 1, -1, -1):
            blocks = self._levels[k]
            x, y = a + found, b + found
            fits = y < len(blocks)
            same = fits & (blocks[np.where(fits, x, 0)] == blocks[np.where(fits, y, 0)])
            found += same.astype(np.int64) << k
        return found

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols right before places ``a`` and the later ``b``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self._levels) - 1, -1, -1):
            blocks = self._levels[k]
            x, y = a - found - (1 << k), b - found - (1 << k)
            fits = x >= 0
            same = fits & (blocks[np.where(fits, x, 0)] == blocks[np.where(fits, y, 0)])
            found += same.astype(np.int64) << k
        return found


def runs_of(symbols: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """All runs as rows of start, length and period, sorted.

    ``symbols`` are as for :func:`lyndon_lengths` and end with a 0; no run
    holds a 0.
    """
    stretches = np.diff(np.flatnonzero(symbols == 0), prepend=0)
    extension = _Extension(symbols, int(stretches.max()))
    top = int(symbols.max())
    found = []
    for ordered in (symbols, np.where(symbols > 0, top + 1 - symbols, 0)):
        periods = lyndon_lengths(ordered)
        starts = np.flatnonzero(periods)
        periods = periods[starts]
        right = extension.forwards(starts, starts + periods)
        left = extension.backwards(starts, starts + periods)
        lengths = left + periods + right
        runs = np.stack([starts - left, lengths, periods], axis=1)
        found.append(runs[lengths >= np.maximum(least, 2 * periods)])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(words: np.ndarray, firsts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end words of all stretches that can hold a run.

    Half of a run, or more, occurs again ``period`` words later.
    """
    size = -(-least // 2)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = np.flatnonzero(np.arange(len(words)) + size <= firsts[1:][rows])
    keys = tb.mix(rows[windows].astype(np.uint64))
    for i in range(size):
        keys = tb.mix(keys * np.uint64(3) + words[windows + i])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    # Windows of different rows lie apart, and a change of row ends a stretch.
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, windows[again], 1)
    np.add.at(edges, windows[again] + size, -1)
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    cut = np.zeros(len(words) + 1, bool)
    cut[firsts] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    long = ends - starts >= least
    return starts[long], ends[long]


def _find_runs(words: np.ndarray, firsts: np.ndarray, least: int) -> np.ndarray:
    """Rows of start, length and period; starts count the words of all rows."""
    starts, ends = _stretches(words, firsts, least)
    if not len(starts):
        return np.empty((0, 3), np.int64)
    n = ends - starts
    # All stretches one after the other, with a 0 before, between and after them.
    places = np.cumsum(n + 1) - n
    into = np.arange(n.sum()) + np.repeat(places - np.cumsum(n) + n, n)
    source = into + np.repeat(starts - places, n)
    symbols = np.zeros(n.sum() + len(n) + 1, np.int64)
    symbols[into] = np.unique(words[source], return_inverse=True)[1] + 1
    runs = runs_of(symbols, least)
    at = np.searchsorted(places, runs[:, 0], "right") - 1
    runs[:, 0] += (starts - places)[at]
    return runs


def collapse_runs(documents: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """Find the runs of every text and keep one period of each.

    ``documents`` has ``doc_id`` and ``text``.  Words are split at ASCII white
    space.  Returns ``doc_id``, ``n_words``, ``runs`` and ``text``.  ``runs``
    is an array of ``start`` (word number from 0), ``length`` and ``period``,
    sorted.  It holds every stretch of at least ``least`` words and two
    periods that no neighbouring word extends.  ``text`` is the words left,
    joined by one space, when words after the first period of any run go.
    A null or empty text has no words, no runs and an empty text.  Rows with a
    null or repeated ``doc_id`` are treated like others.  Repetitive stretches
    take some hundred bytes of memory a word, and no document is ever split.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for row, data, offsets in tb.chunks(batch.column(1)):
                starts, ends, firsts = tb.words(data, offsets, tb.not_space())
                runs = _find_runs(hasher.ranges(hasher.sums(data), starts, ends), firsts, least)
                owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
                dropped = np.zeros(len(starts) + 1, np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                text = _joined(data, offsets, starts, ends, firsts, np.cumsum(dropped[:-1]) == 0)
                runs[:, 0] -= firsts[owner]
                cuts = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
                fields = [pa.array(column) for column in np.ascontiguousarray(runs.T)]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(offsets) - 1),
                        pa.array(np.diff(firsts)),
                        pa.ListArray.from_arrays(
                            pa.array(cuts), pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
                        ),
                        text,
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    documents = documents.select("doc_id", "text")
    kind = documents.dtypes[0][1]
    runs = "array<struct<start: long, length: long, period: long>>"
    return documents.mapInArrow(run, f"doc_id {kind}, n_words long, runs {runs}, text string")


def _joined(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray
) -> pa.Array:
    """The kept words of each row, joined by one space."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[kept]
    starts, ends = starts[kept], ends[kept]
    last = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    # The white space that follows a word becomes its one space.
    spaces = ends[~last]
    data = data.copy()
    data[spaces] = 0x20
    stops = np.where(last, ends, ends + 1)
    np.subtract.at(inside, stops, 1)
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(mask)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(data[mask]))
