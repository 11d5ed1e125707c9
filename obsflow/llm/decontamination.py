"""Documents that hold passages of a benchmark, exact or slightly changed.

A window of a document as long as a benchmark item gets a SimHash
fingerprint of its word shingles.  Items within a Hamming radius are looked
up by blocks: two fingerprints that differ in few bits differ in even fewer
bits in at least one block, so no item inside the radius is missed.  The
exact similarity of the counted shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb

BITS, BLOCK_BITS = 64, 8
#: Over three standard deviations beyond the expected distance at similarity 0.8.
RADIUS = 20
#: Benchmark items sent to the executors at a time.
ITEMS_AT_ONCE = 2_000

RESULT = "doc_id {}, item_id {}, similarity double, first_word long, n_words long"


def _shingles(hasher: tb.RangeHash, column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk: its first row, the shingles, and each row's first shingle."""
    for first, data, offsets in tb.chunks(pc.utf8_lower(column)):
        starts, ends, firsts = tb.words(data, offsets, tb.letters_and_digits())
        found, rows = tb.shingles(hasher.ranges(hasher.sums(data), starts, ends), firsts, size)
        yield first, found, np.searchsorted(rows, np.arange(len(offsets)))


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """SimHash bits of one window: the majority of its shingles' bits."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)


@dataclass(frozen=True)
class ItemIndex:
    """Fingerprints of items of one length, by the value of each block."""

    items: np.ndarray  # positions in the item list
    bits: np.ndarray  # (items, 64) booleans
    near: np.ndarray  # (blocks, 256, items): close enough in that block

    @classmethod
    def build(cls, items: np.ndarray, bits: np.ndarray) -> ItemIndex:
        blocks = np.packbits(bits, axis=1)
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ blocks.T[:, None, :])
        return cls(items, bits, distance <= RADIUS // (BITS // BLOCK_BITS))

    def within(self, bits: np.ndarray) -> np.ndarray:
        """Items whose fingerprints lie within :data:`RADIUS` of ``bits``."""
        values = np.packbits(bits)
        near = np.flatnonzero(self.near[np.arange(len(values)), values].any(axis=0))
        return self.items[near[(self.bits[near] != bits).sum(axis=1) <= RADIUS]]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over united shingles, each counted as often as it occurs."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(at[: len(a)], minlength=len(values))
    y = np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class Matcher:
    """Finds the items that a document's windows resemble."""

    def __init__(self, items: list[np.ndarray], threshold: float) -> None:
        self._items, self._threshold = items, threshold
        lengths = np.asarray([len(x) for x in items])
        bits = np.asarray([fingerprint(x) for x in items])
        self._indexes = {
            int(n): ItemIndex.build(np.flatnonzero(lengths == n), bits[lengths == n])
            for n in np.unique(lengths[lengths > 0])
        }
        pairs = np.unique(
            np.asarray([(s, len(x)) for x in items for s in x.tolist()], np.uint64).reshape(-1, 2), axis=0
        )
        self._seeds, self._lengths = pairs[:, 0], pairs[:, 1].astype(int)
        self.seeds = np.unique(self._seeds)

    def search(self, shingles: np.ndarray, seeds: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best ``(similarity, first shingle, shingles)`` of each item found.

        ``seeds`` are the positions of shingles that some item has.  The best
        window for an item can start at one: leaving out a foreign first
        shingle never lowers the similarity.
        """
        best: dict[int, tuple[float, int, int]] = {}
        low = np.searchsorted(self._seeds, shingles[seeds], "left")
        high = np.searchsorted(self._seeds, shingles[seeds], "right")
        for start, a, b in zip(seeds.tolist(), low.tolist(), high.tolist(), strict=True):
            for n in self._lengths[a:b].tolist():
                window = shingles[start : start + n]
                # Too few shingles of any item: no item can be similar enough.
                if np.searchsorted(seeds, start + n) - np.searchsorted(seeds, start) < self._threshold * n:
                    continue
                for item in self._indexes[n].within(fingerprint(window)).tolist():
                    found = similarity(window, self._items[item])
                    if found >= self._threshold and (item not in best or found > best[item][0]):
                        best[item] = (found, start, len(window))
        return best


def _search_block(documents: DataFrame, items: pd.DataFrame, item_type: str, threshold: float, size: int) -> DataFrame:
    texts, ids = pa.array(items["text"], pa.string()), pa.array(items["item_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        known: list[np.ndarray] = []
        for _, found, firsts in _shingles(hasher, texts, size):
            known += [found[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        matcher = Matcher(known, threshold)
        for batch in batches:
            rows: list[tuple[int, int, float, int, int]] = []
            for first, found, firsts in _shingles(hasher, batch.column(1), size):
                at = np.searchsorted(matcher.seeds, found).clip(0, max(len(matcher.seeds) - 1, 0))
                seeds = np.flatnonzero(matcher.seeds[at] == found) if len(matcher.seeds) else at[:0]
                owners = np.searchsorted(firsts, seeds, "right") - 1
                for row in np.unique(owners).tolist():
                    inside = seeds[owners == row] - firsts[row]
                    matches = matcher.search(found[firsts[row] : firsts[row + 1]], inside)
                    rows += [(first + row, item, *match) for item, match in matches.items()]
            if rows:
                row, item, score, start, n = map(list, zip(*rows, strict=True))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row)),
                        ids.take(pa.array(item)),
                        pa.array(score),
                        pa.array(start, pa.int64()),
                        pa.array([x + size - 1 for x in n], pa.int64()),
                    ],
                    names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return documents.mapInArrow(run, RESULT.format(documents.dtypes[0][1], item_type))


def contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5
) -> DataFrame:
    """Benchmark items found in ``documents (doc_id, text)``, one row per pair.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits in lower case; a text of fewer than ``size`` words is one shingle.
    Each row has the similarity of the document's best window, its first word
    and its length.  Null and empty texts, of documents or items, match
    nothing.  The documents are read once for every :data:`ITEMS_AT_ONCE`
    items, so the executors never hold a larger part of the benchmark.
    """
    documents = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("item_id is not null and length(text) > 0")
    n_parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    out = None
    for i in range(n_parts):
        found = _search_block(
            documents, items.where(part == i).toPandas(), items.dtypes[0][1], threshold, size
        )
        out = found if out is None else out.unionByName(found)
    return out
