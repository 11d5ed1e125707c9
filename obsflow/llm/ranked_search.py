"""The documents that match each of a set of texts best, by their common terms.

Documents are indexed in blocks: each block lists, for every term, which of
its documents use it and how often.  An item is scored on a block one term at a
time, the rarest first.  Each document met gets an accumulator for its score,
until the terms left can't lift a new one among the best.  From then on only the
accumulators that still can reach the best are kept and completed.  So the best
documents and their scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm import text_batches as tb
from obsflow.llm.tables import written

#: Entries of one index block: some 16 MB.
BLOCK_ENTRIES = 1 << 21
#: Distinct terms of all items that one pass over the index scores: some 40 MB.
PASS_TERMS = 1 << 20


class _Entries(NamedTuple):
    """Uses of terms in documents, sorted by term, then by document number."""

    terms: np.ndarray
    documents: np.ndarray
    uses: np.ndarray


def _entries(column: pa.Array, hasher: tb.RangeHash) -> Iterator[tuple[int, np.ndarray, _Entries]]:
    """Per chunk of texts: first row, terms in each text with repeats, and entries."""
    for first, data, offsets in tb.chunks(column):
        data = tb.lower_ascii(data)
        starts, ends, firsts = tb.words(data, offsets, tb.letters_and_digits())
        terms = hasher.ranges(hasher.sums(data), starts, ends)
        order = np.argsort(terms, kind="stable")
        terms, rows = terms[order], np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[order]
        new = np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[: len(terms)]
        at = np.flatnonzero(new)
        yield first, np.diff(firsts), _Entries(terms[at], rows[at], np.diff(np.append(at, len(terms))))


def build_index(documents: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Write the term index of ``documents`` (``doc_id``, ``text``), one row per block.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    A-Z count as a-z.  Documents without an id or a term are left out.  Columns:
    ``n_documents`` and ``n_terms`` (with repeats) of the block, ``ids`` and ``sizes`` (terms
    with repeats) of its documents,
    ``terms`` as sorted fingerprints with their numbers of documents
    ``counts``, then ``documents`` and ``uses`` for one term after the other.
    """

    def block(ids: list[pa.Array], sizes: list[np.ndarray], parts: list[_Entries]) -> pa.RecordBatch:
        terms, documents, uses = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(terms, kind="stable")
        distinct, counts = np.unique(terms, return_counts=True)
        all_sizes = np.concatenate(sizes)
        return pa.record_batch(
            [
                pa.array([len(all_sizes)]),
                pa.array([all_sizes.sum()]),
                _one_list(pa.concat_arrays(ids)),
                pa.array([all_sizes.astype(np.int32).tobytes()]),
                _one_list(pa.array(distinct.view(np.int64))),
                _one_list(pa.array(counts.astype(np.int32))),
                pa.array([documents[order].astype(np.int32).tobytes()]),
                pa.array([uses[order].astype(np.int32).tobytes()]),
            ],
            names=["n_documents", "n_terms", "ids", "sizes", "terms", "counts", "documents", "uses"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        ids, sizes, parts, held, n = [], [], [], 0, 0
        for batch in batches:
            for first, counts, entries in _entries(batch.column(1), hasher):
                # Documents with a term are numbered within the block.
                some = np.flatnonzero(counts)
                if not len(some):
                    continue
                number = np.cumsum(counts > 0) - 1 + n
                ids.append(batch.column(0).take(pa.array(first + some)))
                sizes.append(counts[some])
                parts.append(entries._replace(documents=number[entries.documents]))
                held, n = held + len(entries.terms), n + len(some)
                if held >= block_entries:
                    yield block(ids, sizes, parts)
                    ids, sizes, parts, held, n = [], [], [], 0, 0
        if parts:
            yield block(ids, sizes, parts)

    documents = documents.select("doc_id", "text").where("doc_id is not null")
    kind = documents.dtypes[0][1]
    schema = f"n_documents long, n_terms long, ids array<{kind}>, sizes binary, terms array<long>, counts array<int>, documents binary, uses binary"
    return written(documents.mapInArrow(run, schema), "index")


def _item_terms(items: DataFrame) -> DataFrame:
    """How often each item uses each term: ``(item_id, term, uses)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for first, _, entries in _entries(batch.column(1), hasher):
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(first + entries.documents)),
                        pa.array(entries.terms.view(np.int64)),
                        pa.array(entries.uses),
                    ],
                    names=["item_id", "term", "uses"],
                )

    items = items.select("item_id", "text").where("item_id is not null").distinct()
    uses = items.mapInArrow(run, f"item_id {items.dtypes[0][1]}, term long, uses long")
    return uses.groupBy("item_id", "term").agg(F.sum("uses").alias("uses"))


def _one_list(values: pa.Array) -> pa.Array:
    """``values`` as the only element of an array of lists."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class Query(NamedTuple):
    """An item's terms, rarest first: places in the list of all terms, and weights."""

    terms: np.ndarray
    weights: np.ndarray


class Block:
    """An index block made ready to score items."""

    def __init__(self, row: dict[str, pa.Scalar], terms: np.ndarray, n_documents: int, n_terms: int) -> None:
        self.ids = row["ids"].values.to_numpy(zero_copy_only=False)
        sizes, self._documents, self._uses = (
            np.frombuffer(row[name].as_buffer(), np.int32) for name in ("sizes", "documents", "uses")
        )
        self._norms = 8 * (25 + (75 * sizes.astype(np.int64) * n_documents) // n_terms)
        own = np.asarray(row["terms"].values).view(np.uint64)
        cuts = np.concatenate([[0], np.cumsum(np.asarray(row["counts"].values), dtype=np.int64)])
        at = np.searchsorted(own, terms).clip(0, len(own) - 1)
        held = own[at] == terms
        self._starts, self._ends = np.where(held, cuts[at], 0), np.where(held, cuts[at + 1], 0)
        self._known: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        self._scores = np.zeros(len(sizes), np.int64)

    def _impacts(self, term: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The documents with a term, what a weight of 1 adds to each, and the most it adds."""
        if term not in self._known:
            part = slice(self._starts[term], self._ends[term])
            documents, uses = self._documents[part], self._uses[part].astype(np.int64)
            impacts = (1_000_000_000 * uses) // (1000 * uses + self._norms[documents])
            self._known[term] = documents, impacts, int(impacts.max(initial=0))
        return self._known[term]

    def best(self, query: Query, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents, and of those that tie with the last.

        Documents that score less than ``floor``, or 0, may be missing.
        """
        lists = [(*self._impacts(t), w) for t, w in zip(query.terms.tolist(), query.weights.tolist(), strict=True)]
        bounds = [weight * most for _, _, most, weight in lists]
        done, left = 0, sum(bounds)
        scores, survivors = self._scores, None
        scores[:] = 0
        for (documents, impacts, _, weight), bound in zip(lists, bounds, strict=True):
            done, left = done + bound, left - bound
            if survivors is None:
                scores[documents] += weight * impacts
                # No score exceeds the bounds so far, so the k-th can't before they do.
                if left < max(done, floor):
                    least = max(floor, _kth(scores, k))
                    if left < least:
                        survivors = np.flatnonzero((scores > 0) & (scores + left >= least))
            elif len(documents) and len(survivors):
                at = np.searchsorted(documents, survivors).clip(0, len(documents) - 1)
                held = documents[at] == survivors
                scores[survivors[held]] += weight * impacts[at[held]]
        if survivors is None:
            survivors = np.flatnonzero(scores)
        found = scores[survivors]
        kept = found >= max(floor, _kth(found, k), 1)
        return survivors[kept], found[kept]


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k``-th highest score, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by id."""
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(-scores[by_id], kind="stable")][:k]
    return ids[order], scores[order]


def search(index: DataFrame, items: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    ``index`` comes from :func:`build_index`; ``items`` has ``item_id`` and
    ``text``.  A term weighs more the fewer documents have it, counts less
    with each repeat in a document, and less in long documents.  Repeats in
    the item count in full.  Ranks start from 1; equal scores are ranked by
    ``doc_id``.  Documents that share no term with an item, or only terms of
    no weight, are not listed.  Rows with equal ``item_id`` count as one item, repeated rows
    once; items without an id, a text or a term have no result.

    Items are scored together, as many as ``pass_terms`` terms allow, and each
    task passes on its best documents only.
    """
    n_documents, n_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    terms = written(_item_terms(items), "item_terms")
    listed = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("entry")).select(
        F.col("entry.terms").alias("term"), F.col("entry.counts").alias("n")
    )
    spread = listed.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * (n_documents or 0) + 2) / (2 * F.col("n") + 1)))
    weighted = written(terms.join(spread, "term").select("item_id", "term", "n", (F.col("uses") * rarity).alias("weight")), "weights")

    passes = -(-weighted.count() // pass_terms)
    found = index.sparkSession.createDataFrame([], _result_schema(index, items))
    for number in range(passes):
        part = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        found = found.union(written(_score(index, part, k, n_documents, n_terms), "best"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _result_schema(index: DataFrame, items: DataFrame) -> T.StructType:
    return T.StructType(
        [
            T.StructField("item_id", items.schema["item_id"].dataType),
            T.StructField("doc_id", index.schema["ids"].dataType.elementType),
            T.StructField("score", T.LongType()),
        ]
    )


def _score(index: DataFrame, weighted: DataFrame, k: int, n_documents: int, n_terms: int) -> DataFrame:
    """The best documents of each task for the items in ``weighted``."""
    table = weighted.orderBy("item_id", "n", "term").toArrow().combine_chunks()
    terms, places = np.unique(np.asarray(table["term"]).view(np.uint64), return_inverse=True)
    items = table["item_id"].combine_chunks().dictionary_encode()
    cuts = np.searchsorted(np.asarray(items.indices), np.arange(len(items.dictionary) + 1))
    weights = np.asarray(table["weight"])
    queries = [Query(places[a:b], weights[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    names = items.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = None, np.empty(0, np.int64)
        best = [nothing] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({name: batch.column(name)[row] for name in batch.schema.names}, terms, n_documents, n_terms)
                for i, query in enumerate(queries):
                    ids, scores = best[i]
                    floor = int(scores[-1]) if len(scores) == k else 0
                    documents, more = block.best(query, k, floor)
                    if len(documents):
                        more_ids = block.ids[documents]
                        ids = more_ids if ids is None else np.concatenate([ids, more_ids])
                        best[i] = _first(ids, np.concatenate([scores, more]), k)
        for i, (ids, scores) in enumerate(best):
            if ids is not None:
                yield pa.record_batch(
                    [names.take(pa.array(np.full(len(ids), i))), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"]
                )

    schema = _result_schema(index, weighted)
    return index.drop("n_documents", "n_terms").mapInArrow(run, schema)
