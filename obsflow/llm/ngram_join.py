"""Groups of documents whose word shingles overlap almost wholly.

Two sets can only be similar enough if they share one of their first few
members, whatever order all members are put in.  Documents that share such a
prefix member under the first order are paired.  Prefixes under further orders,
a little longer, must share most members too.  They are short, so only the
pairs that pass have their whole sets sent and compared.

Only links that join different groups matter.  So each prefix member first
pairs its documents with one leader.  What remains is paired only across the
groups found by then, which spares the pairs inside large groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb
from obsflow.llm.components import connected_components
from obsflow.llm.set_links import across, least_overlap, similar, unsettled
from obsflow.llm.tables import KeyFilter, written

#: Shingles known as frequent, which the first order puts last: 8 MB at most.
MAX_FREQUENT = 500_000
#: Fewer documents than this make no shingle frequent.
LEAST_FREQUENT = 32
FURTHER_ORDERS = 2
#: Prefixes under further orders hold this many times what similar sets may differ in.
PREFIX_FACTOR = 2


def _sets(column: pa.Array, size: int, hasher: tb.RangeHash) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, data, offsets in tb.chunks(column):
        data = tb.lower_ascii(data)
        starts, ends, firsts = tb.words(data, offsets, tb.not_space())
        found, rows = tb.shingles(hasher.ranges(hasher.sums(data), starts, ends), firsts, size)
        cuts = np.searchsorted(rows, np.arange(len(offsets)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(found[a:b])


def prefix_length(n: int, percent: int) -> int:
    """How many first members two similar sets must share one of."""
    return n + percent * -n // 100 + 1 if n else 0


class Frequent(NamedTuple):
    """Shingles that many documents use, sorted, and how many do."""

    shingles: np.ndarray
    uses: np.ndarray

    def of(self, members: np.ndarray) -> np.ndarray:
        """Uses of each member, 0 where it is not frequent."""
        if not len(self.shingles):
            return np.zeros(len(members), np.uint64)
        at = np.searchsorted(self.shingles, members).clip(0, len(self.shingles) - 1)
        return np.where(self.shingles[at] == members, self.uses[at], 0).astype(np.uint64)


def prefix(members: np.ndarray, uses: np.ndarray, length: int) -> np.ndarray:
    """The first members under the first order: rare ones, then by fingerprint."""
    return members[np.argsort((uses << np.uint64(32)) | (tb.mix(members) >> np.uint64(32)))[:length]]


def further_prefixes(members: np.ndarray, percent: int) -> list[np.ndarray]:
    """The first members under each further order, as sorted 32-bit fingerprints.

    A fixed share of all fingerprints counts as first, the same for every set.
    """
    cut = np.uint64(min(PREFIX_FACTOR * (100 - percent) / (100 + percent), 1) * ((1 << 32) - 1))
    keys = (tb.mix(members + np.uint64(order)) >> np.uint64(32) for order in range(1, 1 + FURTHER_ORDERS))
    return [np.unique(k[k <= cut]).astype(np.uint32) for k in keys]


def may_be_similar(x: list[np.ndarray], y: list[np.ndarray], sizes: int, percent: int) -> bool:
    """Whether two sets differ in few enough members under each further order.

    Members of one set only can't be more in a prefix than in the whole sets,
    so similar sets always pass.  ``sizes`` is the sum of both sets' sizes.
    """
    allowed = sizes - 2 * least_overlap(percent, sizes)
    for a, b in zip(x, y, strict=True):
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        if len(both) - 2 * int((both[1:] == both[:-1]).sum()) > allowed:
            return False
    return True


def _plausible(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose prefixes under the further orders agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                [[np.frombuffer(v.as_buffer(), np.uint32) for v in row] for row in column] for column in batch.columns[3:]
            )
            keep = [may_be_similar(*row, percent) for row in zip(x, y, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = (signatures.select(F.col("id").alias(i), F.col("n").alias(f"n_{i}"), F.col("further").alias(f"further_{i}")) for i in "ab")
    rows = pairs.join(x, "a").join(y, "b").select("a", "b", F.expr("n_a + n_b"), "further_a", "further_b")
    kind = rows.dtypes[0][1]
    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def _uses(documents: DataFrame, percent: int, size: int, shared: KeyFilter | None) -> DataFrame:
    """How many documents use a shingle, where more than a few do.

    Only prefixes by fingerprint are counted.  With ``shared``, a document
    that may have a quarter of its prefix there has all its shingles counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            counted = [np.empty(0, np.uint64)]
            for s in _sets(batch.column(0), size, hasher):
                head = prefix(s, np.zeros(len(s), np.uint64), prefix_length(len(s), percent))
                wide = shared is not None and 4 * shared.may_hold(head).sum() >= max(len(head), 1)
                counted.append(s if wide else head)
            values, uses = np.unique(np.concatenate(counted), return_counts=True)
            yield pa.record_batch([values.view(np.int64), uses.astype(np.int64)], names=["shingle", "uses"])

    uses = documents.select("text").mapInArrow(run, "shingle long, uses long")
    return uses.groupBy("shingle").agg(F.sum("uses").alias("uses")).where(F.col("uses") > LEAST_FREQUENT)


def _frequent(documents: DataFrame, percent: int, size: int) -> Frequent:
    """Shingles of many documents, for documents that need them to be told apart.

    Shingles count as frequent from a number of uses that grows with all uses,
    so at most :data:`MAX_FREQUENT` do, whatever the size of the corpus.
    """
    shared = KeyFilter.of(_uses(documents, percent, size, None).select("shingle"))
    common = written(_uses(documents, percent, size, shared), "frequent")
    total = common.agg(F.sum("uses")).first()[0] or 0
    rows = common.where(F.col("uses") > total // MAX_FREQUENT).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return Frequent(shingles[order], rows["uses"].to_numpy()[order].clip(0, (1 << 31) - 1))


def _signatures(documents: DataFrame, frequent: Frequent, percent: int, size: int) -> DataFrame:
    """Per document: size and 128-bit digest of its set, and its prefix under each order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            rows = []
            for s in _sets(batch.column(1), size, hasher):
                uses = frequent.of(s)
                head = prefix(s, uses, prefix_length(len(s), percent))
                sums = [s.sum(), tb.mix(s ^ np.uint64(0x5555555555555555)).sum()]
                further = [x.tobytes() for x in further_prefixes(s, percent)]
                rarity = -int(uses.sum()) // max(len(s), 1)
                rows.append((len(s), *np.asarray(sums, np.uint64).view(np.int64).tolist(), rarity, head.view(np.int64), further))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.list_(pa.binary())]
            yield pa.record_batch(
                [batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                names=["doc_id", "n", "d1", "d2", "rarity", "head", "further"],
            )

    kind = documents.dtypes[0][1]
    return documents.mapInArrow(run, f"doc_id {kind}, n long, d1 long, d2 long, rarity long, head array<long>, further array<binary>")


def _shared_heads(sets: DataFrame) -> DataFrame:
    """Prefix members that may recur, one row each with its ``rank`` in the prefix.

    ``sets`` has ``id``, ``n``, ``rarity`` and ``head``.  Most members occur in
    one set only and are left out before anything is shuffled by member.
    """
    keys = sets.select(F.explode("head").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    recurring = KeyFilter.of(keys.where("n > 1").select("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column(3)
            values = np.asarray(heads.flatten())
            lengths = np.diff(np.asarray(heads.offsets))
            rows = np.repeat(np.arange(len(heads)), lengths)
            ranks = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            keep = np.flatnonzero(recurring.may_hold(values))
            yield pa.record_batch(
                [*(c.take(pa.array(rows[keep])) for c in batch.columns[:3]), pa.array(ranks[keep]), pa.array(values[keep])],
                names=["id", "n", "rarity", "rank", "key"],
            )

    return sets.mapInArrow(run, f"id {sets.dtypes[0][1]}, n long, rarity long, rank long, key long")


def _members(documents: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The sets of the documents in ``pairs``, as ``(id, members)``."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = KeyFilter.of(ids.select(F.xxhash64("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            batch = batch.filter(pa.array(needed.may_hold(np.asarray(batch.column(2)))))
            members = pa.array([s.tobytes() for s in _sets(batch.column(1), size, hasher)], pa.binary())
            yield pa.record_batch([batch.column(0), members], names=["id", "members"])

    rows = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    sets = rows.mapInArrow(run, f"id {documents.dtypes[0][1]}, members binary")
    return written(sets, "sets")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar, given where their first shared member is.

    The rest of both sets, from that member on, must hold all they need to share.
    """
    need = f"({percent} * ({x}.n + {y}.n) + {99 + percent}) div {100 + percent}"
    return F.expr(f"least({x}.n - {x}.rank, {y}.n - {y}.rank) >= {need}")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Groups of linked documents, as ``(doc_id, n_shingles, component_id)``.

    ``documents`` has ``doc_id`` and ``text``.  Words are split at ASCII white
    space and A-Z count as a-z.  Documents link when their distinct shingles
    of ``size`` words shared are at least ``percent`` of all theirs.  A text
    with fewer words is one shingle; a null or empty text has none and links
    with nothing.  ``component_id`` is the smallest linked ``doc_id``, by any
    number of links.  Rows without a ``doc_id`` form no group.
    """
    documents = documents.select("doc_id", "text")
    frequent = _frequent(documents, percent, size)
    signatures = written(_signatures(documents, frequent, percent, size), "signatures")

    # Documents with equal sets are one class, known by its smallest id.
    digest = ["n", "d1", "d2"]
    classes = signatures.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("id"))
    sets = classes.select("id").join(
        signatures.select(F.col("doc_id").alias("id"), "n", "rarity", "head"), "id"
    )
    heads = written(_shared_heads(written(sets, "classes")), "heads")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        further = signatures.select(F.col("doc_id").alias("id"), "n", "further")
        pairs = written(_plausible(pairs.distinct(), further, percent), "pairs")
        return written(similar(pairs, _members(documents, pairs, size), percent), name)

    # The most typical document that has a member leads the others.
    leader = F.min_by(F.struct("id", "n", "rank"), F.struct("rarity", "n", "id")).alias("x")
    led = heads.join(heads.groupBy("key").agg(leader), "key").alias("y").where("x.id != y.id")
    first = linked(led.where(_may_link("x", "y", percent)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), "links")

    groups = connected_components(first)
    placed = heads.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    rest = across(unsettled(placed), _may_link("x", "y", percent))
    groups = connected_components(groups.union(linked(rest, "links")))

    found = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *digest, F.coalesce("component", "id").alias("component_id")
    )
    return signatures.join(found, digest, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
