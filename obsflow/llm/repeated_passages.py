"""Long passages that occur more than once, found to the byte.

A passage of ``length`` bytes repeats where two suffixes of the corpus share
their first ``length`` bytes.  Sorting all suffixes of a corpus in one place
is out of reach, so they are first dealt out by content: every window of
``length`` bytes names an anchor inside it by a rule that looks at nothing
else, and equal windows meet at equal anchors.  The text around each anchor
that occurs again is put in suffix order, where previous and next places with
the same beginning are neighbours.

Stretches of text that are equal as a whole are settled by their digests;
only the texts around differences travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb
from obsflow.llm.tables import KeyFilter, written

ANCHOR = 20
#: An anchor with more different surroundings has its windows dealt out singly.
MAX_GROUP = 2_000
SUFFIX_CHUNK = 1 << 20


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, hasher: tb.RangeHash) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first window, windows, anchor, digest."""
    sums = hasher.sums(data)
    found = hasher.windows(sums, ANCHOR)
    span = length - ANCHOR + 1
    if len(found) < span:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    # The window's least fingerprint, or the first of equal ones, is its anchor.
    least = (found >> np.uint64(32) << np.uint64(32)) | np.arange(len(found), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    inside = np.arange(len(least)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    windows = np.flatnonzero(inside)
    at = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
    firsts = np.flatnonzero(new)
    starts, n = windows[firsts], np.diff(np.append(firsts, len(windows)))
    rows = np.searchsorted(offsets, starts, "right") - 1
    return rows, starts, n, found[at[firsts]], hasher.ranges(sums, starts, starts + n - 1 + length)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every position by its next ``length`` bytes; equal ones rank equal.

    Ranks double in depth until they cover ``length``, as in the building of a
    suffix array.  A position that already differs from all others keeps its
    rank, so only the rest is sorted again.  Positions too close to the end
    have no rank.
    """
    depth = min(7, length)  # bytes that fit one number
    n = max(len(data) - depth + 1, 0)
    keys = np.zeros(n, np.int64)
    for i in range(depth):
        keys = keys * 256 + data[i : i + n]
    ranks, places = np.zeros(n, np.int64), np.arange(n)
    while True:
        # A rank is the number of positions that sort before those of its class, so a class can be split later.
        order = np.argsort(keys)
        keys, places = keys[order], places[order]
        classes, before = _starts(keys), ranks[places]
        sizes = np.diff(np.append(classes, len(keys)))
        wider = _starts(before)
        ranks[places] = before + np.repeat(classes, sizes) - np.repeat(wider, np.diff(np.append(wider, len(keys))))
        if depth >= length:
            return ranks
        step = min(depth, length - depth)
        n, depth = max(n - step, 0), depth + step
        places = places[np.repeat(sizes > 1, sizes)]
        places = places[places < n]
        keys = ranks[places] * len(ranks) + ranks[places + step]
        ranks = ranks[:n]


def earlier_and_later(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a place with the same beginning comes before, and after, each place."""
    places = np.arange(len(classes))
    first, last = (np.zeros(int(classes.max(initial=-1)) + 1, np.int64) for _ in range(2))
    last[classes] = places  # of equal classes, the one written last stays
    first[classes[::-1]] = places[::-1]
    return first[classes] < places, last[classes] > places


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _anchors(documents: DataFrame, length: int) -> DataFrame:
    """Anchors that occur more than once in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            found = [_stretches(data, offsets, length, hasher)[3] for _, data, offsets in tb.chunks(batch.column(0))]
            if found:
                anchors, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([anchors.view(np.int64), n.astype(np.int64)], names=["anchor", "n"])

    counts = documents.select("text").mapInArrow(run, "anchor long, n long")
    return counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")


def _selected(documents: DataFrame, keys: KeyFilter, length: int, texts: bool) -> DataFrame:
    """Stretches of ``documents (doc_id, text, key)`` that ``keys`` may hold.

    They are looked up by anchor, or with ``texts`` by digest and document, and
    then carry their bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            documents_keys = np.asarray(batch.column(2)).view(np.uint64)
            for first, data, offsets in tb.chunks(batch.column(1)):
                rows, starts, n, anchors, digests = _stretches(data, offsets, length, hasher)
                wanted = digests ^ documents_keys[first + rows] if texts else anchors
                keep = np.flatnonzero(keys.may_hold(wanted))
                if texts:  # a stretch that a document repeats is needed once
                    keep = keep[np.unique(wanted[keep] + tb.mix(rows[keep].astype(np.uint64)), return_index=True)[1]]
                columns = [
                    batch.column(0).take(pa.array(first + rows[keep])),
                    pa.array((starts - offsets[rows])[keep]),
                    pa.array(n[keep]),
                    pa.array(anchors[keep].view(np.int64)),
                    pa.array(digests[keep].view(np.int64)),
                ]
                if texts:
                    around = [data[starts[i] : starts[i] + n[i] - 1 + length].tobytes() for i in keep]
                    columns.append(pa.array(around, pa.binary()))
                yield pa.record_batch(columns, names=["doc_id", "start", "n", "anchor", "digest", "bytes"][: len(columns)])

    schema = f"doc_id {documents.dtypes[0][1]}, start long, n long, anchor long, digest long"
    return documents.mapInArrow(run, schema + ", bytes binary" * texts)


def _spans_of_group(batch: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans among the texts around some anchors."""
    column = batch.column("bytes").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    classes = suffix_classes(data, length)
    owners = np.repeat(np.arange(len(column)), np.diff(offsets))[: len(classes)]
    inside = np.flatnonzero(np.arange(len(classes)) + length <= offsets[1:][owners])
    earlier, later = earlier_and_later(classes[inside])
    repeated = np.zeros(len(data) + 1, bool)
    repeated[inside] = earlier | later
    # The last windows of a text are never starts, so runs end within their text.
    first, end = _runs(repeated)
    rows = np.searchsorted(offsets, first, "right") - 1
    shift = np.asarray(batch.column("start"))[rows] - offsets[rows]
    return pa.record_batch(
        [batch.column("doc_id").combine_chunks().take(pa.array(rows)), pa.array(first + shift), pa.array(end - 1 + length + shift)],
        names=["doc_id", "start", "end"],
    )


def _spans_by_anchor(texts: DataFrame, length: int) -> DataFrame:
    """Repeated spans of ``texts``, compared among those with one anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            anchors = np.asarray(batch.column(0))
            # Work in chunks that end where an anchor does.
            if size < SUFFIX_CHUNK or not len(anchors) or anchors[0] == anchors[-1]:
                continue
            cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1
            waiting[-1] = batch.slice(0, cut)
            yield _spans_of_group(pa.Table.from_batches(waiting), length)
            waiting, size = [batch.slice(cut)], 0
        if waiting:
            yield _spans_of_group(pa.Table.from_batches(waiting), length)

    rows = texts.select("anchor", "doc_id", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return rows.mapInArrow(run, f"doc_id {texts.select('doc_id').dtypes[0][1]}, start long, end long")


def _spans_by_window(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors of very many texts, by counting single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for row, text in enumerate(batch.column(2)):
                sums = hasher.sums(np.frombuffer(text.as_buffer(), np.uint8))
                half = hasher.windows(sums, length // 2)
                rest = hasher.windows(sums, length - length // 2)[length // 2 :]
                starts = np.arange(len(rest)) + batch.column(1)[row].as_py()
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(np.full(len(rest), row))),
                        pa.array(starts),
                        pa.array(half[: len(rest)].view(np.int64)),
                        pa.array(rest.view(np.int64)),
                    ],
                    names=["doc_id", "start", "left", "right"],
                )

    kind = texts.select("doc_id").dtypes[0][1]
    windows = texts.select("doc_id", "start", "bytes").mapInArrow(
        run, f"doc_id {kind}, start long, left long, right long"
    )
    again = windows.groupBy("left", "right").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(again, ["left", "right"]).select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges whose text occurs elsewhere too, as ``(doc_id, start, end)``.

    ``documents`` has ``doc_id``, unique where not null, and ``text``, taken as
    UTF-8.  The ranges cover every string of ``length`` bytes that starts at
    two or more places, in one document or in several; they may overlap.
    Strings never cross documents.  Null and shorter texts have no range.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    anchors = KeyFilter.of(_anchors(documents, length))
    stretches = written(_selected(documents, anchors, length, texts=False), "stretches")

    # Stretches that occur again as a whole are repeated in full.
    around = written(
        stretches.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")),
        "surroundings",
    )
    whole = stretches.join(around.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "doc_id", "start", (F.col("start") + F.col("n") - 1 + length).alias("end")
    )

    # Anchors with different surroundings: compare one text of each.
    mixed = around.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    chosen = written(around.join(mixed, "anchor").select("anchor", "digest", "doc_id", "texts"), "chosen")
    keys = KeyFilter.of(chosen.select(F.col("digest").bitwiseXOR(F.xxhash64("doc_id"))))
    texts = written(
        _selected(documents, keys, length, texts=True)
        .join(chosen, ["anchor", "digest", "doc_id"])
        .select("anchor", "texts", "doc_id", "start", "bytes"),
        "texts",
    )
    return whole.union(_spans_by_anchor(texts.where(f"texts <= {MAX_GROUP}"), length)).union(
        _spans_by_window(texts.where(f"texts > {MAX_GROUP}"), length)
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut ``spans`` out of every text, as ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    ``kept`` holds the remaining bytes; ``n_spans`` counts maximal removed
    ranges.  Every document has a row; a null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    ends = np.asarray(found.values.flatten()[0]), np.asarray(found.values.flatten()[1])
                    np.add.at(change, ends[0], 1)
                    np.add.at(change, ends[1], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(data), int(gone.sum()), len(_runs(gone)[0]), data[~gone].tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = documents.select("doc_id", "text").join(grouped, "doc_id", "left")
    return rows.mapInArrow(
        run, f"doc_id {rows.dtypes[0][1]}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
