"""Lines that repeat across documents, exactly or with small changes.

Lines get MinHash signatures of their character shingles.  Lines that agree
in a band of their signatures are compared exactly, similar ones are linked,
and each group of linked lines keeps its first line.

Each band key first compares its lines with two leaders.  Then its other lines
that are not yet in one group are compared with each other.  Pairs whose whole
signatures agree too little are ruled out before any text is read, and in the
second step also those whose sketches prove that too many shingles differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm import text_batches as tb
from obsflow.llm.components import connected_components
from obsflow.llm.set_links import across, unsettled
from obsflow.llm.tables import KeyFilter, written

#: Characters in a shingle: few enough that a small change leaves most of a short line's.
SHINGLE = 5
#: Two lines of similarity 0.8 agree in some band with probability 0.98.
BANDS, ROWS = 8, 4
#: Values in a signature.  The bands take the first ones; all of them tell how similar two lines are.
VALUES = 64

_BANDS = [f"band{i}" for i in range(BANDS)]
#: The last four bits of every value of a signature, 16 to a number.
_MARKS = [f"marks{i}" for i in range(VALUES // 16)]


def _lines(
    column: pa.Array, hasher: tb.RangeHash
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk, for each line with a word: row, number from 1, digest, first byte and end.

    The last two arrays are the chunk's bytes and their running sums.
    """
    for first, data, offsets in tb.chunks(column):
        sums = hasher.sums(data)
        breaks = data == 0x0A
        starts, ends, firsts = tb.words(data, offsets, ~tb.byte_class((0x0A, 0x0A)))
        words = np.concatenate([[0], np.cumsum(tb.not_space()[data])])
        kept = words[ends] > words[starts]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))[kept]
        starts, ends = starts[kept], ends[kept]
        before = np.concatenate([[0], np.cumsum(breaks)])
        numbers = before[starts] - before[offsets[rows]] + 1
        yield first + rows, numbers, hasher.ranges(sums, starts, ends), starts, ends, data, sums


def _shingles(
    hasher: tb.RangeHash, data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of some lines, and each line's first; a shorter line is one shingle."""
    opens = (data & 0xC0) != 0x80  # UTF-8: all bytes but those that continue a character
    opens[starts] = True
    characters = np.append(np.flatnonzero(opens), np.full(SHINGLE, len(data)))
    # Fingerprints from every character on; those that run past a line's end are not used.
    windows = hasher.ranges(sums, characters[:-SHINGLE], characters[SHINGLE:])
    first, last = np.searchsorted(characters[:-SHINGLE], [starts, ends])
    n = np.maximum(last - first - SHINGLE + 1, 1)
    cuts = np.concatenate([[0], np.cumsum(n)])
    shingles = windows[np.arange(cuts[-1]) + np.repeat(first - cuts[:-1], n)]
    short = np.flatnonzero(last - first < SHINGLE)
    shingles[cuts[short]] = hasher.ranges(sums, starts[short], ends[short])
    return shingles, cuts


#: Shingles signed at a time, few enough for a processor's cache.
_BLOCK = 1 << 15


def _signatures(shingles: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the least shingles under 64 hashes: one key per band, and all last bits."""
    lines = len(cuts) - 1
    bands = np.zeros((BANDS, lines), np.uint64)
    marks = np.zeros((len(_MARKS), lines), np.uint64)
    first = 0
    while first < lines:
        last = max(int(np.searchsorted(cuts, cuts[first] + _BLOCK, "right")) - 1, first + 1)
        block = shingles[cuts[first] : cuts[last]]
        low = block.astype(np.uint32)
        high = (block >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        at = cuts[first:last] - cuts[first]
        for i in range(VALUES):
            low += high  # the next hash of a family made from two
            least = np.minimum.reduceat(low, at).astype(np.uint64)
            if i < BANDS * ROWS:
                band = bands[i // ROWS, first:last]
                band[:] = tb.mix(band + least + np.uint64(i // ROWS + 1))
            marks[i // 16, first:last] |= (least & np.uint64(15)) << np.uint64(4 * (i % 16))
        first = last
    return bands, marks


def _signed_lines(documents: DataFrame) -> DataFrame:
    """Every line with a word: its place, digest, signature and bytes.

    A line that occurs again soon after has only its place and digest.
    """
    signed = [*_BANDS, *_MARKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for rows, numbers, digests, starts, ends, data, sums in _lines(batch.column(1), hasher):
                again = np.ones(len(digests), bool)
                again[np.unique(digests, return_index=True)[1]] = False
                once = np.flatnonzero(~again)
                shingles, cuts = _shingles(hasher, data, sums, starts[once], ends[once])
                values = np.zeros((len(signed), len(digests)), np.int64)
                values[:, once] = np.concatenate(_signatures(shingles, cuts)).view(np.int64)
                texts = [None if a else data[i:j].tobytes() for a, i, j in zip(again, starts, ends, strict=True)]
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(digests.view(np.int64)),
                        *(pa.array(column, mask=again) for column in values),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "line_no", "line", *signed, "text"],
                )

    kind = documents.dtypes[0][1]
    numbers = ", ".join(f"{name} long" for name in signed)
    return documents.mapInArrow(run, f"doc_id {kind}, line_no int, line long, {numbers}, text binary")


def _shared_keys(lines: DataFrame) -> DataFrame:
    """Band keys that may belong to several lines: ``(id, marks0, ..., key)``.

    Most keys belong to one line and are left out before lines are shuffled by key.
    """
    signed = lines.where("text is not null").withColumnRenamed("line", "id")
    uses = signed.select("id", F.explode(F.array(*_BANDS)).alias("key")).groupBy("key")
    ends = uses.agg(F.min("id").alias("first"), F.max("id").alias("last"))
    recurring = KeyFilter.of(ends.where("first < last").select("key"))
    names = ["id", *_MARKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in _BANDS:
                keys = batch.column(name)
                kept = pa.array(recurring.may_hold(np.asarray(keys)))
                columns = [batch.column(c).filter(kept) for c in names]
                yield pa.record_batch([*columns, keys.filter(kept)], names=[*names, "key"])

    schema = ", ".join(f"{name} long" for name in [*names, "key"])
    return signed.select(*names, *_BANDS).mapInArrow(run, schema).distinct()


def _may_link(percent: int) -> Column:
    """Whether the signatures of ``x`` and ``y`` agree as often as those of similar lines do.

    Two values agree with a probability equal to the lines' similarity, and their
    last four bits also by chance.  The limit lies 3.5 standard deviations below
    what is expected.
    """
    share = percent / 100 + (1 - percent / 100) / 16
    most = VALUES - int(share * VALUES - 3.5 * (share * (1 - share) * VALUES) ** 0.5)

    def differing(marks: str) -> str:
        bits = f"(x.{marks} ^ y.{marks})"
        for shift in (2, 1):  # gather each value's bits in its last one
            bits = f"({bits} | shiftrightunsigned({bits}, {shift}))"
        return f"bit_count({bits} & {0x1111111111111111})"

    return F.expr(f"{' + '.join(map(differing, _MARKS))} <= {most}")


#: Pairs compared at a time: their numbers take 16 bits of each shingle.
_PAIRS = 1 << 16


def _text_chunks(batch: pa.RecordBatch, first_text: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut rows into parts of a bounded number of bytes, or one row, and at most ``most`` rows.

    The columns from number ``first_text`` on hold lines.
    """
    sizes = sum(np.diff(np.frombuffer(c.buffers()[1], np.int32)[c.offset : c.offset + len(c) + 1]) for c in batch.columns[first_text:])
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first] - sizes[first]
        last = max(int(np.searchsorted(ends, before + tb.CHUNK_BYTES, "right")), first + 1)
        last = min(last, first + most)
        yield batch.slice(first, last - first)
        first = last


def _sets(lines: pa.Array, hasher: tb.RangeHash) -> np.ndarray:
    """The distinct shingles of all lines, sorted, with the line's number in the first 16 bits."""
    data = np.frombuffer(b"".join(lines.to_pylist()), np.uint8)
    ends = np.cumsum([len(x.as_buffer()) for x in lines])
    starts = np.append(0, ends[:-1])
    shingles, cuts = _shingles(hasher, data, hasher.sums(data), starts, ends)
    numbers = np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(48), np.diff(cuts))
    return _distinct(np.sort(numbers | (shingles >> np.uint64(16))))


def _distinct(values: np.ndarray) -> np.ndarray:
    return values[np.append(True, values[1:] != values[:-1])]


def _texts(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of every line in ``ids``, and of some others, once: ``(line, text)``."""
    needed = KeyFilter.of(ids)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(needed.may_hold(np.asarray(batch.column(0)))))

    chosen = lines.where("text is not null").select("line", "text").mapInArrow(choose, "line long, text binary")
    return written(chosen.groupBy("line").agg(F.first("text").alias("text")), "texts")


#: A sketch deals a line's distinct shingles out over this many bits; each tells if it got an odd number.
SKETCH_BITS = 1024
_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]


def _sketches(texts: DataFrame) -> DataFrame:
    """The number of distinct shingles of each line, and its sketch: ``(id, n, sketch0, ...)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for part in _text_chunks(batch, 1, 4096):
                shingles = _sets(part.column(1), hasher)
                rows = (shingles >> np.uint64(48)).astype(np.int64)
                bits = rows * SKETCH_BITS + (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
                odd = np.bincount(bits, minlength=part.num_rows * SKETCH_BITS) & 1
                sketch = np.packbits(odd.astype(bool)).view(np.int64).reshape(part.num_rows, -1)
                columns = [np.bincount(rows, minlength=part.num_rows), *sketch.T]
                yield pa.record_batch([part.column(0), *map(pa.array, columns)], names=["id", "n", *_SKETCH])

    return texts.mapInArrow(run, ", ".join(f"{name} long not null" for name in ["id", "n", *_SKETCH]))


def _few_differ(percent: int) -> Column:
    """Whether the sketches of ``x`` and ``y`` leave room for ``percent`` of shared shingles.

    A shingle that only one of two lines has changes one bit, so at least as many
    shingles differ as bits do.  No similar pair is ruled out.
    """
    bits = " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH)
    return F.expr(f"{100 + percent} * ({bits}) <= {100 - percent} * (x.n + y.n)")


def _similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``(a, b)`` of lines that share ``percent`` of their distinct shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = tb.RangeHash()
        for batch in batches:
            for part in _text_chunks(batch, 2, _PAIRS):
                x, y = _sets(part.column(2), hasher), _sets(part.column(3), hasher)
                both = np.sort(np.concatenate([x, y]))
                union = _distinct(both)
                n_both, n_union = (np.bincount((v >> np.uint64(48)).astype(int), minlength=part.num_rows) for v in (both, union))
                keep = 100 * (n_both - n_union) >= percent * n_union
                yield pa.RecordBatch.from_arrays(part.columns[:2], names=["a", "b"]).filter(pa.array(keep))

    texts = _texts(pairs.select("a").union(pairs.select("b")), lines)
    rows = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return written(rows.mapInArrow(compare, "a long, b long"), "links")


def _groups(lines: DataFrame, percent: int) -> DataFrame:
    """The smallest line that each linked line reaches: ``(line, component)``."""
    keys = written(_shared_keys(lines), "keys")
    line = F.struct("id", *_MARKS)
    leaders = keys.groupBy("key").agg(F.min(line).alias("low"), F.max(line).alias("high")).where("low.id < high.id")
    led = leaders.select("key", F.explode(F.array("low", "high")).alias("x"))
    pairs = keys.alias("y").join(led, "key").where("x.id != y.id").where(_may_link(percent))
    pairs = pairs.selectExpr("least(x.id, y.id) as a", "greatest(x.id, y.id) as b")
    first = _similar(written(pairs.distinct(), "pairs"), lines, percent)

    # Lines unlike their leaders may be like each other, so these meet as well.  Leaders have met all lines
    # of their key, so only keys with two lines besides them are left.
    ends = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    others = keys.join(ends.where("n > 3"), "key").where("id != low and id != high").select(*keys.columns)
    groups = connected_components(first).withColumnRenamed("node", "id")
    placed = others.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = written(unsettled(placed), "mixed")
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _may_link(percent)
    # Most lines are like no other of their keys: a semi-join stops at the first that may be.
    mixed = written(mixed.alias("x").join(mixed.alias("y"), meet, "left_semi"), "mixed")
    texts = _texts(mixed.select("id"), lines)
    shared = mixed.groupBy("id").agg(F.collect_set("key").alias("keys"))  # at most one for each band
    # Lines that share several keys meet at the smallest one only.
    once = F.expr("array_min(array_intersect(x.keys, y.keys)) = x.key")
    described = mixed.join(_sketches(texts), "id").join(shared, "id")
    pairs = across(described, _few_differ(percent) & _may_link(percent) & once)
    rest = _similar(written(pairs, "pairs"), texts, percent)
    # Groups reach as far as the links that made them, in a single step.
    return connected_components(groups.union(rest)).withColumnRenamed("node", "line")


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove, as ``(doc_id, line_no, kept_doc_id, kept_line_no)``.

    ``documents`` has ``doc_id`` and ``text``; lines are numbered from 1.
    Lines are similar when their distinct shingles of five characters shared are at
    least ``percent`` of all theirs.  Of each group of linked lines the one
    in the smallest ``doc_id``, and there the first, is kept.  Lines without a
    word are left alone, as are null and empty texts.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    lines = written(_signed_lines(documents), "lines")
    # Most lines occur once and are like no other; only the rest can have copies.
    places = lines.groupBy("line").agg(F.count("*").alias("places")).join(_groups(lines, percent), "line", "left")
    found = places.where("places > 1 or component is not null").select("line", F.coalesce("component", "line").alias("component"))
    members = written(lines.select("doc_id", "line_no", "line").join(found, "line").drop("line"), "members")
    place = F.struct("doc_id", "line_no")
    return (
        members.join(members.groupBy("component").agg(F.min(place).alias("kept")), "component")
        .where(place != F.col("kept"))
        .select(
            "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")
        )
    )


def remove_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """Take ``repeated`` lines out of ``text``; other columns stay as they are.

    Documents that had words and lose every line with one are dropped.
    """
    by_document = repeated.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("line_no").alias("_gone"))
    joined = documents.join(by_document, F.col("doc_id") == F.col("_doc_id"), "left")
    rest = F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i + 1)), "\n"
    )
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)
    return (
        joined.withColumn("text", text)
        .where(F.col("_gone").isNull() | F.rlike("text", F.lit(r"[^ \t-\r]")))
        .select(*documents.columns)
    )
