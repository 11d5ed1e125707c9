"""Web pages as WARC archives, written and read in chunks of bounded size.

A payload longer than one chunk becomes several records, as WARC's record
segmentation defines: rows of a record's id and a chunk number.  The reader
meets the chunks of a record one after the other and carries its digest along,
so no step after the source row holds a whole payload.

Archives are Spark text files whose rows end as WARC records do.  So Spark
commits each file once, on any storage it can write to.  They are compressed
as a whole, which also keeps each file within one reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.tables import written

#: Payload bytes in one archive record.
CHUNK_BYTES = 1 << 18
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100

VERSION = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


def copies(records: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Records whose payload another one has too: ``(record_id, refers_to)``.

    ``records`` has ``record_id`` and the binary ``payload``.  Of equal
    payloads of ``least`` bytes or more, that of the smallest id is the
    original, to which the others refer.
    """
    digests = records.where(F.octet_length("payload") >= least).select("record_id", F.sha2("payload", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("last"))
    shared = originals.where("refers_to < last").drop("last")
    return digests.join(shared, "digest").where("record_id != refers_to").select("record_id", "refers_to").distinct()


def _cuts(payload: str, chunk: int) -> Column:
    """Where to cut a payload: an array of ``start`` and ``size``.

    The reader takes a record's first line for the start of a record.  A payload
    that holds this line is also cut inside it.
    """
    parts = f"transform(split(decode({payload}, 'ISO-8859-1'), '(?<=WARC)(?=/1[.]1\\r\\n)'), p -> length(p))"
    whole = f"array(octet_length({payload}))"
    sizes = f"if(contains({payload}, cast('{VERSION}' as binary)), {parts}, {whole})"
    starts = f"transform({sizes}, (n, k) -> struct(aggregate(slice({sizes}, 1, k), 0, (a, b) -> a + b) as start, n as size))"
    return F.expr(
        f"flatten(transform({starts}, p -> transform(sequence(0, greatest(p.size - 1, 0) div {chunk}), i -> "
        f"struct(cast(p.start + i * {chunk} as int) as start, cast(least({chunk}, p.size - i * {chunk}) as int) as size))))"
    )


def _field(name: str, *value: Column) -> Column:
    """One header line, or null where the value is null."""
    return F.concat(F.lit(f"{name}: "), *value)


def write_archives(records: DataFrame, path: str, chunk: int = CHUNK_BYTES, least: int = LEAST_SHARED) -> None:
    """Write one WARC record, or more for a long payload, per row of ``records``.

    ``records`` has ``record_id``, ``url`` and ``payload``, text or binary.  A
    null payload is stored as an empty one.  Rows without an id are left out.
    Rows with equal ids should be equal.  In a URL, white space and control
    characters become ``%20``.  Payloads that :func:`copies` finds are stored once;
    their copies become ``revisit`` records.
    """
    records = records.where("record_id is not null").select(
        "record_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    )
    # Written first, so that Spark knows whether it is small enough to broadcast.
    known = records.join(written(copies(records, least), "copies"), "record_id", "left")
    original = F.col("refers_to").isNull()
    digest = F.sha2("payload", 256)
    size = F.octet_length("payload")
    rows = known.select(
        "*", digest.alias("digest"), size.alias("bytes"),
        F.when(original, _cuts("payload", chunk)).otherwise(F.expr("array(struct(0 as start, 0 as size))")).alias("cuts"),
    ).select("*", F.size("cuts").alias("n"), F.posexplode("cuts").alias("k", "cut"))

    first, segmented = F.col("k") == 0, F.col("n") > 1
    number = (F.col("k") + 1).cast("string")
    record = F.concat(F.lit(f"<{_ID}"), F.col("record_id").cast("string"))
    head = F.when(first, F.lit(HTTP_HEAD)).otherwise("")
    fields = [
        F.lit(VERSION.strip()),
        _field("WARC-Type", F.when(~first, "continuation").when(original, "response").otherwise("revisit")),
        _field("WARC-Record-ID", record, F.when(first, ">").otherwise(F.concat(F.lit("/"), number, F.lit(">")))),
        _field("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "digest"))),
        _field("WARC-Profile", F.when(~original, SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.lit(f"<{_ID}"), F.col("refers_to").cast("string"), F.lit(">")),
        _field("WARC-Segment-Number", F.when(segmented, number)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.concat(record, F.lit(">")))),
        _field("WARC-Segment-Total-Length", F.when(segmented & (F.col("k") + 1 == F.col("n")), (F.col("bytes") + len(HTTP_HEAD)).cast("string"))),
        _field("Payload-Length", F.when(first, F.col("bytes").cast("string"))),
        _field("Content-Type", F.when(first, "application/http; msgtype=response")),
        _field("Content-Length", (F.length(head) + F.col("cut.size")).cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *fields), F.lit(BLANK_LINE), head).cast("binary")
    block = F.expr("substring(payload, cut.start + 1, cut.size)")
    rows.select(F.concat(header, block).cast("string")).write.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives, in the order of their records.

    Returns ``record_id``, ``chunk_no`` from 1, ``record_type``, ``url``,
    ``refers_to``, the ``payload_digest`` and ``payload_bytes`` that the first
    chunk states for the whole payload, and the binary ``chunk``.  Fails if a
    record is shorter than it says.
    """
    rows = spark.read.text(path, lineSep=BLANK_LINE + VERSION).select(
        "value", F.substring_index("value", BLANK_LINE, 1).alias("header")
    )

    def field(name: str, pattern: str = "([^\r\n]*)") -> Column:
        found = F.regexp_extract("header", f"(?i)(?:^|\n){name}: *{pattern}", 1)
        return F.when(found != "", found)

    identifier = f"<(?:{_ID})?([^>]*)>"
    fields = rows.select(
        "value",
        F.octet_length("header").alias("at"),
        F.coalesce(field("WARC-Segment-Origin-ID", identifier), field("WARC-Record-ID", identifier)).alias("record_id"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk_no"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To", identifier).alias("refers_to"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("payload_digest"),
        field("Payload-Length").cast("long").alias("payload_bytes"),
        field("Content-Type").startswith("application/http").alias("http"),
        field("Content-Length").cast("int").alias("length"),
    ).where(F.col("record_type").isin("response", "revisit", "resource", "continuation"))
    # An HTTP answer has a head of its own, which ends with a blank line too.
    start = F.when(F.col("http"), F.octet_length(F.substring_index("value", BLANK_LINE, 2))).otherwise(F.col("at")) + len(BLANK_LINE)
    end = F.col("at") + len(BLANK_LINE) + F.col("length")
    short = F.octet_length("value") < end
    chunk = F.when(short, F.raise_error(F.concat(F.lit("incomplete archive record "), "record_id"))).otherwise(
        F.substring(F.col("value").cast("binary"), start + 1, end - start)
    )
    return fields.select(
        "record_id", "chunk_no", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", chunk.alias("chunk")
    )


class _Payload:
    """The record whose chunks are being read."""

    def __init__(self, fields: tuple) -> None:
        self.fields, self.chunks, self.size, self.digest = fields, 0, 0, hashlib.sha256()

    def add(self, record_id: str, number: int, chunk: memoryview) -> None:
        if number != self.chunks + 1 or record_id != self.fields[0]:
            raise ValueError(f"chunk {number} of archive record {record_id} is out of place")
        self.chunks, self.size = number, self.size + len(chunk)
        self.digest.update(chunk)

    def result(self) -> tuple:
        """The record with its digest and size, those found or, for a copy, those stated."""
        record_id, kind, url, refers_to, digest, size = self.fields
        if kind != "revisit":
            found = self.digest.hexdigest()
            if digest not in (None, found) or size not in (None, self.size):
                raise ValueError(f"archive record {record_id} is damaged")
            digest, size = found, self.size
        return record_id, kind, url, refers_to, digest, size


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, with the digest and size of its whole payload.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest`` (SHA-256) and ``payload_bytes``.  Each payload is
    digested chunk by chunk and compared with what its record states.  The
    chunks of a record must follow each other in one file.
    """
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes"]
    kinds = [pa.string()] * 5 + [pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            fields = zip(*(batch.column(name).to_pylist() for name in names), strict=True)
            for row, number, chunk in zip(fields, batch.column("chunk_no").to_pylist(), batch.column("chunk"), strict=True):
                if number == 1:
                    if current:
                        done.append(current.result())
                    current = _Payload(row)
                elif current is None:
                    raise ValueError(f"archive record {row[0]} lacks its first chunk")
                current.add(row[0], number, memoryview(chunk.as_buffer()))
            yield _table(done)
        yield _table([current.result()] if current else [])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.record_batch(columns, names=names)

    schema = ", ".join(f"{name} string" for name in names[:-1]) + ", payload_bytes long"
    return read_chunks(spark, path).mapInArrow(run, schema)
