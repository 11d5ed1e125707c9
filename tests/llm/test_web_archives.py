"""Web archives: exact round trips, copies, long payloads and damaged files."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from obsflow.llm import queries, web_archives


@pytest.fixture(scope="module")
def payloads():
    # Invented pages: copies, bytes that look like archive records, odd and long ones.
    draw = random.Random(1)

    def noise(n: int) -> bytes:
        return b"".join(draw.choices([b"\r\n", b"\r", b"\n", b"WARC", b"/1.1", b"WARC/1.1\r\n", b"\xc3\xa9", b"\xff\x00", b"a"], k=n))

    records = [noise(draw.choice([1, 3, 20, 400])) for _ in range(150)]
    records += [b"<p>page</p>" * 20] * 4 + [b"short"] * 3 + [b"x" * 99, b"x" * 99, b"y" * 100, b"y" * 100, b"", b"", None]
    records += [b"long " * 100_000, b"long " * 100_000, b"WARC/1.1\r\n" * 50, b"\r\n\r\nWARC/1.1\r\n"]
    return dict(enumerate(records, 1))


def expected(payloads: dict) -> dict:
    first, found = {}, {}
    for i, payload in payloads.items():
        payload = payload or b""
        original = first.setdefault(payload, i) if len(payload) >= 100 else i
        kind = ("response", None) if original == i else ("revisit", str(original))
        found[str(i)] = (*kind, hashlib.sha256(payload).hexdigest(), len(payload))
    return found


@pytest.mark.parametrize("chunk", [7, 1 << 18])
def test_round_trip(spark, payloads, tmp_path, chunk):
    rows = [(i, f"https://site.example/ü {i}\n" if i % 9 else None, p, "x") for i, p in payloads.items() if chunk > 7 or i < 160]
    records = spark.createDataFrame(rows, "record_id long, url string, payload binary, digest string").repartition(4)
    path = str(tmp_path / "archives")
    web_archives.write_archives(records, path, chunk)
    found = web_archives.read_records(spark, path).collect()
    assert {r.record_id: (r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in found} == expected(
        {i: p for i, _, p, _ in rows}
    )
    assert len(found) == len(rows)
    assert {r.url for r in found if r.record_id == "10"} == {"https://site.example/ü%2010%20"}
    parts = sorted(web_archives.read_chunks(spark, path).collect(), key=lambda r: r.chunk_no)
    assert max(len(r.chunk) for r in parts) <= chunk
    for i, _, payload, _ in rows:
        stored = b"".join(r.chunk for r in parts if r.record_id == str(i))
        assert stored == (b"" if expected(payloads)[str(i)][0] == "revisit" else payload or b"")


def test_files_are_plain_archives(spark, tmp_path):
    records = spark.createDataFrame([(1, "https://site.example/", "<p>é</p>")], "record_id long, url string, payload string")
    web_archives.write_archives(records, str(tmp_path / "archives"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path / "archives").glob("*.gz")).decode()
    header, http, payload, *rest = text.split("\r\n\r\n")
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Date: ")
    assert f"Content-Length: {len((http + '....' + payload).encode())}" in header
    assert (payload, rest) == ("<p>é</p>", [""])


def test_archives_of_others_and_damaged_ones(spark, tmp_path):
    def record(kind: str, identifier: str, block: bytes, length: int, extra: str = "") -> bytes:
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{identifier}>\r\n{extra}Content-Length: {length}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    # Made-up archives: one of two compressed members, one cut off, one with a wrong digest.
    info = record("warcinfo", "urn:uuid:0", b"software: x", 11)
    page = record("resource", "urn:uuid:1", b"\r\nbody\r\n", 8)
    files = {
        "whole": gzip.compress(info) + gzip.compress(page),
        "short": gzip.compress(record("resource", "urn:uuid:2", b"body", 9)),
        "changed": gzip.compress(record("resource", "urn:uuid:3", b"body", 4, f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n")),
    }
    for name, data in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    (row,) = web_archives.read_records(spark, str(tmp_path / "whole.warc.gz")).collect()
    assert (row.record_id, row.payload_bytes, row.payload_digest) == ("urn:uuid:1", 8, hashlib.sha256(b"\r\nbody\r\n").hexdigest())
    for name in ("short", "changed"):
        with pytest.raises(Exception, match="incomplete|damaged"):
            web_archives.read_records(spark, str(tmp_path / f"{name}.warc.gz")).collect()


def test_pages_of_a_folder(spark, tmp_path):
    # Invented pages, of which two are equal.
    rows = [(3, "u", "é" * 60), (2, "u", "é" * 60), (5, None, None)]
    for name, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, "page_id long, url string, html string").write.parquet(str(tmp_path / name / "pages.parquet"))
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("é" * 60, "")]
    found = queries.archived_pages(spark, str(tmp_path / "some")).collect()
    assert sorted(tuple(r) for r in found) == [
        (2, 120, digest[0], "response", None), (3, 120, digest[0], "revisit", 2), (5, 0, digest[1], "response", None)
    ]
    assert queries.archived_pages(spark, str(tmp_path / "none")).count() == 0
