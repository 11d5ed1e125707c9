"""Decoding of data-API response bodies into records.

A body is usable only if it is one complete JSON array whose elements are all
objects.  Each object gives one record with its ``data`` and ``valor``
members as text.  Numbers keep the text they were written with, which
Spark's own JSON reader would rewrite (``5.253100e-02`` would become
``0.052531``), so the decoding runs as an Arrow function over the body
column.  Exploding the records into rows stays in Spark.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("data", T.StringType()), T.StructField("valor", T.StringType())]
    )
)

_ARROW_RECORDS = pa.list_(pa.struct([("data", pa.string()), ("valor", pa.string())]))

#: So many bodies are Python objects at a time, which take over ten times the memory of their text.
_BODIES_AT_ONCE = 16

#: Half of a surrogate pair: an escape in JSON can name one, but no text can hold it.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _member_text(member):
    if member is None:
        return None
    if isinstance(member, str):
        return LONE_SURROGATE.sub("\ufffd", member)
    if isinstance(member, bool):
        return "true" if member else "false"
    return LONE_SURROGATE.sub("\ufffd", json.dumps(member, separators=(",", ":"), ensure_ascii=False))


def decode_body(body: str | None) -> list[dict] | None:
    """Records of one body, or None when the body is not a JSON array of objects.

    The bare literals NaN, Infinity and -Infinity count as numbers.
    Half a surrogate pair, which no text can hold, becomes U+FFFD.
    """
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_int=str, parse_float=str, parse_constant=str)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None
    return [
        {"data": _member_text(e.get("data")), "valor": _member_text(e.get("valor"))}
        for e in doc
    ]


@F.arrow_udf(RECORD_TYPE)
def decode_records(body: pa.Array) -> pa.Array:
    """Array of (data, valor) records per body; null for an unusable body."""
    pieces = (body.slice(at, _BODIES_AT_ONCE) for at in range(0, len(body), _BODIES_AT_ONCE))
    decoded = [pa.array(map(decode_body, piece.to_pylist()), _ARROW_RECORDS) for piece in pieces]
    return pa.concat_arrays(decoded or [pa.array([], _ARROW_RECORDS)])


# Keeps the optimizer from copying the call into filters, which would decode a body again.
decode_records = decode_records.asNondeterministic()
