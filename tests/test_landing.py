"""Landings that are fetched as a whole, interrupted and completed."""

import datetime as dt
import uuid

import pytest
from obsflow.sources import jdbc
from obsflow.sources.tables import read_table
from tests.helpers import rows_of

BODY = '[{"data":"01/12/2026","valor":"1.50"},{"data":"02/12/2026","valor":null}]'
RANGE = ("01/12/2026", "02/12/2026")


def _catalog(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "series_code long")


def _answers(bad=(), sent=None):
    """A made-up API: series in ``bad`` get that status and body; requests are noted in the folder ``sent``."""
    bad = dict(bad)

    def answer(url, timeout, attempt):
        code = int(url.split("/serie/")[1].split("/")[0])
        if sent is not None:
            (sent / f"{code}-{uuid.uuid4().hex}").touch()
        return bad.get(code, (200, BODY))

    return answer


def test_partitioned_database_reads(spark):
    url = jdbc.embedded_url(f"test_{uuid.uuid4().hex}")
    rows = [(i * i, f"t{i}") for i in range(50)] + [(None, "none"), (None, "none")]
    jdbc.write_jdbc(spark.createDataFrame(rows, "k long, v string"), url, "numbers")
    read = jdbc.read_jdbc(spark, url, "numbers", partition_column="k", num_partitions=5)
    assert read.select("v").rdd.getNumPartitions() == 5
    assert rows_of(read) == rows_of(spark.createDataFrame(rows, "k long, v string"))
    jdbc.write_jdbc(read.limit(0), url, "nothing")
    assert jdbc.read_jdbc(spark, url, "nothing", partition_column="k").count() == 0
