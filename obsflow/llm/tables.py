"""Intermediate tables, and a compact filter to skip rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import run_folder

#: 4 MB of filter, and at most half a million numbers for the driver to gather.
FILTER_BITS = 25


#: Lets Spark delete the shuffle files of a query as soon as it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, so what was
    shuffled to make them is deleted at once.
    """
    folder, conf = run_folder(table.sparkSession, name), table.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        table.write.parquet(folder, compression="zstd")
    finally:
        conf.unset(_CLEAN_UP) if before is None else conf.set(_CLEAN_UP, before)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@dataclass(frozen=True)
class KeyFilter:
    """Tells which 64-bit fingerprints may be among a set of keys.

    Its size is fixed.  Every key of the set passes; of others, a share passes
    that grows with the set.  So it saves work but never decides a result.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        """Build from a table whose only column holds well-mixed 64-bit keys."""
        rows = (
            keys.toDF("key")
            .select(
                F.shiftrightunsigned("key", 64 - FILTER_BITS + 6).alias("at"),
                F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"),
            )
            .groupBy("at")
            .agg(F.bit_or("bit").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        words = self.bits[(keys >> np.uint64(64 - FILTER_BITS + 6)).astype(np.int64)]
        return (words >> (keys & np.uint64(63))) & np.uint64(1) == 1
