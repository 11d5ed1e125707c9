"""Tables that a stream keeps up to date, with one row per key.

Each micro-batch is merged into the table by key, so a replayed one changes
nothing.  Parquet partitions are replaced one after the other; where readers must
never meet a half-merged batch, use ``fmt='delta'``, which commits it at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obsflow.sources.tables import merge_latest, table_or_none


class KeyedTableSink:
    """A ``foreachBatch`` target: per key the row with the greatest ``order`` stays.

    Without ``order`` the row of the latest micro-batch stays.
    """

    def __init__(
        self, path: str, keys: Sequence[str], order: Sequence[str] = (), partition_by: Sequence[str] = (), fmt: str = "parquet"
    ):
        self.path, self.fmt = path, fmt
        self.keys, self.order, self.partition_by = tuple(keys), tuple(order), tuple(partition_by)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        merge_latest(batch.sparkSession, self.path, batch, self.keys, self.order, self.fmt, self.partition_by)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table of a :class:`KeyedTableSink`; no rows if nothing was written yet."""
    table = table_or_none(spark, path, fmt)
    return spark.createDataFrame([], schema) if table is None else table.select(*schema.fieldNames())
