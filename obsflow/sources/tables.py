"""Reading and writing layer tables and landing files.

Every write replaces earlier output at its path.  A write refuses a target
that the DataFrame itself reads from, because overwriting a table with a read
of itself deletes the input before it has been read.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options used both ways, so that text survives a round trip unchanged:
# RFC 4180 quoting, white space kept, timestamps with microseconds and offset.
# Null is an empty field and empty text a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _location(path: str) -> str:
    """A path without its file-system scheme and authority, for comparing locations."""
    parsed = urlparse(path)
    location = parsed.path if parsed.scheme else path
    if not parsed.scheme or parsed.scheme == "file":
        location = os.path.abspath(location)
    return location.rstrip("/")


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    target = _location(path)
    for source in df.inputFiles():
        location = _location(source)
        if location == target or location.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the DataFrame reads from it")


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    num_files: int | None = None,
) -> None:
    """Replace the table at ``path`` (Parquet by default, ``fmt='delta'`` where installed).

    ``num_files`` repartitions before the write so that the table has that many
    files while the work upstream stays parallel.
    """
    _refuse_self_overwrite(df, path)
    if num_files is not None:
        df = df.repartition(num_files)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)  # else every task writes a file for every partition
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def among(updates: DataFrame, column: str) -> Column:
    """Whether ``column`` has a value that it has in ``updates`` too, as a literal filter."""
    values = [row[0] for row in updates.select(column).distinct().collect()]
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Latest contents of a table written by :func:`write_table`."""
    return spark.read.format(fmt).load(path)


def table_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return read_table(spark, path, fmt)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Replace a folder of CSV part files with a header row.

    A text may hold line breaks, so readers can't split a file: ``rows_per_file``
    bounds what one task has to read.  Needs two columns or more: a null alone would be an empty line, which
    readers skip.
    """
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs at least two columns to keep its nulls")
    _refuse_self_overwrite(df, path)
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read a CSV folder.

    With a schema, columns are read as that schema.  Without one, every
    column is text, unless ``infer_schema`` asks Spark to infer types, which
    costs an extra pass over the files and rewrites value text.
    """
    # The reader turns an unquoted empty field into this mark, and the mark into null.
    # As no text equals it, every text survives.
    reader = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    if schema is None and infer_schema:
        return reader.option("inferSchema", "true").csv(path)
    if schema is None:
        header = reader.csv(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType()) for f in header])
    return reader.schema(schema).csv(path)


def merge_latest(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...] = (),
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Upsert ``updates`` into the table at ``path``: per key the greatest ``order`` tuple wins.

    On equal order, or without one, an update wins.  A table that doesn't exist
    yet is created.  Merging the same updates again leaves the table unchanged.  With
    ``partition_by`` (columns of both the table and the updates, and part of
    every key's identity) only the partitions the updates touch are read,
    merged and replaced; the rest of the table is left as it is.  The merged
    rows are checkpointed to the session's checkpoint folder before they are
    written, so the write never reads the files it replaces.
    """
    current = table_or_none(spark, path, fmt)
    if current is None:
        current = spark.createDataFrame([], updates.schema)
    columns = current.columns
    if partition_by:
        # The updates are used twice (to find the touched partitions and to
        # merge), so they are computed once and kept in the checkpoint folder.
        updates = updates.select(*columns).checkpoint(eager=True)
        # The partitions they name are few, and as literals they prune the scan.
        for column in partition_by:
            current = current.where(among(updates, column))
    carry = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], F.col("_update"), *[F.col(c) for c in carry]))
    merged = (
        current.select(*columns, F.lit(False).alias("_update"))
        .unionByName(updates.select(*columns, F.lit(True).alias("_update")))
        .groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *carry)])
        .select(*columns)
        .checkpoint(eager=True)
    )
    if not partition_by:
        write_table(merged, path, fmt)
        return
    (
        merged.hint("rebalance", *partition_by)
        .write.format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partition_by)
        .save(path)
    )


def replace_partitions(rows: DataFrame, path: str, column: str, touched: DataFrame) -> None:
    """Replace some partitions of a Parquet table by ``rows``, which may come from the table itself.

    The partitions are those whose ``column`` occurs in ``touched``.  One that
    gets no rows is left empty; all others stay as they are.
    """
    values = {row[0] for row in touched.select(column).distinct().collect()}
    if not values:
        return
    rows = rows.checkpoint(eager=True)
    writer = rows.hint("rebalance", column).write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy(column).parquet(path)
    for value in values - {row[0] for row in rows.select(column).distinct().collect()}:
        rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")
