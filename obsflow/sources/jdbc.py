"""JDBC sink and scan for raw copies and serving tables.

Connection settings are passed in by the caller; none are stored here.  An
overwrite drops and recreates the table.  Each partition writes over its own
connection, so ``num_partitions`` bounds the load on the database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# An embedded in-memory database that lives inside the Spark driver process.
# It is only reachable from that process, so it suits local runs and tests.
EMBEDDED_URL_TEMPLATE = "jdbc:derby:memory:{name};create=true"


def embedded_url(name: str) -> str:
    return EMBEDDED_URL_TEMPLATE.format(name=name)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    num_partitions: int | None = 8,
    batch_size: int = 10_000,
    **options: str,
) -> None:
    """Write ``df`` to ``table``; by default drop and recreate it."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**options)
        .mode(mode)
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()


def _key_range(spark: SparkSession, url: str, table: str, column: str, options: dict[str, str]) -> tuple | None:
    """The least and greatest value of an indexed numeric column, found by the database."""
    query = f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM {table}'
    row = spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load().first()
    return None if row is None or row[0] is None else (row[0], row[1])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """The rows of a database table, each read once.

    With ``partition_column``, an integer column, tasks read equal ranges of
    its values side by side, at most ``num_partitions`` at a time.  Rows where
    it is null come with the first range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    bounds = _key_range(spark, url, table, partition_column, options) if partition_column else None
    if bounds:
        reader = reader.options(
            partitionColumn=partition_column, lowerBound=str(bounds[0]), upperBound=str(bounds[1] + 1),
            numPartitions=str(num_partitions),
        )
    return reader.load()


def add_missing(df: DataFrame, url: str, table: str, keys: Sequence[str], scope: str, **options: str) -> None:
    """Append the rows of ``df`` whose ``keys`` the table lacks.

    Only table rows that meet the condition ``scope`` are compared.  Repeating
    the call after a stop adds the rest and no row twice.
    """
    present = read_jdbc(df.sparkSession, url, table, **options).where(scope).select(*keys)
    write_jdbc(df.join(present, list(keys), "left_anti").select(*df.columns), url, table, mode="append", **options)


def run_in_transaction(spark: SparkSession, url: str, statements: Sequence[str], **options: str) -> None:
    """Run SQL statements on the database so that all of them take effect, or none."""
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        try:
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def merge_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str], columns: Sequence[str], **options: str) -> str:
    """Update the rows of ``table`` that share ``keys`` with ``df``, and add the others.

    ``keys`` are unique in ``df``.  Its rows go to a table of their own first, whose name
    is returned.  One ``MERGE`` then applies them, so readers see all changes or
    none.  Of ``df``, only ``keys`` and ``columns`` are merged.
    """
    staged = f"{table}_changes"
    write_jdbc(df, url, staged, **options)
    names = [f'"{c}"' for c in (*keys, *columns)]
    run_in_transaction(
        df.sparkSession,
        url,
        [
            f"MERGE INTO {table} t USING {staged} s ON "
            + " AND ".join(f't."{k}" = s."{k}"' for k in keys)
            + " WHEN MATCHED THEN UPDATE SET "
            + ", ".join(f'"{c}" = s."{c}"' for c in columns)
            + f" WHEN NOT MATCHED THEN INSERT ({', '.join(names)}) VALUES ({', '.join(f's.{n}' for n in names)})"
        ],
        **options,
    )
    return staged
