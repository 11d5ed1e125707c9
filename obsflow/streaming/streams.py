"""Streaming jobs over landed API responses and raw observation rows.

Every job takes a streaming DataFrame, a sink path and a checkpoint folder,
and returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.  A
restarted job with the same checkpoint resumes where the last one stopped.
The ``*_query`` functions at the end run a job over an input folder until
all available data is processed and return the final result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from obsflow.operators.current import KEY
from obsflow.plans.common_sql import (
    CURRENT_API_VALUES_SQL,
    RESPONSE_OUTCOMES_SQL,
    VALID_API_RECORDS_SQL,
    exact_mean_sql,
)
from obsflow.plans.updates import refresh_years
from obsflow.session import run_folder
from obsflow.sources.api import accepted_records, valid_typed_records, with_outcome
from obsflow.sources.tables import among, replace_partitions, table_or_none
from obsflow.streaming import state
from obsflow.streaming.sinks import KeyedTableSink, read_keyed

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

CURRENT_VALUES = T.StructType(
    [
        T.StructField("series_code", T.LongType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

YEARLY_MEANS = T.StructType(
    [
        T.StructField("series_code", T.LongType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("media_valor", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)

HOURLY_FETCHES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("timeouts", T.LongType()),
    ]
)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap) unless a provider is set."""
    if spark.conf.get(_PROVIDER_KEY, None) is None:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or one file.

    Files are taken oldest first, ``max_files_per_trigger`` at a time or as many as
    have ``max_bytes_per_trigger`` together, but at least one.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = table.inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]):
        folder, name = posixpath.split(target)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- jobs -----------------------------------------------------------------------

def landing_stream(
    responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Land the records of accepted responses, appending each response once."""
    records = accepted_records(responses)
    writer = records.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


def bronze_stream(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append landed raw rows to Bronze unchanged, in the order their files landed."""
    writer = raw.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


#: Of several records for an observation, the current one has the greatest of these.
RECORD_ORDER = ("updated_at", "response_id", "position")


def _valid_records(responses: DataFrame) -> DataFrame:
    """Valid records with the columns of :data:`CURRENT_VALUES` and their year.

    A response may occur twice: what is done with its records doesn't change by that.
    """
    return valid_typed_records(accepted_records(responses, dedupe=False)).select(
        "series_code", "obs_date", "value", F.col("requested_at").alias("updated_at"), "response_id", "position",
        F.year("obs_date").alias("obs_year"),
    )


def current_values_stream(
    responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the current value per (series_code, obs_date) in a table, upserting changed keys.

    The latest (requested_at, response_id, position) wins, which is the same
    whatever order responses arrive in.  The table is all the state there is: a
    new checkpoint may go on with an old table.
    """
    table = KeyedTableSink(sink, KEY, RECORD_ORDER, ("obs_year",))
    return _start(_valid_records(responses).writeStream.foreachBatch(table), checkpoint, available_now)


def yearly_mean_stream(
    responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain each series' yearly mean of current values; a revision replaces its date's value.

    Current values are kept in ``<sink>/current``.  Each micro-batch computes
    the years it touches again, in ``<sink>/yearly``.
    """
    table = KeyedTableSink(f"{sink}/current", KEY, RECORD_ORDER, ("obs_year",))

    def update(batch: DataFrame, epoch_id: int) -> None:
        records = batch.checkpoint(eager=True)
        if not records.isEmpty():
            table(records, epoch_id)
            refresh_years(batch.sparkSession, table.path, f"{sink}/yearly", records)

    return _start(_valid_records(responses).writeStream.foreachBatch(update), checkpoint, available_now)


def fetch_error_rate_stream(
    responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Attempts, failures and timeouts per UTC hour of request time, late responses included.

    No watermark is set, so a response counts in its hour however late it arrives.
    """
    outcome = with_outcome(responses.dropDuplicates(["response_id"]))
    hourly = outcome.groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("accepted")).alias("failures"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "attempts", "failures", "timeouts",
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(KeyedTableSink(sink, ("window_start",)))
    return _start(writer, checkpoint, available_now)


def revision_changes(responses: DataFrame) -> DataFrame:
    """Revision alerts as a stream of their own, to be sent on to any sink in update mode.

    An alert that a late record cancels comes again with ``is_alert`` false.  The
    history of each observation is kept as streaming state and updated by a
    Python call, so this suits a trickle of responses; :func:`revision_alert_stream`
    takes any number.
    """
    return _dated_records(responses).drop("obs_year").groupBy(*KEY).applyInPandasWithState(
        state.update_revision_alerts, state.ALERT_CHANGES, state.ALERT_STATE, "update",
        GroupStateTimeout.NoTimeout,
    )


def _dated_records(responses: DataFrame) -> DataFrame:
    return _valid_records(responses).select(
        *KEY, F.unix_micros("updated_at").alias("requested_micros"), "response_id", "position", "value", "obs_year"
    )


def with_alerts(records: DataFrame) -> DataFrame:
    """Each record once, with the value before it if that was another one (an alert).

    Records of an observation are ordered by (requested_micros, response_id, position).
    """
    order = Window.partitionBy(*KEY).orderBy("requested_micros", "response_id", "position")
    before = records.withColumn("_before", F.lag(F.struct("response_id", "position", "value")).over(order))
    copy = (F.col("_before.response_id") == F.col("response_id")) & (F.col("_before.position") == F.col("position"))
    is_alert = F.coalesce(F.col("_before.value") != F.col("value"), F.lit(False))
    return before.where(F.col("_before").isNull() | ~copy).select(
        *KEY, "response_id", "position", F.when(is_alert, F.col("_before.value")).alias("old_value"),
        F.col("value").alias("new_value"), "requested_micros", is_alert.alias("is_alert"), "obs_year",
    )


def revision_alert_stream(
    responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Alert on every record that changes the value last seen for its series and date.

    The table at ``sink`` holds every record, marked if it is an alert.  Each
    micro-batch marks the years it touches again, as a late record can make or
    cancel alerts of records already there.
    """

    def update(batch: DataFrame, epoch_id: int) -> None:
        records = batch.checkpoint(eager=True)
        known = table_or_none(batch.sparkSession, sink)
        if known is not None:
            old = known.where(among(records, "obs_year")).withColumnRenamed("new_value", "value")
            found = with_alerts(old.select(*records.columns).unionByName(records))
        else:
            found = with_alerts(records)
        replace_partitions(found, sink, "obs_year", records)

    return _start(_dated_records(responses).writeStream.foreachBatch(update), checkpoint, available_now)


# --- final results ---------------------------------------------------------------

def read_current_values(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, CURRENT_VALUES)


def read_yearly_means(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, f"{sink}/yearly", YEARLY_MEANS)


def read_hourly_fetches(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, HOURLY_FETCHES)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, state.ALERT_CHANGES).where("is_alert").select(
        "series_code", "obs_date", "old_value", "new_value", "response_id", "position",
        F.timestamp_micros("requested_micros").alias("requested_at"),
    )


def _run(spark: SparkSession, name: str, job, source: DataFrame):
    prefer_rocksdb_state(spark)
    root = run_folder(spark, name)
    sink, checkpoint = f"{root}/sink", f"{root}/checkpoint"
    query = job(source, sink, checkpoint, available_now=True)
    query.awaitTermination()
    return sink


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, f"{folder.rstrip('/')}/api_responses.parquet")


def landing_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records of accepted responses, landed by a stream over the response table."""
    sink = _run(spark, "landing_stream", landing_stream, _responses(spark, folder))
    return spark.read.parquet(sink)


def bronze_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observation rows appended to Bronze by a stream."""
    source = read_stream(spark, f"{folder.rstrip('/')}/raw_observations.parquet", max_bytes_per_trigger=1 << 30)
    sink = _run(spark, "bronze_stream", bronze_stream, source)
    return spark.read.parquet(sink)


def current_values_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Current value per series and date kept by a stream over the response table."""
    sink = _run(spark, "current_values_stream", current_values_stream, _responses(spark, folder))
    return read_current_values(spark, sink).select("series_code", "obs_date", "value", "updated_at")


def yearly_mean_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly means of current values maintained by a stream over the response table."""
    sink = _run(spark, "yearly_mean_stream", yearly_mean_stream, _responses(spark, folder))
    return read_yearly_means(spark, sink)


def fetch_error_rate_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly attempts, failures and timeouts counted by a stream over the response table."""
    sink = _run(spark, "fetch_error_rate_stream", fetch_error_rate_stream, _responses(spark, folder))
    return read_hourly_fetches(spark, sink)


def revision_alert_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Revision alerts raised by a stream over the response table."""
    sink = _run(spark, "revision_alert_stream", revision_alert_stream, _responses(spark, folder))
    return read_alerts(spark, sink)


# --- reference SQL (DuckDB) for the final results ------------------------------

CURRENT_API_VALUES_STREAM_SQL = f"""
SELECT series_code, obs_date, value, updated_at FROM ({CURRENT_API_VALUES_SQL}) c
"""

YEARLY_MEAN_OF_API_VALUES_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
FROM ({CURRENT_API_VALUES_SQL}) c
GROUP BY ALL
"""

HOURLY_FETCH_OUTCOMES_SQL = f"""
WITH o AS ({RESPONSE_OUTCOMES_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS attempts, count(*) FILTER (WHERE NOT accepted) AS failures,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts
FROM o GROUP BY ALL
"""

REVISION_ALERTS_SQL = f"""
SELECT series_code, obs_date, prev AS old_value, value AS new_value, response_id, position, requested_at
FROM (SELECT *, lag(value) OVER (PARTITION BY series_code, obs_date
                                 ORDER BY requested_at, response_id, position) AS prev
      FROM ({VALID_API_RECORDS_SQL}) v) s
WHERE prev IS NOT NULL AND prev <> value
"""

