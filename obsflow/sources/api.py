"""Landed data-API responses: acceptance, rejection reasons and decoded records.

A response is accepted when its HTTP status is 200 and its body is one
complete JSON array of objects.  A response landed twice repeats its
``response_id`` exactly and counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.json_records import decode_records
from obsflow.functions.parse import day_first_date, is_valid_observation, parse_value


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (copies of a response are identical)."""
    return responses.dropDuplicates(["response_id"])


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``records`` (decoded array, null unless usable), ``accepted`` and ``reason``.

    Only bodies of status-200 responses are decoded.
    """
    status = F.col("http_status")
    decoded = decode_records(F.when(status == 200, F.col("body")))
    return (
        responses.withColumn("records", decoded)
        .withColumn("accepted", F.coalesce(status == 200, F.lit(False)) & F.col("records").isNotNull())
        .withColumn(
            "reason",
            F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.lit("http_error"))
            .when(F.col("records").isNull(), F.lit("bad_body")),
        )
    )


def accepted_records(responses: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of every accepted response, with its 1-based position.

    Columns: response_id, series_code, requested_at, position, data, valor, then
    the columns of the response named in ``keep``.
    ``dedupe=False`` skips collapsing repeated responses, for callers whose
    result does not change when a response is counted twice.
    """
    answered = responses.where(F.col("http_status") == 200)
    outcome = with_outcome(distinct_responses(answered) if dedupe else answered)
    return outcome.where("accepted").select(
        "response_id",
        "series_code",
        "requested_at",
        *keep,
        F.posexplode("records").alias("_pos", "_rec"),
    ).select(
        "response_id",
        "series_code",
        "requested_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_rec.data").alias("data"),
        F.col("_rec.valor").alias("valor"),
        *keep,
    )


def typed_records(records: DataFrame) -> DataFrame:
    """API records with ``obs_date`` and ``value`` typed as in the Silver layer."""
    return records.withColumns(
        {"obs_date": day_first_date("data"), "value": parse_value("valor")}
    )


def valid_typed_records(records: DataFrame) -> DataFrame:
    typed = typed_records(records)
    return typed.where(is_valid_observation("obs_date", "value"))


def records_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of landed response files, one JSON body per file.

    Columns: file (its path), position, data, valor.  A file that is not a
    JSON array of objects gives no rows.
    """
    bodies = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), decode_records("value").alias("records")
    )
    return bodies.select("file", F.posexplode("records").alias("_pos", "_rec")).select(
        "file",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_rec.data").alias("data"),
        F.col("_rec.valor").alias("valor"),
    )
