"""Request plans for the data API, and fetching them on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.json_records import decode_records
from obsflow.operators import requests
from obsflow.plans.layers import Layout, ingest
from obsflow.sources.http import FetchError, Transport, fetch_payloads
from obsflow.sources.tables import read_input, read_table, table_or_none

CATALOG = "series_catalog"


def request_plan(spark: SparkSession, folder: str, as_of: str = "2026-12-31", days: int = 3650) -> DataFrame:
    """One request per catalog series over the trailing ``days`` days up to ``as_of``."""
    return requests.request_plan(read_input(spark, folder, CATALOG), as_of, days)


def chunked_request_plan(
    spark: SparkSession, folder: str, as_of: str = "2026-12-31", days: int = 3650, chunk: int = 365
) -> DataFrame:
    """Each series' trailing range split into adjacent chunks of at most ``chunk`` days."""
    return requests.chunked_request_plan(read_input(spark, folder, CATALOG), as_of, days, chunk)


def fetch_series(
    catalog: DataFrame,
    as_of: str,
    transport: Transport | None = None,
    days: int = 3650,
    chunk: int | None = None,
    parallelism: int | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch every planned request on executors; one payload row per request.

    HTTP errors and timeouts fail the job, as a single fetch should.
    """
    plan = (
        requests.request_plan(catalog, as_of, days)
        if chunk is None
        else requests.chunked_request_plan(catalog, as_of, days, chunk)
    )
    return fetch_payloads(plan, transport, timeout, parallelism, fail_on_error=True)


def refetch_pending(
    responses: DataFrame,
    transport: Transport | None = None,
    parallelism: int | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch again only the requests that never got an accepted response.

    The pending requests come from the landed responses, so a restarted
    ingest does not repeat requests that already landed.  Returns one payload
    row per pending request, with its status, for landing like any response.
    """
    pending = requests.pending_requests(responses).select("series_code", "date_from", "date_to")
    plan = pending.withColumn(
        "url", requests.request_url("series_code", F.col("date_from"), F.col("date_to"))
    )
    return fetch_payloads(plan, transport, timeout, parallelism, fail_on_error=False)


#: What identifies a request: chunk numbers mean other dates on another day.
REQUEST = ["series_code", "date_from", "date_to"]


def _tries(payloads: DataFrame) -> DataFrame:
    """Per request: how often it was sent, the last status, and whether it landed."""
    return payloads.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", "round").alias("last_status"),
        F.bool_or("accepted").alias("landed"),
    )


def backfill(
    spark: SparkSession,
    catalog: DataFrame,
    landing: str,
    as_of: str,
    transport: Transport | None = None,
    days: int = 3650,
    chunk: int = 365,
    max_rounds: int = 3,
    parallelism: int | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch every chunk of each series' range, retrying failed chunks in rounds.

    Each round fetches the chunks still without an accepted response and
    writes the payloads to its own partition (``round``) of the ``landing``
    table.  A chunk, known by its series and dates, is never fetched again
    once landed, nor more than ``max_rounds`` times.  A restarted backfill
    goes on from the rounds found in ``landing``.  Returns one row per chunk
    of this range with its attempts, the status of its last attempt and
    whether it landed.
    """
    plan = requests.chunked_request_plan(catalog, as_of, days, chunk)
    status = F.col("http_status")
    accepted = F.coalesce(status == 200, F.lit(False)) & decode_records(F.when(status == 200, F.col("body"))).isNotNull()
    while True:
        payloads = table_or_none(spark, landing)
        if payloads is None:
            last_round, pending = 0, plan.withColumn("attempt", F.lit(1))
        else:
            last_round = payloads.agg(F.max("round")).first()[0] or 0
            tried = plan.join(_tries(payloads), REQUEST, "left")
            open_chunks = tried.where(f"attempts is null or (not landed and attempts < {int(max_rounds)})")
            pending = open_chunks.select(*plan.columns, (F.coalesce("attempts", F.lit(0)) + 1).cast("int").alias("attempt"))
            if pending.isEmpty():
                return tried.select("series_code", "chunk_no", "date_from", "date_to", "url", "attempts", "last_status", "landed")
        (
            fetch_payloads(pending, transport, timeout, parallelism, fail_on_error=False)
            .withColumn("accepted", accepted)
            .withColumn("round", F.lit(last_round + 1))
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("round")
            .parquet(landing)
        )


def landed_responses(payloads: DataFrame) -> DataFrame:
    """Payloads of a backfill with the columns of landed API responses."""
    return payloads.select(
        F.xxhash64("url", "round").alias("response_id"), "series_code", F.col("fetched_at").alias("requested_at"),
        "attempt", "url", "date_from", "date_to", "http_status", "body",
    )


def fetch_and_ingest(
    spark: SparkSession, catalog: DataFrame, landing: str, as_of: str, layout: Layout, **options
) -> DataFrame:
    """Fetch each series' range in retried chunks, then land its records as CSV and in the database.

    ``options`` are those of :func:`backfill`.  Payloads are kept in ``landing``,
    so a restart fetches only what is missing and lands every record once.
    Chunks that no round got fail the run, and the earlier landing stays.
    """
    chunks = backfill(spark, catalog, landing, as_of, **options)
    missing = chunks.where("not landed").first()
    if missing is not None:
        raise FetchError(f"{missing['url']}: no accepted answer in {missing['attempts']} tries")
    payloads = read_table(spark, landing).join(chunks.select(*REQUEST), REQUEST, "left_semi")
    return ingest(spark, landed_responses(payloads), layout)


_URL_SQL = (
    "'https://series-api.example.test/dados/serie/' || CAST(series_code AS VARCHAR) "
    "|| '/dados?formato=json&dataInicial=' || date_from || '&dataFinal=' || date_to"
)

REQUEST_PLAN_SQL = f"""
SELECT series_code, date_from, date_to, {_URL_SQL} AS url
FROM (SELECT series_code, strftime(DATE '2026-12-31' - INTERVAL 3650 DAY, '%d/%m/%Y') AS date_from,
             strftime(DATE '2026-12-31', '%d/%m/%Y') AS date_to FROM series_catalog) p
"""

CHUNKED_REQUEST_PLAN_SQL = f"""
SELECT series_code, chunk_no, date_from, date_to, {_URL_SQL} AS url
FROM (SELECT series_code, CAST(k AS INTEGER) AS chunk_no,
             strftime(DATE '2026-12-31' - INTERVAL 3650 DAY + INTERVAL (365 * k) DAY, '%d/%m/%Y') AS date_from,
             strftime(least(DATE '2026-12-31' - INTERVAL 3650 DAY + INTERVAL (365 * k + 364) DAY,
                            DATE '2026-12-31'), '%d/%m/%Y') AS date_to
      FROM series_catalog, range(11) t(k)) p
"""
