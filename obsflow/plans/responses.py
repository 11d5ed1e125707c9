"""Queries over landed data-API responses: outcomes, rejects, pending requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import requests
from obsflow.plans.common_sql import RESPONSE_OUTCOMES_SQL
from obsflow.sources.tables import read_input

RESPONSES = "api_responses"


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response that yields no records, with the reason."""
    return requests.response_rejects(read_input(spark, folder, RESPONSES))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests never answered with an accepted response, to be fetched again."""
    return requests.pending_requests(read_input(spark, folder, RESPONSES))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, request attempts by outcome and records received."""
    return requests.fetch_outcomes(read_input(spark, folder, RESPONSES))


RESPONSE_REJECTS_SQL = f"""
SELECT response_id, series_code, requested_at, http_status, reason FROM ({RESPONSE_OUTCOMES_SQL}) o
WHERE NOT accepted
"""

PENDING_REQUESTS_SQL = f"""
SELECT series_code, date_from, date_to, count(*) AS attempts,
       arg_max_null(http_status, (requested_at, response_id)) AS last_status,
       max(requested_at) AS last_requested_at
FROM ({RESPONSE_OUTCOMES_SQL}) o
GROUP BY ALL HAVING NOT bool_or(accepted)
"""

FETCH_OUTCOMES_SQL = f"""
SELECT series_code, count(*) AS attempts, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE reason = 'http_error') AS http_errors,
       count(*) FILTER (WHERE reason = 'timeout') AS timeouts,
       count(*) FILTER (WHERE reason = 'bad_body') AS bad_bodies,
       coalesce(sum(CASE WHEN accepted THEN json_array_length(CASE WHEN accepted THEN body END) END), 0)::BIGINT AS records,
       max(requested_at) FILTER (WHERE accepted) AS last_accepted_at
FROM ({RESPONSE_OUTCOMES_SQL}) o
GROUP BY ALL
"""
