"""Reconciliation of two sources of current values for the same series and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.current import KEY, latest_per_key
from obsflow.sources.api import valid_typed_records


def current_api_values(records: DataFrame) -> DataFrame:
    """Current value per (series_code, obs_date) from API records: latest request, then id, then position."""
    return latest_per_key(
        valid_typed_records(records), KEY, ("requested_at", "response_id", "position"), ("value",)
    )


def disagreements(landing_current: DataFrame, api_current: DataFrame) -> DataFrame:
    """Keys present in both sources whose current values differ as numbers."""
    landing = landing_current.select(
        *KEY, F.col("value").alias("landing_value"), F.col("landed_at").alias("landing_at")
    )
    api = api_current.select(*KEY, F.col("value").alias("api_value"), F.col("requested_at").alias("api_at"))
    return landing.join(api, list(KEY)).where(F.col("landing_value") != F.col("api_value")).select(
        *KEY, "landing_value", "landing_at", "api_value", "api_at"
    )
