"""Typing of landed observation text (the Silver layer).

Every input row is kept: text that does not parse becomes null, so that
cleaning stays an explicit, separate step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.parse import day_first_date, is_finite, is_valid_observation, parse_value

SILVER_COLUMNS = ("series_code", "obs_date", "value", "batch_id", "line_no", "landed_at")


def type_observations(
    df: DataFrame,
    date_text: str = "data",
    value_text: str = "valor",
    date_out: str = "obs_date",
    value_out: str = "value",
    keep_text: bool = False,
) -> DataFrame:
    """Replace the date and value text columns by typed ``obs_date`` and ``value``.

    With ``keep_text`` the original text columns stay beside the typed ones.
    """
    typed = df.withColumns(
        {date_out: day_first_date(date_text), value_out: parse_value(value_text)}
    )
    return typed if keep_text else typed.drop(date_text, value_text)


def silver(bronze: DataFrame) -> DataFrame:
    """The Silver table: Bronze rows with typed date and value, one row per input row."""
    return type_observations(bronze).select(*SILVER_COLUMNS)


def valid_rows(typed: DataFrame, date: str = "obs_date", value: str = "value") -> DataFrame:
    """Rows with a date and a finite value."""
    return typed.where(is_valid_observation(date, value))


def bad_value(value: str = "value"):
    """True where a value is missing, NaN or infinite."""
    return F.coalesce(~is_finite(value), F.lit(True))
