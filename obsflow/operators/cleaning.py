"""Cleaning of typed observations: missing values, inconsistent records, names, ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.parse import is_valid_observation
from obsflow.functions.text import standard_name
from obsflow.operators.silver import bad_value

BAD_DATE, BAD_VALUE, CONFLICT = "bad_date", "bad_value", "conflict"


def drop_missing(df: DataFrame, date: str = "obs_date", value: str = "value") -> DataFrame:
    """Drop rows without a date or a value; NaN counts as missing, infinities are kept."""
    v = F.col(value)
    return df.where(F.col(date).isNotNull() & v.isNotNull() & ~F.isnan(v))


def with_reject_reason(df: DataFrame, date: str = "obs_date", value: str = "value") -> DataFrame:
    """Add ``reason``: bad_date, else bad_value (null, NaN or infinite), else null."""
    return df.withColumn(
        "reason",
        F.when(F.col(date).isNull(), F.lit(BAD_DATE)).when(bad_value(value), F.lit(BAD_VALUE)),
    )


def consistent_rows(
    typed: DataFrame,
    keys: Sequence[str] = ("series_code",),
    date: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """One row per key and date whose valid rows all carry the same value."""
    valid = typed.where(is_valid_observation(date, value))
    return (
        valid.groupBy(*keys, date)
        .agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(*keys, date, F.col("_lo").alias(value))
    )


def rejected_rows(
    typed: DataFrame,
    keys: Sequence[str] = ("series_code",),
    date: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """Every rejected row with its ``reason``, first match of bad_date, bad_value, conflict.

    A valid row is a conflict when the valid rows of its key and date carry
    more than one value; invalid rows never cause a conflict.  Conflicting
    keys are found by an aggregation and matched back by a semi-join, which
    the planner can broadcast or split when one key holds many rows.
    """
    classified = with_reject_reason(typed, date, value)
    invalid = classified.where(F.col("reason").isNotNull())
    valid = classified.where(F.col("reason").isNull())
    conflict_keys = (
        valid.groupBy(*keys, date)
        .agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(*keys, date)
    )
    conflicts = valid.join(conflict_keys, [*keys, date], "left_semi").withColumn("reason", F.lit(CONFLICT))
    return invalid.unionByName(conflicts)


def standardize_names(df: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to unaccented lower snake_case, then apply ``rename``.

    Two headers that standardize to the same name raise ``ValueError``.
    """
    rename = dict(rename or {})
    names = [rename.get(standard_name(c), standard_name(c)) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if not name:
            raise ValueError(f"column {original!r} has no letters or digits")
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return df.toDF(*names)


def trailing_range(df: DataFrame, as_of: str, days: int = 3650, date: str = "obs_date") -> DataFrame:
    """Rows dated from ``as_of`` minus ``days`` days to ``as_of``, both included."""
    end = F.lit(as_of).cast("date")
    return df.where(F.col(date).between(F.date_sub(end, days), end))
