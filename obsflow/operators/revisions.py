"""Revisions: landed values that changed later, and the full history of known values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.silver import valid_rows


def revision_keys(typed: DataFrame) -> DataFrame:
    """Per (series_code, obs_date) with a valid row: distinct values, first and last landing.

    The first landing is the earliest landed_at and the last the latest; ties
    at either end go to the greater batch_id, then the greater line_no.
    """
    first = F.min(
        F.struct(
            F.col("landed_at"),
            (-F.col("batch_id")).alias("neg_batch"),
            (-F.col("line_no")).alias("neg_line"),
            F.col("value"),
        )
    )
    last = F.max(F.struct("landed_at", "batch_id", "line_no", "value"))
    return valid_rows(typed).groupBy("series_code", "obs_date").agg(
        F.count_distinct("value").alias("n_values"), first.alias("_first"), last.alias("_last")
    ).select(
        "series_code",
        "obs_date",
        "n_values",
        F.col("_first.value").alias("first_value"),
        F.col("_first.landed_at").alias("first_landed_at"),
        F.col("_last.value").alias("last_value"),
        F.col("_last.landed_at").alias("last_landed_at"),
    )


def revision_history(typed: DataFrame) -> DataFrame:
    """Keys whose valid rows carry more than one distinct value."""
    return revision_keys(typed).where(F.col("n_values") > 1)


def revision_summary(typed: DataFrame) -> DataFrame:
    """Per series: keys, revised keys, and the largest revision relative to the first value."""
    keys = revision_keys(typed)
    revised = F.col("n_values") > 1
    relative = F.when(
        revised & (F.col("first_value") != 0),
        F.abs(F.col("last_value") - F.col("first_value")) / F.abs(F.col("first_value")),
    )
    return keys.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(revised).alias("n_revised"),
        F.max(relative).alias("max_rel_revision"),
    )


def value_spans(typed: DataFrame) -> DataFrame:
    """Every value an observation has had, and when it was the known one.

    At any instant the known value is that of the latest valid landing up to
    then; ties go to the greater batch_id, then line_no.  One row per longest
    span with the same value: series_code, obs_date, value, ``known_from`` and
    ``known_to``, the landing that replaced it (null for the last span).  A value
    that returns after another one starts a new span.
    """
    key = ["series_code", "obs_date"]
    landings = valid_rows(typed).groupBy(*key, "landed_at").agg(
        F.max(F.struct("batch_id", "line_no", "value")).getField("value").alias("value")
    )
    w = Window.partitionBy(*key).orderBy("landed_at")
    changes = landings.withColumn("_before", F.lag("value").over(w)).where("_before is null or value != _before")
    return changes.select(
        *key, "value", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(w).alias("known_to")
    )


def known_at(spans: DataFrame, instant: Column) -> DataFrame:
    """The state that :func:`value_spans` records for an instant: series_code, obs_date, value."""
    known = (F.col("known_from") <= instant) & (F.col("known_to").isNull() | (F.col("known_to") > instant))
    return spans.where(known).select("series_code", "obs_date", "value")
