"""Series catalog: cleaning, and checks of the catalog against what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.parse import day_first_date
from obsflow.functions.text import clean_name, normalize_periodicity
from obsflow.operators.silver import valid_rows

CATALOG_COLUMNS = (
    "series_code", "series_name", "unit", "periodicity", "department",
    "first_date", "last_modified", "active",
)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Cleaned names, 'D'/'M' periodicity codes and a typed declared first date."""
    return catalog.withColumns(
        {
            "series_name": clean_name("series_name"),
            "periodicity": normalize_periodicity("periodicity"),
            "first_date": day_first_date("first_date"),
        }
    ).select(*CATALOG_COLUMNS)


def label_with_catalog(gold: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gold rows with the cleaned series name, unit and periodicity (null when uncatalogued)."""
    labels = catalog.select(
        "series_code",
        clean_name("series_name").alias("series_name"),
        "unit",
        normalize_periodicity("periodicity").alias("periodicity"),
    )
    return gold.join(labels, "series_code", "left")


def first_date_conflicts(catalog: DataFrame, typed: DataFrame) -> DataFrame:
    """Series whose declared first date is later than the earliest valid observation landed."""
    declared = catalog.select(
        "series_code", day_first_date("first_date").alias("declared_first")
    ).where(F.col("declared_first").isNotNull())
    landed = valid_rows(typed).groupBy("series_code").agg(F.min("obs_date").alias("landed_first"))
    return declared.join(landed, "series_code").where(
        F.col("declared_first") > F.col("landed_first")
    )


def stale_series(
    catalog: DataFrame,
    typed: DataFrame,
    as_of: str,
    daily_days: int = 10,
    monthly_days: int = 62,
) -> DataFrame:
    """Active daily or monthly series whose latest observation up to ``as_of`` is too old."""
    end = F.lit(as_of).cast("date")
    active = catalog.where(F.col("active")).select(
        "series_code", normalize_periodicity("periodicity").alias("periodicity")
    ).where(F.col("periodicity").isin("D", "M"))
    last = (
        valid_rows(typed)
        .where(F.col("obs_date") <= end)
        .groupBy("series_code")
        .agg(F.max("obs_date").alias("last_date"))
    )
    limit = F.when(F.col("periodicity") == "D", daily_days).otherwise(monthly_days)
    return (
        active.join(last, "series_code", "left")
        .withColumn("days_stale", F.datediff(end, "last_date"))
        .where(F.col("last_date").isNull() | (F.col("days_stale") > limit))
        .select("series_code", "periodicity", "last_date", F.col("days_stale").cast("int"))
    )


def series_without_observations(catalog: DataFrame, typed: DataFrame) -> DataFrame:
    """Catalog series with no valid landed observation."""
    observed = valid_rows(typed).select("series_code").distinct()
    return catalog.join(observed, "series_code", "left_anti").select(
        "series_code", "series_name", "active"
    )


def orphan_series(raw: DataFrame, responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Codes in landed rows or API responses that the catalog lacks, with their counts."""
    raw_counts = raw.groupBy("series_code").agg(F.count(F.lit(1)).alias("raw_rows"))
    response_counts = (
        responses.select("series_code", "response_id")
        .distinct()
        .groupBy("series_code")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    return (
        raw_counts.join(response_counts, "series_code", "full")
        .join(catalog.select("series_code"), "series_code", "left_anti")
        .select(
            "series_code",
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
        )
    )


def periodicity_mismatch(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current observations on weekends for daily series, or off the first day for monthly ones."""
    kinds = catalog.select(
        "series_code", normalize_periodicity("periodicity").alias("periodicity")
    ).where(F.col("periodicity").isNotNull())
    weekend = F.dayofweek("obs_date").isin(1, 7)
    off_first = F.dayofmonth("obs_date") != 1
    return (
        current.select("series_code", "obs_date", "value")
        .join(kinds, "series_code")
        .where(
            ((F.col("periodicity") == "D") & weekend)
            | ((F.col("periodicity") == "M") & off_first)
        )
    )
