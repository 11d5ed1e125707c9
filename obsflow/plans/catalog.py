"""Queries that check the series catalog against landed rows and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import aggregates, catalog, current, reconcile
from obsflow.functions import text as catalog_ops
from obsflow.plans.common_sql import (
    CURRENT_API_VALUES_SQL,
    CURRENT_OBSERVATIONS_SQL,
    VALID_OBSERVATIONS_SQL,
    day_first_date_sql,
    exact_mean_sql,
    normalized_periodicity_sql,
)
from obsflow.plans.observations import current_input, typed_input
from obsflow.sources.api import accepted_records
from obsflow.sources.tables import read_input

CATALOG = "series_catalog"


def first_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose declared first date is after the earliest valid observation landed."""
    return catalog.first_date_conflicts(read_input(spark, folder, CATALOG), typed_input(spark, folder))


FIRST_DATE_CONFLICTS_SQL = f"""
SELECT c.series_code, {day_first_date_sql('c.first_date')} AS declared_first, l.landed_first
FROM series_catalog c
JOIN (SELECT series_code, min(obs_date) AS landed_first FROM ({VALID_OBSERVATIONS_SQL}) v GROUP BY ALL) l
  ON c.series_code = l.series_code
WHERE {day_first_date_sql('c.first_date')} > l.landed_first
"""


def stale_series(
    spark: SparkSession,
    folder: str,
    as_of: str = "2026-12-31",
    daily_days: int = 10,
    monthly_days: int = 62,
) -> DataFrame:
    """Active series whose latest observation up to ``as_of`` is too old for their periodicity."""
    return catalog.stale_series(
        read_input(spark, folder, CATALOG), typed_input(spark, folder), as_of, daily_days, monthly_days
    )


STALE_SERIES_SQL = f"""
SELECT c.series_code, c.periodicity, l.last_date, CAST(DATE '2026-12-31' - l.last_date AS INTEGER) AS days_stale
FROM (SELECT series_code, {normalized_periodicity_sql('periodicity')} AS periodicity
      FROM series_catalog WHERE active) c
LEFT JOIN (SELECT series_code, max(obs_date) AS last_date FROM ({VALID_OBSERVATIONS_SQL}) v
           WHERE obs_date <= DATE '2026-12-31' GROUP BY ALL) l ON c.series_code = l.series_code
WHERE c.periodicity IN ('D', 'M')
  AND (l.last_date IS NULL
       OR DATE '2026-12-31' - l.last_date > CASE WHEN c.periodicity = 'D' THEN 10 ELSE 62 END)
"""


def series_without_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog series with no valid landed observation."""
    return catalog.series_without_observations(read_input(spark, folder, CATALOG), typed_input(spark, folder))


SERIES_WITHOUT_OBSERVATIONS_SQL = f"""
SELECT series_code, series_name, active FROM series_catalog
WHERE series_code NOT IN (SELECT series_code FROM ({VALID_OBSERVATIONS_SQL}) v)
"""


def orphan_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series codes in landed rows or responses that the catalog lacks."""
    return catalog.orphan_series(
        read_input(spark, folder, "raw_observations"),
        read_input(spark, folder, "api_responses"),
        read_input(spark, folder, CATALOG),
    )


ORPHAN_SERIES_SQL = """
SELECT series_code, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(a.responses, 0) AS responses
FROM (SELECT series_code, count(*) AS raw_rows FROM raw_observations GROUP BY ALL) r
FULL JOIN (SELECT series_code, count(DISTINCT response_id) AS responses FROM api_responses GROUP BY ALL) a
  USING (series_code)
WHERE series_code NOT IN (SELECT series_code FROM series_catalog)
"""


def periodicity_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current observations whose date does not fit the series' periodicity."""
    return catalog.periodicity_mismatch(current_input(spark, folder), read_input(spark, folder, CATALOG))


PERIODICITY_MISMATCH_SQL = f"""
SELECT o.series_code, o.obs_date, o.value, c.periodicity
FROM ({CURRENT_OBSERVATIONS_SQL}) o
JOIN (SELECT series_code, {normalized_periodicity_sql('periodicity')} AS periodicity FROM series_catalog) c
  ON o.series_code = c.series_code
WHERE (c.periodicity = 'D' AND dayofweek(o.obs_date) IN (0, 6))
   OR (c.periodicity = 'M' AND day(o.obs_date) <> 1)
"""


def gold_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Gold yearly means labelled with cleaned catalog name, unit and periodicity."""
    raw = read_input(spark, folder, "raw_observations")
    gold = aggregates.yearly_means(current.current_from_raw(raw))
    return catalog.label_with_catalog(gold, read_input(spark, folder, CATALOG))


GOLD_WITH_CATALOG_SQL = f"""
SELECT g.series_code, g.ano, g.media_valor, g.n_obs,
       regexp_replace(regexp_replace(nfc_normalize(c.series_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS series_name,
       c.unit, {normalized_periodicity_sql('c.periodicity')} AS periodicity
FROM (SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
             {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
      FROM ({CURRENT_OBSERVATIONS_SQL}) o GROUP BY ALL) g
LEFT JOIN series_catalog c ON g.series_code = c.series_code
"""

CATALOG_CLEAN_SQL = f"""
SELECT series_code,
       regexp_replace(regexp_replace(nfc_normalize(series_name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS series_name,
       unit, {normalized_periodicity_sql('periodicity')} AS periodicity, department,
       {day_first_date_sql('first_date')} AS first_date, last_modified, active
FROM series_catalog
"""


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Series and dates whose current value from landed files differs from the API's."""
    landing = current_input(spark, folder)
    api = reconcile.current_api_values(accepted_records(read_input(spark, folder, "api_responses"), dedupe=False))
    return reconcile.disagreements(landing, api)


SOURCE_RECONCILIATION_SQL = f"""
SELECT l.series_code, l.obs_date, l.value AS landing_value, l.landed_at AS landing_at,
       a.value AS api_value, a.updated_at AS api_at
FROM ({CURRENT_OBSERVATIONS_SQL}) l
JOIN ({CURRENT_API_VALUES_SQL}) a ON l.series_code = a.series_code AND l.obs_date = a.obs_date
WHERE l.value <> a.value
"""


# Catalog unit of series whose values are daily rates in percent.
DAILY_RATE_UNIT = "% a.d."


def _daily_rate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Current values of the daily-rate series (catalog unit '% a.d.', periodicity D)."""
    rates = read_input(spark, folder, CATALOG).where(
        (F.col("unit") == DAILY_RATE_UNIT) & (catalog_ops.normalize_periodicity("periodicity") == "D")
    ).select("series_code")
    return current_input(spark, folder).join(rates, "series_code", "left_semi")


def compound_monthly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulated monthly rate of every daily-rate series (catalog unit '% a.d.', periodicity D)."""
    return aggregates.compound_rates(_daily_rate_values(spark, folder), "month")


def compound_yearly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulated rate per calendar year of every daily-rate series."""
    return aggregates.compound_rates(_daily_rate_values(spark, folder), "year")


def _compound_rate_sql(grain: str) -> str:
    return f"""
SELECT o.series_code, CAST(date_trunc('{grain}', o.obs_date) AS DATE) AS period_start, count(*) AS n_obs,
       100 * (product(1 + o.value / 100) - 1) AS compound_rate_pct
FROM ({CURRENT_OBSERVATIONS_SQL}) o
WHERE o.series_code IN (SELECT series_code FROM series_catalog
                        WHERE unit = '% a.d.' AND {normalized_periodicity_sql('periodicity')} = 'D')
GROUP BY ALL
"""


COMPOUND_MONTHLY_RATE_SQL = _compound_rate_sql("month")
COMPOUND_YEARLY_RATE_SQL = _compound_rate_sql("year")
