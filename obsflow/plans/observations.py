"""Queries over landed observation rows: current values, periods, windows, quality.

Every query reads ``raw_observations`` from the input folder, types it as
the Silver layer does, and (where it says so) reduces it to current values:
per series and date, the latest valid landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.parse import utc_date
from obsflow.operators import aggregates, cleaning, current, profile, quality, revisions, windows
from obsflow.operators.silver import type_observations, valid_rows
from obsflow.plans.common_sql import (
    CURRENT_OBSERVATIONS_SQL,
    TYPED_OBSERVATIONS_SQL,
    VALID_OBSERVATIONS_SQL,
    exact_mean_sql,
    utc_date_sql,
)
from obsflow.sources.tables import read_input

RAW = "raw_observations"


def typed_input(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    """Landed rows typed as in the Silver layer (source_file dropped unless text is kept)."""
    raw = read_input(spark, folder, RAW)
    if not keep_text:
        raw = raw.drop("source_file")
    return type_observations(raw, keep_text=keep_text)


def current_input(spark: SparkSession, folder: str, with_count: bool = False) -> DataFrame:
    """Current values of the landed rows."""
    return current.current_from_raw(read_input(spark, folder, RAW), with_count=with_count)


# --- current values ---------------------------------------------------------

def current_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every series and date, with the landing it came from and n_valid."""
    return current_input(spark, folder, with_count=True).select(
        "series_code", "obs_date", "value", "landed_at", "batch_id", "n_valid"
    )


CURRENT_OBSERVATIONS_QUERY_SQL = f"""
SELECT series_code, obs_date, value, landed_at, batch_id, n_valid FROM ({CURRENT_OBSERVATIONS_SQL}) c
"""


def trailing_range(spark: SparkSession, folder: str, as_of: str = "2026-12-31", days: int = 3650) -> DataFrame:
    """Current observations dated within the trailing ``days`` days up to ``as_of``."""
    kept = cleaning.trailing_range(current_input(spark, folder), as_of, days)
    return kept.select("series_code", "obs_date", "value")


TRAILING_RANGE_SQL = f"""
SELECT series_code, obs_date, value FROM ({CURRENT_OBSERVATIONS_SQL}) c
WHERE obs_date BETWEEN DATE '2026-12-31' - INTERVAL 3650 DAY AND DATE '2026-12-31'
"""


def latest_value_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent current observation of every series, with when it landed."""
    return aggregates.latest_value(current_input(spark, folder))


LATEST_VALUE_PER_SERIES_SQL = f"""
SELECT series_code, obs_date AS last_date, value, landed_at FROM ({CURRENT_OBSERVATIONS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY obs_date DESC) = 1
"""


def value_as_of(spark: SparkSession, folder: str, as_of: str = "2025-06-30") -> DataFrame:
    """Per series, the value in force on ``as_of``: the latest observation on or before it."""
    return aggregates.value_as_of(current_input(spark, folder), as_of)


VALUE_AS_OF_SQL = f"""
SELECT series_code, obs_date, value FROM ({CURRENT_OBSERVATIONS_SQL}) c
WHERE obs_date <= DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY obs_date DESC) = 1
"""


# --- period aggregates -----------------------------------------------------

def yearly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean over every typed row, as the classic Gold job computes it.

    Repeated rows and landings all count, null values are ignored, rows with
    no date form their own group per series, and NaN propagates.
    """
    typed = typed_input(spark, folder)
    return typed.groupBy("series_code", F.year("obs_date").alias("ano")).agg(
        aggregates.exact_mean("value").alias("media_valor")
    )


YEARLY_MEAN_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       CASE WHEN count(value) = count(CASE WHEN isfinite(value) THEN value END)
            THEN {exact_mean_sql('value')}
            ELSE avg(value) END AS media_valor
FROM ({TYPED_OBSERVATIONS_SQL}) t
GROUP BY ALL
"""


def _period_query(grain: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return aggregates.period_means(current_input(spark, folder), grain)

    query.__name__ = f"{grain}ly_mean" if grain != "week" else "weekly_mean"
    query.__doc__ = (
        f"Mean and count of each series' current values per {grain}, labelled by the period's first day."
    )
    return query


weekly_mean = _period_query("week")
monthly_mean = _period_query("month")
quarterly_mean = _period_query("quarter")


def _period_sql(grain: str) -> str:
    return f"""
SELECT series_code, CAST(date_trunc('{grain}', obs_date) AS DATE) AS period_start,
       {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


WEEKLY_MEAN_SQL = _period_sql("week")
MONTHLY_MEAN_SQL = _period_sql("month")
QUARTERLY_MEAN_SQL = _period_sql("quarter")

YEARLY_MEANS_OF_CURRENT_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and year: count, mean, min, max, sample deviation, first and last dates."""
    return aggregates.yearly_summary(current_input(spark, folder))


YEARLY_SUMMARY_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano, count(value) AS n_obs,
       {exact_mean_sql('value')} AS media_valor, min(value) AS min_valor, max(value) AS max_valor,
       CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS std_valor,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def annual_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and year, highest and lowest values and the first dates they occurred."""
    return aggregates.annual_extremes(current_input(spark, folder))


ANNUAL_EXTREMES_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       max(value) AS max_valor, arg_min(obs_date, (-value, obs_date)) AS max_date,
       min(value) AS min_valor, arg_min(obs_date, (value, obs_date)) AS min_date
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def period_end_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and month, the last current observation and its value."""
    return aggregates.period_end_values(current_input(spark, folder), "month")


PERIOD_END_VALUES_SQL = f"""
SELECT series_code, CAST(date_trunc('month', obs_date) AS DATE) AS period_start,
       max(obs_date) AS last_date, arg_max(value, obs_date) AS value
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def exact_yearly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each series' current values per year."""
    return aggregates.exact_yearly_median(current_input(spark, folder))


EXACT_YEARLY_MEDIAN_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano, count(value) AS n_obs,
       quantile_cont(value, 0.5) AS median_valor
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def approx_yearly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median per series and year (rank error well under 1%)."""
    return aggregates.approx_yearly_median(current_input(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each series' whole history."""
    return aggregates.approx_quantiles(current_input(spark, folder), (0.05, 0.5, 0.95))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC landing month: rows landed and approximate distinct (series, date text) keys."""
    raw = read_input(spark, folder, RAW)
    key = F.when(F.col("data").isNotNull(), F.struct("series_code", "data"))
    return raw.groupBy(F.trunc(utc_date("landed_at"), "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, 0.01).alias("approx_keys"),
    )


def approx_series_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per observation month, the approximate number of series with a valid observation."""
    valid = valid_rows(typed_input(spark, folder))
    return valid.groupBy(F.trunc("obs_date", "month").alias("period_start")).agg(
        F.approx_count_distinct("series_code", 0.01).alias("approx_series")
    )


# --- windows ---------------------------------------------------------------

def daily_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each current observation from the series' previous one, absolute and percent."""
    cur = current_input(spark, folder).select("series_code", "obs_date", "value")
    return windows.variation(cur, "obs_date", "value")


DAILY_VARIATION_SQL = f"""
SELECT series_code, obs_date, value,
       value - lag(value) OVER w AS change,
       CASE WHEN lag(value) OVER w <> 0 THEN 100.0 * (value - lag(value) OVER w) / lag(value) OVER w END AS pct_change
FROM ({CURRENT_OBSERVATIONS_SQL}) c
WINDOW w AS (PARTITION BY series_code ORDER BY obs_date)
"""


def yearly_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each series' yearly mean from its previous year present."""
    gold = aggregates.yearly_means(current_input(spark, folder)).drop("n_obs")
    return windows.variation(gold, "ano", "media_valor")


def _variation_sql(source: str, order: str, label: str) -> str:
    return f"""
SELECT series_code, {label}, media_valor,
       media_valor - lag(media_valor) OVER w AS change,
       CASE WHEN lag(media_valor) OVER w <> 0
            THEN 100.0 * (media_valor - lag(media_valor) OVER w) / lag(media_valor) OVER w END AS pct_change
FROM ({source}) g
WINDOW w AS (PARTITION BY series_code ORDER BY {order})
"""


YEARLY_VARIATION_SQL = _variation_sql(YEARLY_MEANS_OF_CURRENT_SQL, "ano", "ano")


def monthly_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each series' monthly mean from its previous month present."""
    monthly = aggregates.period_means(current_input(spark, folder), "month").drop("n_obs")
    return windows.variation(monthly, "period_start", "media_valor")


MONTHLY_VARIATION_SQL = _variation_sql(MONTHLY_MEAN_SQL, "period_start", "period_start")


def moving_mean_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Moving mean of each series over its last ``n`` current observations."""
    cur = current_input(spark, folder).select("series_code", "obs_date", "value")
    return windows.moving_mean(cur, n, "rows")


MOVING_MEAN_ROWS_SQL = f"""
SELECT series_code, obs_date, value,
       CAST(SUM(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18))) OVER w AS DOUBLE) / count(value) OVER w AS moving_mean,
       CAST(count(value) OVER w AS INTEGER) AS n_in_window
FROM ({CURRENT_OBSERVATIONS_SQL}) c
WINDOW w AS (PARTITION BY series_code ORDER BY obs_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def moving_mean_days(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Moving mean of each series over the last ``days`` calendar days of current values."""
    cur = current_input(spark, folder).select("series_code", "obs_date", "value")
    return windows.moving_mean(cur, days, "days")


MOVING_MEAN_DAYS_SQL = f"""
SELECT series_code, obs_date, value,
       CAST(SUM(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 18))) OVER w AS DOUBLE) / count(value) OVER w AS moving_mean,
       CAST(count(value) OVER w AS INTEGER) AS n_in_window
FROM ({CURRENT_OBSERVATIONS_SQL}) c
WINDOW w AS (PARTITION BY series_code ORDER BY obs_date
             RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last dates, count and longest gap between consecutive current observations."""
    return windows.series_coverage(current_input(spark, folder))


SERIES_COVERAGE_SQL = f"""
SELECT series_code, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_obs,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT series_code, obs_date,
             obs_date - lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS gap
      FROM ({CURRENT_OBSERVATIONS_SQL}) c) g
GROUP BY ALL
"""


# --- cleaning --------------------------------------------------------------

def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed Silver rows with a date and a value (NaN dropped, infinities kept)."""
    typed = typed_input(spark, folder)
    return cleaning.drop_missing(typed).select(
        "series_code", "obs_date", "value", "batch_id", "line_no", "landed_at"
    )


DROP_MISSING_SQL = f"""
SELECT series_code, obs_date, value, batch_id, line_no, landed_at FROM ({TYPED_OBSERVATIONS_SQL}) t
WHERE obs_date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""


def consistent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid observations agreeing with every other valid row of their key, one row each."""
    return cleaning.consistent_rows(typed_input(spark, folder))


CONSISTENT_ROWS_SQL = f"""
SELECT series_code, obs_date, min(value) AS value FROM ({VALID_OBSERVATIONS_SQL}) v
GROUP BY series_code, obs_date HAVING min(value) = max(value)
"""


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected row with its reason: bad_date, bad_value or conflict."""
    typed = typed_input(spark, folder, keep_text=True)
    return cleaning.rejected_rows(typed).select(
        "series_code", "data", "valor", "batch_id", "line_no", "landed_at", "reason"
    )


REJECTED_ROWS_SQL = f"""
WITH t AS ({TYPED_OBSERVATIONS_SQL}),
c AS (SELECT *, CASE WHEN obs_date IS NULL THEN 'bad_date'
                     WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS reason FROM t),
k AS (SELECT series_code, obs_date FROM c WHERE reason IS NULL
      GROUP BY ALL HAVING min(value) <> max(value))
SELECT series_code, data, valor, batch_id, line_no, landed_at, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT c.series_code, data, valor, batch_id, line_no, landed_at, 'conflict'
FROM c JOIN k ON c.series_code = k.series_code AND c.obs_date = k.obs_date WHERE c.reason IS NULL
"""


# --- profile and quality ---------------------------------------------------

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and, per typed column, null count, minimum and maximum of the Silver table."""
    return profile.table_profile(typed_input(spark, folder))


TABLE_PROFILE_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT series_code) AS series_count,
       count(*) FILTER (WHERE obs_date IS NULL) AS date_nulls, min(obs_date) AS date_min, max(obs_date) AS date_max,
       count(*) FILTER (WHERE value IS NULL) AS value_nulls,
       min(value) FILTER (WHERE NOT isnan(value)) AS value_min,
       max(value) FILTER (WHERE NOT isnan(value)) AS value_max,
       min(landed_at) AS landed_min, max(landed_at) AS landed_max
FROM ({TYPED_OBSERVATIONS_SQL}) t
"""


def parse_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, landed rows by outcome and the share of defective rows."""
    return quality.parse_defects(typed_input(spark, folder))


PARSE_DEFECTS_SQL = f"""
SELECT series_code, count(*) AS n_rows,
       count(*) - count(*) FILTER (WHERE obs_date IS NULL)
         - count(*) FILTER (WHERE obs_date IS NOT NULL AND (value IS NULL OR NOT isfinite(value))) AS good,
       count(*) FILTER (WHERE obs_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE obs_date IS NOT NULL AND (value IS NULL OR NOT isfinite(value))) AS bad_value,
       (count(*) FILTER (WHERE obs_date IS NULL OR value IS NULL OR NOT isfinite(value)))::DOUBLE / count(*) AS defect_share
FROM ({TYPED_OBSERVATIONS_SQL}) t
GROUP BY ALL
"""


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with lines that occur more than once."""
    return quality.duplicate_landings(read_input(spark, folder, RAW))


DUPLICATE_LANDINGS_SQL = """
SELECT batch_id, max(series_code) AS series_code, max(source_file) AS source_file,
       sum(copies)::BIGINT AS n_rows, count(*) AS distinct_lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines
FROM (SELECT batch_id, line_no, max(series_code) AS series_code, max(source_file) AS source_file,
             count(*) AS copies FROM raw_observations GROUP BY batch_id, line_no) l
GROUP BY batch_id HAVING count(*) FILTER (WHERE copies > 1) > 0
"""


def landing_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC landing day: batches, rows, series and defective rows landed."""
    return quality.landing_volume_daily(typed_input(spark, folder))


LANDING_VOLUME_DAILY_SQL = f"""
SELECT {utc_date_sql('landed_at')} AS landing_date, count(DISTINCT batch_id) AS batches, count(*) AS n_rows,
       count(DISTINCT series_code) AS n_series,
       count(*) FILTER (WHERE obs_date IS NULL OR value IS NULL OR NOT isfinite(value)) AS bad_rows
FROM ({TYPED_OBSERVATIONS_SQL}) t
GROUP BY ALL
"""


def top_series_by_rows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten series with most landed rows and their share of all rows (a top-k report)."""
    return quality.top_series_by_rows(read_input(spark, folder, RAW), k)


TOP_SERIES_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, series_code) AS INTEGER) AS rank, series_code, n_rows,
       n_rows / (SELECT count(*) FROM raw_observations)::DOUBLE AS share
FROM (SELECT series_code, count(*) AS n_rows FROM raw_observations GROUP BY series_code) s
QUALIFY rank <= 10
"""


def landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: days from observation date to first valid landing, summarised over keys."""
    return quality.landing_lag(typed_input(spark, folder))


LANDING_LAG_SQL = f"""
SELECT series_code, count(*) AS n_keys, CAST(min(lag) AS INTEGER) AS min_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS mean_lag_days
FROM (SELECT series_code, obs_date, {utc_date_sql('min(landed_at)')} - obs_date AS lag
      FROM ({VALID_OBSERVATIONS_SQL}) v GROUP BY series_code, obs_date) k
GROUP BY ALL
"""


# --- revisions ---------------------------------------------------------------

def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Series and dates whose valid landed value changed, with first and last values."""
    return revisions.revision_history(typed_input(spark, folder))


REVISION_KEYS_SQL = f"""
SELECT series_code, obs_date, count(DISTINCT value) AS n_values,
       arg_min(value, (landed_at, -batch_id, -line_no)) AS first_value, min(landed_at) AS first_landed_at,
       arg_max(value, (landed_at, batch_id, line_no)) AS last_value, max(landed_at) AS last_landed_at
FROM ({VALID_OBSERVATIONS_SQL}) v
GROUP BY ALL
"""

REVISION_HISTORY_SQL = f"SELECT * FROM ({REVISION_KEYS_SQL}) r WHERE n_values > 1"


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: keys, revised keys and the largest revision relative to the first value."""
    return revisions.revision_summary(typed_input(spark, folder))


REVISION_SUMMARY_SQL = f"""
SELECT series_code, count(*) AS n_keys, count(*) FILTER (WHERE n_values > 1) AS n_revised,
       max(CASE WHEN n_values > 1 AND first_value <> 0
                THEN abs(last_value - first_value) / abs(first_value) END) AS max_rel_revision
FROM ({REVISION_KEYS_SQL}) r
GROUP BY ALL
"""
