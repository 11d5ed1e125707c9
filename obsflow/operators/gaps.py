"""Missing periods of daily and monthly series, by the calendar they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.parse import format_day_first
from obsflow.operators.requests import DEFAULT_API_BASE, request_url

#: Fixed holidays, month and day, on which daily series have no observation.
HOLIDAYS = ("01-01", "04-21", "05-01", "09-07", "10-12", "11-02", "11-15", "12-25")


def is_business_day(date: Column) -> Column:
    """Monday to Friday other than a fixed holiday."""
    return (F.weekday(date) < 5) & ~F.date_format(date, "MM-dd").isin(*HOLIDAYS)


def missing_runs(current: DataFrame, kinds: DataFrame) -> DataFrame:
    """Longest runs of expected periods without an observation, inside each series' history.

    ``kinds`` has ``series_code`` and ``periodicity``: 'D' expects every business
    day, 'M' every month; other series give no row.  Columns: series_code,
    ``first_day`` and ``last_day`` of the run, and ``n_missing`` periods.  Days on
    which nothing is expected don't split a run, with or without an observation.
    """
    daily = F.col("periodicity") == "D"
    series = Window.partitionBy("series_code").orderBy("period")
    periods = (
        current.join(kinds.where(F.col("periodicity").isin("D", "M")), "series_code")
        .select("series_code", "periodicity", F.when(daily, F.col("obs_date")).otherwise(F.trunc("obs_date", "month")).alias("period"))
        .withColumns({"_before": F.lag("period").over(series), "_after": F.lead("period").over(series)})
    )
    # A history may begin or end on a day when nothing was expected.
    marks = periods.where(
        ~daily | is_business_day(F.col("period")) | F.col("_before").isNull() | F.col("_after").isNull()
    ).withColumn("_before", F.lag("period").over(series))
    days = F.filter(F.sequence(F.date_add("_before", 1), F.date_sub("period", 1)), is_business_day)
    months = F.sequence(F.add_months("_before", 1), F.add_months("period", -1), F.expr("interval 1 month"))
    missing = F.when(daily & (F.datediff("period", "_before") > 1), days).when(
        ~daily & (F.months_between("period", "_before") > 1), months
    )
    runs = marks.withColumn("_missing", missing).where(F.size("_missing") > 0)
    last = F.element_at("_missing", -1)
    return runs.select(
        "series_code",
        F.element_at("_missing", 1).alias("first_day"),
        F.when(daily, last).otherwise(F.last_day(last)).alias("last_day"),
        F.size("_missing").alias("n_missing"),
    )


def gap_requests(current: DataFrame, kinds: DataFrame, base: str = DEFAULT_API_BASE) -> DataFrame:
    """The API request that fills each run of missing periods."""
    plan = missing_runs(current, kinds).select(
        "series_code", format_day_first("first_day").alias("date_from"), format_day_first("last_day").alias("date_to"), "n_missing"
    )
    return plan.withColumn("url", request_url("series_code", F.col("date_from"), F.col("date_to"), base))
