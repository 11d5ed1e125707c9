"""Aggregations of current values per series and period.

Means are exact: values are summed as decimal(38, 18), which holds every
double written with up to 18 decimals exactly, so the result does not depend
on how rows are split into partitions.  Where a value does not fit (NaN,
infinities, huge magnitudes) or the sum overflows, the mean falls back to the
double average, which then follows IEEE rules (one NaN gives NaN).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_SUM_TYPE = T.DecimalType(38, 18)

GRAINS = ("week", "month", "quarter", "year")


def exact_mean(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Arithmetic mean of non-null values, summed exactly where a decimal holds them all."""
    v = F.col(value) if isinstance(value, str) else value
    exact = v.try_cast(EXACT_SUM_TYPE)
    exact = F.when(exact.cast("double") == v, exact)

    def agg(expr: Column) -> Column:
        return expr.over(over) if over is not None else expr

    n, n_exact, total = agg(F.count(v)), agg(F.count(exact)), agg(F.try_sum(exact))
    return F.when((n_exact == n) & total.isNotNull(), total.cast("double") / n).otherwise(
        agg(F.avg(v))
    )


def period_start(date: Column | str, grain: str) -> Column:
    """First day of the week (Monday), month, quarter or year holding ``date``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, grain)


def period_means(
    current: DataFrame,
    grain: str,
    keys: Sequence[str] = ("series_code",),
    date: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """Mean and count of values per key and period, labelled by ``period_start``."""
    return (
        current.groupBy(*keys, period_start(date, grain).alias("period_start"))
        .agg(exact_mean(value).alias("media_valor"), F.count(value).alias("n_obs"))
    )


def yearly_means(
    current: DataFrame,
    keys: Sequence[str] = ("series_code",),
    date: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """Gold: mean (``media_valor``) and count (``n_obs``) per key and calendar year (``ano``)."""
    return current.groupBy(*keys, F.year(date).alias("ano")).agg(
        exact_mean(value).alias("media_valor"), F.count(value).alias("n_obs")
    )


def yearly_summary(current: DataFrame) -> DataFrame:
    """Count, mean, extremes, sample standard deviation and first and last dates per year."""
    return current.groupBy("series_code", F.year("obs_date").alias("ano")).agg(
        F.count("value").alias("n_obs"),
        exact_mean("value").alias("media_valor"),
        F.min("value").alias("min_valor"),
        F.max("value").alias("max_valor"),
        F.stddev_samp("value").alias("std_valor"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    ).withColumn(
        "std_valor", F.when(F.col("n_obs") > 1, F.col("std_valor"))
    )


def annual_extremes(current: DataFrame) -> DataFrame:
    """Highest and lowest value per series and year, each with the earliest date carrying it."""
    highest = F.max(F.struct(F.col("value"), (-F.unix_date("obs_date")).alias("neg_day")))
    lowest = F.min(F.struct(F.col("value"), F.col("obs_date")))
    return current.groupBy("series_code", F.year("obs_date").alias("ano")).agg(
        highest.alias("hi"), lowest.alias("lo")
    ).select(
        "series_code",
        "ano",
        F.col("hi.value").alias("max_valor"),
        F.date_from_unix_date(-F.col("hi.neg_day")).alias("max_date"),
        F.col("lo.value").alias("min_valor"),
        F.col("lo.obs_date").alias("min_date"),
    )


def period_end_values(current: DataFrame, grain: str = "month") -> DataFrame:
    """Last observation of every series and period with its value."""
    last = F.max(F.struct(F.col("obs_date"), F.col("value")))
    return current.groupBy("series_code", period_start("obs_date", grain).alias("period_start")).agg(
        last.alias("_last")
    ).select(
        "series_code",
        "period_start",
        F.col("_last.obs_date").alias("last_date"),
        F.col("_last.value").alias("value"),
    )


def latest_value(current: DataFrame) -> DataFrame:
    """Most recent observation of every series, with when it landed."""
    last = F.max(F.struct(F.col("obs_date"), F.col("value"), F.col("landed_at")))
    return current.groupBy("series_code").agg(last.alias("_last")).select(
        "series_code",
        F.col("_last.obs_date").alias("last_date"),
        F.col("_last.value").alias("value"),
        F.col("_last.landed_at").alias("landed_at"),
    )


def value_as_of(current: DataFrame, as_of: str) -> DataFrame:
    """The value in force on ``as_of``: each series' latest observation on or before it."""
    last = F.max(F.struct(F.col("obs_date"), F.col("value")))
    return (
        current.where(F.col("obs_date") <= F.lit(as_of).cast("date"))
        .groupBy("series_code")
        .agg(last.alias("_last"))
        .select("series_code", F.col("_last.obs_date").alias("obs_date"), F.col("_last.value").alias("value"))
    )


def exact_yearly_median(current: DataFrame) -> DataFrame:
    """Exact median per series and year; the mean of the two middle values when the count is even."""
    return current.groupBy("series_code", F.year("obs_date").alias("ano")).agg(
        F.count("value").alias("n_obs"), F.median("value").alias("median_valor")
    )


def approx_yearly_median(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per series and year; rank error at most 1/accuracy of the count."""
    return current.groupBy("series_code", F.year("obs_date").alias("ano")).agg(
        F.count("value").alias("n_obs"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )


def approx_quantiles(
    current: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of each series' whole history, as columns p05, p50, p95, ..."""
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    return current.groupBy("series_code").agg(
        F.count("value").alias("n_obs"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q"),
    ).select("series_code", "n_obs", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def compound_rates(current: DataFrame, grain: str = "month") -> DataFrame:
    """Accumulated rate per series and period of a series of per-period percent rates.

    For daily rates r (in percent) the period's accumulated rate is
    100 * (prod(1 + r / 100) - 1), so a rate of -100% makes it -100.
    """
    return current.groupBy("series_code", period_start("obs_date", grain).alias("period_start")).agg(
        F.count("value").alias("n_obs"),
        (100 * (F.product(1 + F.col("value") / 100) - 1)).alias("compound_rate_pct"),
    )
