"""Window operators over each series ordered by date: variations, moving means, gaps, steps, outliers.

Windows partition by the series key, so each window partition holds one
series' current values, at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.aggregates import exact_mean


def variation(
    df: DataFrame,
    order: str,
    value: str,
    keys: Sequence[str] = ("series_code",),
    lag: int = 1,
) -> DataFrame:
    """Add ``change`` and ``pct_change`` from the previous row of the key (null on the first).

    ``pct_change`` is 100 * change / previous, null when the previous value is 0.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    previous = df.withColumn("_prev", F.lag(value, lag).over(w))
    change = F.col(value) - F.col("_prev")
    return previous.withColumns(
        {
            "change": change,
            "pct_change": F.when(F.col("_prev") != 0, F.lit(100.0) * change / F.col("_prev")),
        }
    ).drop("_prev")


def moving_mean(
    df: DataFrame,
    n: int,
    unit: str = "rows",
    keys: Sequence[str] = ("series_code",),
    date: str = "obs_date",
    value: str = "value",
) -> DataFrame:
    """Add ``moving_mean`` and ``n_in_window`` over the last ``n`` rows or calendar days.

    The current row is included and leading partial windows average what exists.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    base = Window.partitionBy(*keys)
    if unit == "rows":
        w = base.orderBy(date).rowsBetween(1 - n, 0)
    elif unit == "days":
        w = base.orderBy(F.unix_date(date)).rangeBetween(1 - n, 0)
    else:
        raise ValueError("unit must be 'rows' or 'days'")
    return df.withColumns(
        {
            "moving_mean": exact_mean(value, over=w),
            "n_in_window": F.count(value).over(w).cast("int"),
        }
    )


def series_coverage(current: DataFrame, keys: Sequence[str] = ("series_code",)) -> DataFrame:
    """First and last dates, count and longest gap in days between consecutive dates."""
    w = Window.partitionBy(*keys).orderBy("obs_date")
    gaps = current.withColumn("_gap", F.datediff("obs_date", F.lag("obs_date").over(w)))
    return gaps.groupBy(*keys).agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count("obs_date").alias("n_obs"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def constant_runs(current: DataFrame) -> DataFrame:
    """Longest runs of successive equal values per series, with the step that began each.

    Columns: series_code, start_date, end_date, value, n_obs, change.  ``change``
    is the value minus that of the run before, null for a series' first run.
    """
    w = Window.partitionBy("series_code").orderBy("obs_date")
    starts = F.coalesce(F.col("value") != F.lag("value").over(w), F.lit(True))
    numbered = current.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(w))
    runs = numbered.groupBy("series_code", "_run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.min_by("value", "obs_date").alias("value"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    before = F.lag("value").over(Window.partitionBy("series_code").orderBy("_run"))
    return runs.withColumn("change", F.col("value") - before).drop("_run")


def suspect_values(current: DataFrame, k: float = 10.0) -> DataFrame:
    """Values that jump away from both neighbours and back.

    A value is listed if it is above or below both the value before and the
    one after, each by more than ``k`` times the series' typical change: the
    exact median of the absolute differences between successive values.
    """
    w = Window.partitionBy("series_code").orderBy("obs_date")
    value, previous, following = F.col("value"), F.col("previous_value"), F.col("next_value")
    neighbours = current.select(
        "series_code", "obs_date", "value",
        F.lag("value").over(w).alias("previous_value"), F.lead("value").over(w).alias("next_value"),
    )
    typical = F.median(F.abs(value - previous)).over(Window.partitionBy("series_code"))
    limit = k * F.col("typical_change")
    return neighbours.withColumn("typical_change", typical).where(
        (((value > previous) & (value > following)) | ((value < previous) & (value < following)))
        & (F.abs(value - previous) > limit)
        & (F.abs(value - following) > limit)
    )
