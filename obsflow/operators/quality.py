"""Landing quality reports: defects, duplicate landings, volumes, lags, top series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.parse import utc_date
from obsflow.operators.silver import bad_value, valid_rows


def parse_defects(typed: DataFrame) -> DataFrame:
    """Rows per series by outcome: good, bad date, bad value (dated but unusable)."""
    bad_date = F.col("obs_date").isNull()
    return (
        typed.groupBy("series_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(bad_date).alias("bad_date"),
            F.count_if(~bad_date & bad_value("value")).alias("bad_value"),
        )
        .withColumn("good", F.col("n_rows") - F.col("bad_date") - F.col("bad_value"))
        .withColumn("defect_share", (F.col("bad_date") + F.col("bad_value")) / F.col("n_rows"))
        .select("series_code", "n_rows", "good", "bad_date", "bad_value", "defect_share")
    )


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Batches with a line landed more than once, with their row and line counts.

    Lines are sorted by number, without their texts, as hardly any two of them are
    alike and a hash table would hold them all.  The texts are those of the batch's few files.
    """
    line = Window.partitionBy("batch_id", "line_no").orderBy("line_no")
    lines = raw.select("batch_id", "line_no").repartition("batch_id").withColumn("copy", F.row_number().over(line))
    repeated = (
        lines.groupBy("batch_id")
        .agg(
            F.count_if(F.col("copy") == 1).alias("distinct_lines"),
            F.count_if(F.col("copy") == 2).alias("repeated_lines"),
        )
        .where(F.col("repeated_lines") > 0)
    )
    files = raw.groupBy(F.col("batch_id").alias("_batch"), "series_code", "source_file").agg(F.count(F.lit(1)).alias("n"))
    batches = files.groupBy("_batch").agg(
        F.max("series_code").alias("series_code"), F.max("source_file").alias("source_file"), F.sum("n").alias("n_rows")
    )
    return repeated.join(batches, F.col("batch_id").eqNullSafe(F.col("_batch"))).select(
        "batch_id", "series_code", "source_file", "n_rows", "distinct_lines", "repeated_lines"
    )


def landing_volume_daily(typed: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct batches and series, rows, and defective rows.

    Rows are first reduced per (day, batch, series), so the distinct counts run
    over one row per landed file rather than one per line.
    """
    bad = F.col("obs_date").isNull() | bad_value("value")
    per_file = typed.groupBy(utc_date("landed_at").alias("landing_date"), "batch_id", "series_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("bad_rows")
    )
    return per_file.groupBy("landing_date").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("series_code").alias("n_series"),
        F.sum("bad_rows").alias("bad_rows"),
    )


def top_series_by_rows(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with most landed rows (ties to the smaller code) and their share."""
    counts = raw.groupBy("series_code").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.select(F.sum("n_rows")).scalar()
    top = counts.orderBy(F.desc("n_rows"), F.asc("series_code")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("series_code")))
    return top.select(
        rank.cast("int").alias("rank"),
        "series_code",
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def landing_lag(typed: DataFrame) -> DataFrame:
    """Per series: days from each observation date to its first valid landing (UTC date)."""
    first = valid_rows(typed).groupBy("series_code", "obs_date").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    lag = F.datediff(utc_date("first_landed_at"), "obs_date")
    return first.withColumn("_lag", lag).groupBy("series_code").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min("_lag").cast("int").alias("min_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.avg("_lag").alias("mean_lag_days"),
    )
