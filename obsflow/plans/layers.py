"""The refinement chain as jobs: land, Bronze, Silver, Gold, serve.

Each job takes its input DataFrame and its output location and replaces
whatever was there.  The query functions at the end run a job over an input
folder, writing into a fresh folder under the session's checkpoint folder,
and return what was written, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators import aggregates, current
from obsflow.operators.catalog import clean_catalog
from obsflow.operators.profile import PROFILE_SCHEMA, observe_profile
from obsflow.operators.requests import response_rejects
from obsflow.operators.silver import silver, valid_rows
from obsflow.plans.common_sql import (
    ACCEPTED_RECORDS_SQL,
    CURRENT_OBSERVATIONS_SQL,
    TYPED_OBSERVATIONS_SQL,
    VALID_API_RECORDS_SQL,
    VALID_OBSERVATIONS_SQL,
    day_first_date_sql,
    exact_mean_sql,
    value_sql,
)
from obsflow.session import run_folder
from obsflow.sources import jdbc
from obsflow.sources.api import accepted_records, typed_records
from obsflow.sources.tables import (
    merge_latest,
    read_csv,
    read_input,
    read_table,
    write_csv,
    write_table,
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("series_code", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data", T.StringType()),
        T.StructField("valor", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("valor", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

GOLD_COLUMNS = ("series_code", "ano", "media_valor", "n_obs")


@dataclass(frozen=True)
class Layout:
    """Locations of every table of one chain run."""

    root: str
    jdbc_url: str
    fmt: str = "parquet"
    raw_table: str = "raw_records"
    serving_table: str = "gold_yearly"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/api_records"

    @property
    def payloads(self) -> str:
        return f"{self.root}/landing/payloads"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/observations"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/observations"

    @property
    def silver_profile(self) -> str:
        return f"{self.root}/silver/observations_profile"

    @property
    def api_silver(self) -> str:
        return f"{self.root}/silver/api_records"

    @property
    def current(self) -> str:
        return f"{self.root}/silver/current"

    @property
    def vintages(self) -> str:
        return f"{self.root}/silver/vintages"

    @property
    def withdrawn(self) -> str:
        return f"{self.root}/bronze/withdrawn"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/yearly_mean"

    @property
    def rejects(self) -> str:
        return f"{self.root}/landing/rejected_responses"

    @property
    def catalog(self) -> str:
        return f"{self.root}/silver/catalog"

    @staticmethod
    def fresh(spark: SparkSession, name: str, jdbc_url: str | None = None) -> "Layout":
        """New folders for one run, and the database at ``jdbc_url`` or else an embedded one."""
        root = run_folder(spark, name)
        return Layout(root=root, jdbc_url=jdbc_url or jdbc.embedded_url(root.rsplit("/", 1)[-1].replace("-", "_")))


# --- jobs ----------------------------------------------------------------------

def ingest(spark: SparkSession, responses: DataFrame, layout: Layout) -> DataFrame:
    """Land every record of accepted responses as CSV, then copy the landed rows to the database.

    The database copy reads the landed files, so nothing is decoded twice.
    A failed write fails the job.
    """
    write_csv(accepted_records(responses), layout.landing)
    landed = read_csv(spark, layout.landing, RECORD_SCHEMA)
    jdbc.write_jdbc(landed, layout.jdbc_url, layout.raw_table)
    return landed


def bronze(spark: SparkSession, raw: DataFrame, layout: Layout) -> DataFrame:
    """Bronze: landed rows as they are, every row and text value unchanged."""
    write_table(raw.select(*RAW_SCHEMA.fieldNames()), layout.bronze, layout.fmt)
    return read_table(spark, layout.bronze, layout.fmt)


def silver_job(spark: SparkSession, bronze_rows: DataFrame, layout: Layout) -> DataFrame:
    """Silver: Bronze rows with typed date and value; unparsable text becomes null.

    The write also records the table's profile (row count, null counts and
    extremes), computed while writing, as a one-row table beside it.
    """
    observed, observation = observe_profile(silver(bronze_rows))
    write_table(observed, layout.silver, layout.fmt)
    found = observation.get
    profile = spark.createDataFrame([[found.get(name) for name in PROFILE_SCHEMA.names]], PROFILE_SCHEMA)
    write_table(profile, layout.silver_profile, layout.fmt)
    return read_table(spark, layout.silver, layout.fmt)


def gold_job(spark: SparkSession, current_values: DataFrame, layout: Layout, num_files: int = 1) -> DataFrame:
    """Gold: yearly means of current values, written as ``num_files`` files.

    Means are computed in parallel; only the finished rows, one for each
    series and year, meet in the writing tasks.
    """
    gold = aggregates.yearly_means(current_values).select(*GOLD_COLUMNS)
    write_table(gold, layout.gold, layout.fmt, num_files=num_files)
    return read_table(spark, layout.gold, layout.fmt)


def serve(spark: SparkSession, gold: DataFrame, layout: Layout, preview_rows: int = 5) -> DataFrame:
    """Show a preview of Gold, then drop and recreate the serving table with it."""
    gold.orderBy(*GOLD_COLUMNS[:2]).show(preview_rows)
    jdbc.write_jdbc(gold, layout.jdbc_url, layout.serving_table)
    return jdbc.read_jdbc(spark, layout.jdbc_url, layout.serving_table)


def refresh_current(silver_rows: DataFrame, api_silver_rows: DataFrame) -> DataFrame:
    """Current values over typed landed rows and typed API records together.

    The latest time wins (landed_at for rows, requested_at for records); on
    equal times a record beats a row, then the greater response or batch id,
    then the greater position or line number.
    """
    rows = valid_rows(silver_rows).select(
        "series_code", "obs_date", "value",
        F.col("landed_at").alias("at"), F.lit(0).alias("source_rank"),
        F.col("batch_id").alias("source_id"), F.col("line_no").alias("source_pos"),
    )
    records = valid_rows(api_silver_rows).select(
        "series_code", "obs_date", "value",
        F.col("requested_at").alias("at"), F.lit(1).alias("source_rank"),
        F.col("response_id").alias("source_id"), F.col("position").alias("source_pos"),
    )
    return current.latest_per_key(
        rows.unionByName(records),
        current.KEY,
        ("at", "source_rank", "source_id", "source_pos"),
        ("value",),
    )


def api_silver_job(spark: SparkSession, records: DataFrame, layout: Layout) -> DataFrame:
    """API Silver: every landed API record with typed date and value."""
    typed = typed_records(records).select(
        "response_id", "position", "series_code", "requested_at", "obs_date", "value"
    )
    write_table(typed, layout.api_silver, layout.fmt)
    return read_table(spark, layout.api_silver, layout.fmt)


def full_refresh_job(spark: SparkSession, responses: DataFrame, raw: DataFrame, layout: Layout) -> DataFrame:
    """Land responses beside earlier landings, rebuild Bronze, Silver and Gold, serve Gold.

    Gold is computed from the Silver tables just written, so every row is
    typed once per run.
    """
    landed_records = ingest(spark, responses, layout)
    write_table(response_rejects(responses), layout.rejects, layout.fmt)
    bronze_rows = bronze(spark, raw, layout)
    silver_rows = silver_job(spark, bronze_rows, layout)
    api_rows = api_silver_job(spark, landed_records, layout)
    gold = gold_job(spark, refresh_current(silver_rows, api_rows), layout)
    serve(spark, gold, layout)
    return gold


#: Of several values for a key, the current one has the greatest of these columns.
CURRENT_ORDER = ("updated_at", "source_rank", "source_id", "source_pos")


def record_updates(records: DataFrame) -> DataFrame:
    """Valid API records, typed, with the columns of the current Silver table."""
    return valid_rows(typed_records(records)).select(
        "series_code", "obs_date", "value",
        F.col("requested_at").alias("updated_at"), F.lit("api").alias("origin"),
        F.lit(1).alias("source_rank"), F.col("response_id").alias("source_id"),
        F.col("position").alias("source_pos"), F.year("obs_date").alias("obs_year"),
    )


def upsert_silver(spark: SparkSession, records: DataFrame, layout: Layout) -> DataFrame:
    """Merge valid typed API records into the current Silver table by (series_code, obs_date).

    The newest ``updated_at`` wins; on equal times an API record beats a
    landing, then the greater source id, then the greater position.  Only
    the observation years the records touch are rewritten.
    """
    merge_latest(
        spark, layout.current, record_updates(records), current.KEY, CURRENT_ORDER, layout.fmt,
        partition_by=("obs_year",),
    )
    return read_table(spark, layout.current, layout.fmt)


def start_current_silver(spark: SparkSession, raw: DataFrame, layout: Layout) -> None:
    """Write the current Silver table from landed rows, tagged with origin 'landing'.

    The table is partitioned by observation year, so that an upsert of recent
    values rewrites only the recent years.
    """
    start = current.current_from_raw(raw).select(
        "series_code", "obs_date", "value",
        F.col("landed_at").alias("updated_at"), F.lit("landing").alias("origin"),
        F.lit(0).alias("source_rank"), F.col("batch_id").alias("source_id"),
        F.col("line_no").alias("source_pos"), F.year("obs_date").alias("obs_year"),
    )
    write_table(start, layout.current, layout.fmt, partition_by=("obs_year",))


# --- queries over an input folder -------------------------------------------

def ingest_landing(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """Decode accepted API responses into records, landed as CSV and copied to a database table."""
    layout = Layout.fresh(spark, "ingest", jdbc_url)
    return ingest(spark, read_input(spark, folder, "api_responses"), layout)


def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw observation rows as the Bronze table, unchanged."""
    layout = Layout.fresh(spark, "bronze")
    return bronze(spark, read_input(spark, folder, "raw_observations"), layout)


BRONZE_LAYER_SQL = "SELECT series_code, data, valor, batch_id, line_no, landed_at, source_file FROM raw_observations"


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Type the Bronze rows into the Silver table, keeping every row."""
    layout = Layout.fresh(spark, "silver")
    bronze_rows = bronze(spark, read_input(spark, folder, "raw_observations"), layout)
    return silver_job(spark, bronze_rows, layout)


SILVER_LAYER_SQL = f"""
SELECT series_code, obs_date, value, batch_id, line_no, landed_at FROM ({TYPED_OBSERVATIONS_SQL}) t
"""


def gold_yearly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Gold table: mean of each series' current values per calendar year."""
    layout = Layout.fresh(spark, "gold")
    raw = read_input(spark, folder, "raw_observations")
    return gold_job(spark, current.current_from_raw(raw), layout)


GOLD_YEARLY_MEAN_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
FROM ({CURRENT_OBSERVATIONS_SQL}) c
GROUP BY ALL
"""


def serve_gold(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """Load Gold yearly means into a JDBC serving table after a preview; return the table."""
    layout = Layout.fresh(spark, "serve", jdbc_url)
    raw = read_input(spark, folder, "raw_observations")
    gold = gold_job(spark, current.current_from_raw(raw), layout)
    return serve(spark, gold, layout)


SERVE_GOLD_SQL = GOLD_YEARLY_MEAN_SQL


def full_refresh(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """Whole chain over API responses and earlier landings; returns the rebuilt Gold table."""
    layout = Layout.fresh(spark, "refresh", jdbc_url)
    return full_refresh_job(
        spark,
        read_input(spark, folder, "api_responses"),
        read_input(spark, folder, "raw_observations"),
        layout,
    )


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current Silver observations from landings, with accepted API records merged in by key."""
    layout = Layout.fresh(spark, "upsert")
    start_current_silver(spark, read_input(spark, folder, "raw_observations"), layout)
    records = accepted_records(read_input(spark, folder, "api_responses"))
    merged = upsert_silver(spark, records, layout)
    return merged.select("series_code", "obs_date", "value", "updated_at", "origin")


def api_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed API record with typed date and value, written as the API Silver table."""
    layout = Layout.fresh(spark, "api_silver")
    return api_silver_job(spark, accepted_records(read_input(spark, folder, "api_responses")), layout)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw observation rows as CSV with a header and read them back unchanged."""
    layout = Layout.fresh(spark, "csv")
    write_csv(read_input(spark, folder, "raw_observations").select(*RAW_SCHEMA.fieldNames()), layout.bronze)
    return read_csv(spark, layout.bronze, RAW_SCHEMA)


CSV_ROUND_TRIP_SQL = BRONZE_LAYER_SQL


def catalog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned series catalog, written as a table."""
    layout = Layout.fresh(spark, "catalog")
    write_table(clean_catalog(read_input(spark, folder, "series_catalog")), layout.catalog, layout.fmt)
    return read_table(spark, layout.catalog, layout.fmt)



API_SILVER_SQL = f"""
SELECT response_id, position, series_code, requested_at,
       {day_first_date_sql('data')} AS obs_date, {value_sql('valor')} AS value
FROM ({ACCEPTED_RECORDS_SQL}) r
"""

# Landed rows and API records as candidates for the current value of a key:
# latest time, then records before rows, then greater id, then greater position.
_CANDIDATES_SQL = f"""
SELECT series_code, obs_date, value, landed_at AS candidate_at, 0 AS source_rank, batch_id AS source_id,
       line_no AS source_pos, 'landing' AS origin FROM ({VALID_OBSERVATIONS_SQL}) r
UNION ALL
SELECT series_code, obs_date, value, requested_at, 1, response_id, position, 'api' FROM ({VALID_API_RECORDS_SQL}) a
"""

CURRENT_CANDIDATES_SQL = f"""
SELECT * FROM ({_CANDIDATES_SQL}) c
QUALIFY row_number() OVER (PARTITION BY series_code, obs_date
                           ORDER BY candidate_at DESC, source_rank DESC, source_id DESC, source_pos DESC) = 1
"""

FULL_REFRESH_SQL = f"""
SELECT series_code, CAST(year(obs_date) AS INTEGER) AS ano,
       {exact_mean_sql('value')} AS media_valor, count(value) AS n_obs
FROM ({CURRENT_CANDIDATES_SQL}) c
GROUP BY ALL
"""

SILVER_UPSERT_SQL = f"""
SELECT series_code, obs_date, value, candidate_at AS updated_at, origin FROM ({CURRENT_CANDIDATES_SQL}) c
"""
