"""Round trips through CSV, Parquet and JDBC, and keyed merges."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from obsflow.plans import layers
from obsflow.sources import jdbc
from obsflow.sources.tables import merge_latest, read_csv, read_table, write_csv, write_table
from tests.helpers import rows_of

# Made-up landed lines with awkward text: commas, quotes, accents, padding,
# an empty field, a null and a long multi-line message.
AWKWARD = [
    (101, "01/02/2020", "1,5", 1, 2, dt.datetime(2026, 1, 1, 7, 0, 0, 123456), 'landing/a "quoted", file.csv'),
    (101, " 02/02/2020", "  0.76 ", 1, 3, dt.datetime(2026, 1, 1, 7, 0, 0, 123456), "landing/açúcar.csv"),
    (102, "", None, 2, 2, dt.datetime(2026, 1, 2, 23, 59, 59, 999999), "landing/b.csv"),
    (102, None, "", 2, 3, dt.datetime(2026, 1, 2, 23, 59, 59, 999999), "landing/b.csv"),
    (103, "03/02/2020", "ERRO: valor indisponível;\nconsulte \"o\" suporte " * 20, 3, 2,
     dt.datetime(2025, 6, 1, 0, 0, 0, 1), "landing/c.csv"),
    (104, "\\N", "null", 4, 2, None, '""'),
]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, layers.RAW_SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, layers.RAW_SCHEMA)
    assert rows_of(back) == rows_of(df)


def test_csv_refuses_a_single_column(spark, tmp_path):
    with pytest.raises(ValueError):
        write_csv(spark.range(2), str(tmp_path / "csv"))


def test_csv_write_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(AWKWARD, layers.RAW_SCHEMA), path)
    write_csv(spark.createDataFrame(AWKWARD[:1], layers.RAW_SCHEMA), path)
    assert read_csv(spark, path, layers.RAW_SCHEMA).count() == 1


def test_csv_of_many_rows_is_several_files(spark, tmp_path):
    """Files can't be split by readers, so none may grow with the table."""
    path = str(tmp_path / "many")
    write_csv(spark.range(0, 1_100_000, 1, 1).selectExpr("id", "'a' AS text"), path)
    back = read_csv(spark, path, "id long, text string")
    assert len(back.inputFiles()) == 3
    assert back.count() == 1_100_000


def test_csv_without_schema_reads_text(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(AWKWARD, layers.RAW_SCHEMA), path)
    back = read_csv(spark, path)
    assert {f.dataType.simpleString() for f in back.schema.fields} == {"string"}


def test_table_overwrite_and_single_file(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(100), path, num_files=1)
    table = read_table(spark, path)
    assert table.count() == 100
    assert table.select("_metadata.file_path").distinct().count() == 1
    write_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3


def test_table_refuses_to_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(10), path)
    with pytest.raises(ValueError):
        write_table(read_table(spark, path), path)


def test_jdbc_overwrite_replaces_rows(spark):
    url = jdbc.embedded_url(f"test_{uuid.uuid4().hex}")
    first = spark.createDataFrame([(1, 2020, 1.5, 3), (2, 2021, None, 1)], "series_code long, ano int, media_valor double, n_obs long")
    jdbc.write_jdbc(first, url, "gold")
    jdbc.write_jdbc(first.limit(1).where("series_code = 1"), url, "gold")
    back = jdbc.read_jdbc(spark, url, "gold")
    assert back.columns == ["series_code", "ano", "media_valor", "n_obs"]
    assert rows_of(back) == [(1, 2020, 1.5, 3)]


def test_merge_latest_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "current")
    schema = "k long, at long, v double"
    write_table(spark.createDataFrame([(1, 5, 1.0), (2, 5, 2.0)], schema), path)
    updates = spark.createDataFrame([(1, 6, 10.0), (2, 4, 20.0), (3, 1, 30.0)], schema)
    merge_latest(spark, path, updates, ("k",), ("at",))
    once = rows_of(read_table(spark, path))
    merge_latest(spark, path, updates, ("k",), ("at",))
    assert rows_of(read_table(spark, path)) == once == [(1, 6, 10.0), (2, 5, 2.0), (3, 1, 30.0)]


def test_silver_upsert_rerun_leaves_table_unchanged(spark, data_dir):
    from obsflow.sources.api import accepted_records
    from obsflow.sources.tables import read_input

    folder = f"{data_dir}/odd"
    layout = layers.Layout.fresh(spark, "upsert_test")
    layers.start_current_silver(spark, read_input(spark, folder, "raw_observations"), layout)
    records = accepted_records(read_input(spark, folder, "api_responses"))
    once = rows_of(layers.upsert_silver(spark, records, layout))
    twice = rows_of(layers.upsert_silver(spark, records, layout))
    assert once == twice
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_full_refresh_writes_every_layer(spark, data_dir):
    from obsflow.sources.tables import read_input

    folder = f"{data_dir}/sf0.001"
    layout = layers.Layout.fresh(spark, "refresh_test")
    gold = layers.full_refresh_job(
        spark, read_input(spark, folder, "api_responses"), read_input(spark, folder, "raw_observations"), layout
    )
    raw = read_input(spark, folder, "raw_observations")
    assert read_table(spark, layout.bronze).count() == raw.count()
    assert read_table(spark, layout.silver).count() == raw.count()
    assert read_table(spark, layout.silver_profile).first()["row_count"] == raw.count()
    assert read_table(spark, layout.gold).select("_metadata.file_path").distinct().count() == 1
    assert read_table(spark, layout.rejects).count() > 0
    landed = read_csv(spark, layout.landing, layers.RECORD_SCHEMA)
    assert jdbc.read_jdbc(spark, layout.jdbc_url, layout.raw_table).count() == landed.count()
    served = jdbc.read_jdbc(spark, layout.jdbc_url, layout.serving_table)
    assert rows_of(served) == rows_of(gold)


@pytest.mark.parametrize(("data", "valor"), [(None, None), ("02/01/2024", "x"), ("x", "1.5")])
def test_silver_of_bad_rows_keeps_a_profile(spark, data_dir, data, valor):
    from obsflow.sources.tables import read_input

    raw = read_input(spark, f"{data_dir}/sf0.001", "raw_observations")
    rows = raw.limit(0 if data is None else 2).withColumns({"data": F.lit(data), "valor": F.lit(valor)})
    layout = layers.Layout.fresh(spark, "bad_rows")
    assert layers.silver_job(spark, rows, layout).count() == rows.count()
    assert read_table(spark, layout.silver_profile).count() == 1


def test_csv_schema_inference_is_opt_in(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame([(1, "0.5"), (2, "1.5")], "k long, v string"), path)
    inferred = read_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes) == {"k": "int", "v": "double"}


def test_records_from_response_files(spark, tmp_path):
    from obsflow.sources.api import records_from_files

    # Made-up landed bodies: one good array, one error object.
    (tmp_path / "a.json").write_text('[{"data": "01/02/2024", "valor": 1.50}, {"data": "02/02/2024", "valor": "2"}]')
    (tmp_path / "b.json").write_text('{"error": "unknown series"}')
    rows = sorted((r.position, r.data, r.valor) for r in records_from_files(spark, str(tmp_path)).collect())
    assert rows == [(1, "01/02/2024", "1.50"), (2, "02/02/2024", "2")]


def test_merge_latest_rewrites_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "current")
    schema = "k long, at long, v double, part int"
    write_table(spark.createDataFrame([(1, 5, 1.0, 2020), (2, 5, 2.0, 2021)], schema), path, partition_by=("part",))
    untouched = sorted(p.name for p in (tmp_path / "current" / "part=2020").iterdir())
    updates = spark.createDataFrame([(2, 6, 20.0, 2021), (3, 1, 30.0, 2022)], schema)
    merge_latest(spark, path, updates, ("k",), ("at",), partition_by=("part",))
    merge_latest(spark, path, updates, ("k",), ("at",), partition_by=("part",))
    assert sorted(p.name for p in (tmp_path / "current" / "part=2020").iterdir()) == untouched
    got = rows_of(read_table(spark, path).select("k", "at", "v", "part"))
    assert got == [(1, 5, 1.0, 2020), (2, 6, 20.0, 2021), (3, 1, 30.0, 2022)]


def test_ingest_keeps_number_text_in_csv_and_database(spark):
    t = dt.datetime(2026, 3, 1, 8, 0, 0, 250000)
    # Made-up landed responses: numbers as written, a copy, an error object and a timeout.
    responses = spark.createDataFrame(
        [
            (7, 11, t, 1, "u", "01/02/2024", "03/02/2024", 200,
             '[{"data":"01/02/2024","valor":5.253100e-02},{"data":"02/02/2024","valor":-0},{"data":"03/02/2024"}]'),
            (7, 11, t, 1, "u", "01/02/2024", "03/02/2024", 200,
             '[{"data":"01/02/2024","valor":5.253100e-02},{"data":"02/02/2024","valor":-0},{"data":"03/02/2024"}]'),
            (8, 12, t, 1, "u", "01/02/2024", "03/02/2024", 200, '{"error": "x"}'),
            (9, 13, t, 1, "u", "01/02/2024", "03/02/2024", None, None),
        ],
        "response_id long, series_code long, requested_at timestamp, attempt int, url string, "
        "date_from string, date_to string, http_status int, body string",
    )
    layout = layers.Layout.fresh(spark, "ingest_test")
    landed = layers.ingest(spark, responses, layout)
    expected = [
        (7, 11, t, 1, "01/02/2024", "5.253100e-02"),
        (7, 11, t, 2, "02/02/2024", "-0"),
        (7, 11, t, 3, "03/02/2024", None),
    ]
    assert rows_of(landed) == expected
    copied = jdbc.read_jdbc(spark, layout.jdbc_url, layout.raw_table)
    assert rows_of(copied.select(*layers.RECORD_SCHEMA.fieldNames())) == expected


def test_upsert_reads_only_the_partitions_it_touches(spark, tmp_path):
    from obsflow.sources.tables import among

    path = str(tmp_path / "current")
    rows = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "k long, part int")
    write_table(rows, path, partition_by=("part",))
    for values, expected in (([2021], [2]), ([2020, None], [1, 3]), ([], [])):
        updates = spark.createDataFrame([(v,) for v in values], "part int")
        kept = read_table(spark, path).where(among(updates, "part"))
        assert sorted(r.k for r in kept.collect()) == expected
    pruned = read_table(spark, path).where(among(spark.createDataFrame([(2021,)], "part int"), "part"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "2021" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_half_a_surrogate_pair_is_replaced(spark):
    from obsflow.functions import decode_records

    # Made-up body with an escape that names no character.
    bodies = spark.createDataFrame([('[{"data":"\\ud800","valor":["\\udc00"]},{"data":"\\ud83d\\ude00"}]',)], "body string")
    (row,) = bodies.select(decode_records("body").alias("r")).collect()
    assert [tuple(r) for r in row.r] == [("\ufffd", '["\ufffd"]'), ("\U0001f600", None)]


def test_decoding_keeps_few_bodies_as_python_objects(spark, monkeypatch):
    """Decoded records of a batch wait as Arrow data, not as Python objects of many times that size."""
    import gc

    import pyarrow as pa

    from obsflow.functions import json_records

    class Record(dict):
        """A dictionary whose instances can be counted."""

    decode = json_records.decode_body
    alive = []

    def counted(body):
        alive.append(sum(isinstance(o, Record) for o in gc.get_objects()) if len(alive) % 100 == 99 else 0)
        return [Record(r) for r in decode(body)]

    monkeypatch.setattr(json_records, "decode_body", counted)
    bodies = pa.array(['[{"data": "01/02/2025", "valor": "1.50"}]'] * 1_000)
    records = json_records.decode_records.func(bodies)
    assert len(records) == 1_000 and records[999].as_py() == [{"data": "01/02/2025", "valor": "1.50"}]
    assert len(alive) == 1_000 and max(alive) < 100
