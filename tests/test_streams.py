"""Streams resume after a stop and end with the batch result, whatever the arrival order."""

import datetime as dt
import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from obsflow.sources.api import accepted_records
from obsflow.sources.tables import read_input
from obsflow.streaming import state, streams
from obsflow.streaming.sinks import KeyedTableSink
from tests.helpers import assert_same_rows, duckdb_rows, rows_of


def _split(table_path: str, out_dir: str, parts: int, order: str, reverse: bool) -> list[str]:
    """Write a table as ``parts`` files ordered by ``order``; return their paths in arrival order."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(out_dir, f"part-{k:04d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths[::-1] if reverse else paths


def _run_in_two_starts(spark, tmp_path, table_path, order, job, reverse=False):
    staged = tmp_path / "staged"
    incoming = tmp_path / "incoming"
    staged.mkdir()
    incoming.mkdir()
    files = _split(table_path, str(staged), 4, order, reverse)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    streams.prefer_rocksdb_state(spark)
    for step, batch in enumerate((files[:2], files[2:])):
        for i, path in enumerate(batch):
            target = incoming / f"arrival-{step}-{i}.parquet"
            os.link(path, target)
            os.utime(target, (1_000_000 + 10 * step + i,) * 2)
        source = streams.read_stream(spark, str(incoming), max_files_per_trigger=1)
        job(source, sink, checkpoint, available_now=True).awaitTermination()
    return sink


@pytest.mark.parametrize("reverse", [False, True])
def test_landing_stream(spark, data_dir, tmp_path, reverse):
    folder = f"{data_dir}/odd"
    sink = _run_in_two_starts(spark, tmp_path, f"{folder}/api_responses.parquet", "requested_at",
                              streams.landing_stream, reverse)
    expected = accepted_records(read_input(spark, folder, "api_responses"))
    assert_same_rows(rows_of(spark.read.parquet(sink)), rows_of(expected))


def test_bronze_stream(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    sink = _run_in_two_starts(spark, tmp_path, f"{folder}/raw_observations.parquet", "landed_at",
                              streams.bronze_stream)
    assert_same_rows(rows_of(spark.read.parquet(sink)), rows_of(read_input(spark, folder, "raw_observations")))


def test_bronze_takes_small_files_together(spark, tmp_path):
    """Many small files need few micro-batches, and each row comes once."""
    table = tmp_path / "raw_observations.parquet"
    spark.range(0, 12, 1, 12).selectExpr("id AS series_code", "'1.0' AS valor").write.parquet(str(table))
    got = streams.bronze_stream_query(spark, str(tmp_path))
    assert sorted(r.series_code for r in got.collect()) == list(range(12))
    commits = os.path.join(os.path.dirname(got.inputFiles()[0].removeprefix("file://")), "_spark_metadata")
    assert [f for f in os.listdir(commits) if f.isdigit()] == ["0"]


@pytest.mark.parametrize("reverse", [False, True])
def test_current_values_stream(spark, data_dir, tmp_path, reverse):
    folder = f"{data_dir}/odd"
    sink = _run_in_two_starts(spark, tmp_path, f"{folder}/api_responses.parquet", "requested_at",
                              streams.current_values_stream, reverse)
    got = streams.read_current_values(spark, sink).select("series_code", "obs_date", "value", "updated_at")
    _, expected = duckdb_rows(folder, streams.CURRENT_API_VALUES_STREAM_SQL)
    assert_same_rows(rows_of(got), expected)


@pytest.mark.parametrize("reverse", [False, True])
def test_yearly_mean_stream(spark, data_dir, tmp_path, reverse):
    folder = f"{data_dir}/odd"
    sink = _run_in_two_starts(spark, tmp_path, f"{folder}/api_responses.parquet", "requested_at",
                              streams.yearly_mean_stream, reverse)
    _, expected = duckdb_rows(folder, streams.YEARLY_MEAN_OF_API_VALUES_SQL)
    assert_same_rows(rows_of(streams.read_yearly_means(spark, sink)), expected)


@pytest.mark.parametrize("reverse", [False, True])
def test_revision_alert_stream(spark, data_dir, tmp_path, reverse):
    folder = f"{data_dir}/odd"
    sink = _run_in_two_starts(spark, tmp_path, f"{folder}/api_responses.parquet", "requested_at",
                              streams.revision_alert_stream, reverse)
    _, expected = duckdb_rows(folder, streams.REVISION_ALERTS_SQL)
    assert_same_rows(rows_of(streams.read_alerts(spark, sink)), expected)


def test_alert_table_makes_no_python_call_per_observation(spark, data_dir, tmp_path, monkeypatch):
    """The job's own table and the stream of changes hold the same alerts."""
    source = f"{data_dir}/odd/api_responses.parquet"
    streams.prefer_rocksdb_state(spark)
    table = KeyedTableSink(str(tmp_path / "changes"), ("response_id", "position"))
    writer = streams.revision_changes(streams.read_stream(spark, source)).writeStream.outputMode("update")
    options = {"checkpointLocation": str(tmp_path / "state")}
    writer.foreachBatch(table).options(**options).trigger(availableNow=True).start().awaitTermination()
    expected = rows_of(streams.read_alerts(spark, table.path))

    monkeypatch.setattr(state, "update_revision_alerts", None)
    got = rows_of(streams.revision_alert_stream_query(spark, f"{data_dir}/odd"))
    assert len(got) > 0
    assert_same_rows(got, expected)


def test_revision_alerts_late_record_cancels_alert():
    """A late record between two values moves the alert to itself."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    held, key = State(), (7, dt.date(2025, 1, 1))

    def arrive(*records):
        batch = pd.DataFrame(records, columns=["requested_micros", "response_id", "position", "value"])
        changes = list(state.update_revision_alerts(key, iter([batch]), held))
        return [r for c in changes for r in zip(c.response_id, c.old_value, c.new_value, c.is_alert)]

    assert arrive((10, 1, 1, 1.0), (30, 3, 1, 2.0)) == [(3, 1.0, 2.0, True)]
    assert arrive((10, 1, 1, 1.0)) == []
    assert [(r[0], r[3]) for r in arrive((20, 2, 1, 2.0))] == [(2, True), (3, False)]


@pytest.mark.parametrize("job,read", [
    (streams.current_values_stream, streams.read_current_values),
    (streams.yearly_mean_stream, streams.read_yearly_means),
    (streams.revision_alert_stream, streams.read_alerts),
])
def test_a_new_checkpoint_goes_on_with_an_old_table(spark, data_dir, tmp_path, job, read):
    """Earlier responses were read by a stream whose checkpoint is lost; a new one reads all again."""
    streams.prefer_rocksdb_state(spark)
    source, sink = f"{data_dir}/odd/api_responses.parquet", str(tmp_path / "sink")
    once = None
    for checkpoint in ("first", "second"):
        job(streams.read_stream(spark, source), sink, str(tmp_path / checkpoint)).awaitTermination()
        rows = rows_of(read(spark, sink))
        assert once in (None, rows)
        once = rows
    keys = [r[:2] if read is not streams.read_alerts else r[4:6] for r in once]
    assert len(keys) == len(set(keys)) > 0
