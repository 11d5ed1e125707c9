"""Physical plans: pruned scans, shuffles only where needed, no Python on the hot path."""

import re

import pytest

from obsflow.plans import catalog, observations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_current_values_scan_is_pruned(spark, folder):
    plan = _plan(observations.current_observations(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert schemas and all("source_file" not in s for s in schemas)


def test_gold_shuffles_twice_with_partial_aggregation(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_observations.parquet")
    from obsflow.operators import aggregates, current

    gold = aggregates.yearly_means(current.current_from_raw(raw))
    plan = _final_plan(gold)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan and "partial_count" in plan


def test_raw_observation_queries_stay_in_the_jvm(spark, folder):
    for query in (observations.monthly_mean, observations.moving_mean_days, observations.rejected_rows,
                  observations.revision_summary, catalog.stale_series):
        plan = _plan(query(spark, folder))
        assert "EvalPython" not in plan, query.__name__


def test_profile_scans_once(spark, folder):
    plan = _plan(observations.table_profile(spark, folder))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_windows_partition_by_series(spark, folder):
    plan = _final_plan(observations.daily_variation(spark, folder))
    assert re.search(r"Window \[.*partitionBy|Window \[", plan)
    assert "hashpartitioning(series_code" in plan


def test_repeated_lines_are_found_without_sorting_texts(spark, folder):
    """Only numbers are sorted line by line; texts are first reduced to one row per file."""
    plan = _plan(observations.duplicate_landings(spark, folder))
    sorts = re.findall(r"Sort \[(.*)", plan)
    assert sorts and not any("source_file" in s for s in sorts)
    assert re.search(r"HashAggregate\(keys=\[batch_id[^]]*source_file", plan)
