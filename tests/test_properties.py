"""Properties: formatting and parsing invert each other; results ignore partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.functions import day_first_date, format_day_first
from obsflow.operators import current
from tests.helpers import rows_of


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)), min_size=1, max_size=50))
def test_day_first_format_round_trip(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    back = df.select(day_first_date(format_day_first("d")).alias("d"))
    assert [r.d for r in back.collect()] == dates


def test_current_values_ignore_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_observations.parquet")
    one = rows_of(current.current_from_raw(raw.repartition(1), with_count=True))
    many = rows_of(current.current_from_raw(raw.repartition(7, "batch_id"), with_count=True))
    assert one == many


def test_classic_yearly_mean_shuffles_once(spark, data_dir):
    from obsflow.plans import observations

    df = observations.yearly_mean(spark, f"{data_dir}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
