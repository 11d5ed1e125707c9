"""Cleaning, current values and metrics on small hand-built series."""

import datetime as dt

import pytest

from obsflow.operators import aggregates, cleaning, current, windows
from tests.helpers import assert_same_rows, rows_of

D = dt.date
INF = float("inf")

CLEANING_ROWS = [
    ("a", D(2021, 1, 4), 1.0),
    ("a", D(2021, 1, 4), 1.0),
    ("a", D(2021, 1, 5), 2.0),
    ("a", D(2021, 1, 5), 3.0),
    ("a", None, 4.0),
    ("a", D(2021, 1, 6), None),
    ("a", D(2021, 1, 6), 5.0),
    ("a", D(2021, 1, 7), INF),
    ("b", D(2021, 1, 5), 9.0),
]


@pytest.fixture
def cleaning_input(spark):
    return spark.createDataFrame(CLEANING_ROWS, "series_id string, obs_date date, value double")


def test_drop_missing_keeps_infinity(cleaning_input):
    kept = cleaning.drop_missing(cleaning_input)
    assert kept.count() == 7
    assert kept.where("value = double('inf')").count() == 1


def test_consistent_and_rejected(cleaning_input):
    kept = cleaning.consistent_rows(cleaning_input, keys=("series_id",))
    assert sorted(rows_of(kept)) == [("a", D(2021, 1, 4), 1.0), ("a", D(2021, 1, 6), 5.0), ("b", D(2021, 1, 5), 9.0)]
    rejected = cleaning.rejected_rows(cleaning_input, keys=("series_id",))
    reasons = sorted((r.obs_date, r.value, r.reason) for r in rejected.collect() if r.obs_date is not None)
    assert reasons == [
        (D(2021, 1, 5), 2.0, "conflict"),
        (D(2021, 1, 5), 3.0, "conflict"),
        (D(2021, 1, 6), None, "bad_value"),
        (D(2021, 1, 7), INF, "bad_value"),
    ]
    assert rejected.where("obs_date IS NULL AND reason = 'bad_date'").count() == 1


def test_standardize_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Valor` int, `valor` int")
    with pytest.raises(ValueError):
        cleaning.standardize_names(df)
    renamed = cleaning.standardize_names(spark.createDataFrame([(1,)], "` Data ` int"))
    assert renamed.columns == ["data"]


def test_current_value_tie_breaks(spark):
    t0 = dt.datetime(2026, 1, 1, 7, 0)
    t1 = dt.datetime(2026, 1, 2, 7, 0)
    rows = [
        (1, "05/01/2021", "1.0", 10, 2, t0),
        (1, "05/01/2021", "2.0", 11, 2, t1),
        (1, "05/01/2021", "3.0", 12, 2, t1),
        (1, "05/01/2021", "4.0", 12, 3, t1),
        (1, "05/01/2021", "NaN", 13, 2, dt.datetime(2026, 1, 3)),
        (1, "06/01/2021", "7.0", 10, 3, t0),
        (1, "06/01/2021", "7.0", 10, 3, t0),
    ]
    raw = spark.createDataFrame(rows, "series_code long, data string, valor string, batch_id long, line_no int, landed_at timestamp")
    got = {(r.obs_date, r.value, r.batch_id, r.n_valid) for r in current.current_from_raw(raw, with_count=True).collect()}
    assert got == {(D(2021, 1, 5), 4.0, 12, 4), (D(2021, 1, 6), 7.0, 10, 2)}


SERIES = [
    ("a", D(2020, 12, 30), 1.0),
    ("a", D(2020, 12, 31), 2.0),
    ("a", D(2021, 1, 4), 4.0),
    ("a", D(2021, 1, 5), 0.0),
    ("a", D(2021, 2, 1), 5.0),
    ("b", D(2020, 12, 31), 10.0),
    ("b", D(2021, 1, 4), None),
    ("b", D(2021, 1, 5), 20.0),
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame(SERIES, "series_code string, obs_date date, value double")


def test_variation(series):
    got = windows.variation(series, "obs_date", "value").select("series_code", "obs_date", "change", "pct_change")
    assert_same_rows(
        rows_of(got),
        [
            ("a", D(2020, 12, 30), None, None),
            ("a", D(2020, 12, 31), 1.0, 100.0),
            ("a", D(2021, 1, 4), 2.0, 100.0),
            ("a", D(2021, 1, 5), -4.0, -100.0),
            ("a", D(2021, 2, 1), 5.0, None),
            ("b", D(2020, 12, 31), None, None),
            ("b", D(2021, 1, 4), None, None),
            ("b", D(2021, 1, 5), None, None),
        ],
    )


def test_moving_means(series):
    rows3 = windows.moving_mean(series, 3, "rows").select("series_code", "obs_date", "moving_mean")
    days3 = windows.moving_mean(series, 3, "days").select("series_code", "obs_date", "moving_mean")
    assert [r[2] for r in sorted(rows_of(rows3))] == pytest.approx([1.0, 1.5, 7 / 3, 2.0, 3.0, 10.0, 10.0, 15.0])
    got = [r[2] for r in sorted(rows_of(days3))]
    assert got[:5] == pytest.approx([1.0, 1.5, 4.0, 2.0, 5.0])
    assert got[5] == 10.0 and got[6] is None and got[7] == 20.0


def test_yearly_and_monthly_means(series):
    yearly = aggregates.yearly_means(series).select("series_code", "ano", "media_valor")
    assert_same_rows(rows_of(yearly), [("a", 2020, 1.5), ("a", 2021, 3.0), ("b", 2020, 10.0), ("b", 2021, 20.0)])
    monthly = aggregates.period_means(series, "month").select("series_code", "period_start", "media_valor")
    assert_same_rows(
        rows_of(monthly),
        [
            ("a", D(2020, 12, 1), 1.5),
            ("a", D(2021, 1, 1), 2.0),
            ("a", D(2021, 2, 1), 5.0),
            ("b", D(2020, 12, 1), 10.0),
            ("b", D(2021, 1, 1), 20.0),
        ],
    )


def test_exact_mean_nan_null_and_infinity(spark):
    rows = [("n", 1.0), ("n", float("nan")), ("z", None), ("i", INF), ("i", 1.0), ("j", INF), ("j", -INF), ("e", 0.1), ("e", 0.2), ("e", -0.3)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(aggregates.exact_mean("v").alias("m")).collect()}
    assert got["n"] != got["n"] and got["j"] != got["j"]
    assert got["z"] is None and got["i"] == INF
    assert got["e"] == 0.0


def test_mean_does_not_depend_on_partitioning(spark):
    values = [(i % 3, (i * 7919 % 1000) / 7.0) for i in range(3000)]
    df = spark.createDataFrame(values, "k int, v double")
    one = {r.k: r.m for r in df.repartition(1).groupBy("k").agg(aggregates.exact_mean("v").alias("m")).collect()}
    many = {r.k: r.m for r in df.repartition(13).groupBy("k").agg(aggregates.exact_mean("v").alias("m")).collect()}
    assert one == many


def test_compound_rates_match_the_product(spark):
    import math

    days = [D(2024, 1, d) for d in (2, 3, 4, 5, 8, 9)] + [D(2024, 2, 1), D(2024, 2, 2)]
    rates = [0.05, 0.0502, 0.049, 0.0, -0.01, 0.05, 1.5, -100.0]
    rows = [(1, d, r) for d, r in zip(days, rates)]
    df = spark.createDataFrame(rows, "series_code long, obs_date date, value double")
    got = {r.period_start: r.compound_rate_pct for r in aggregates.compound_rates(df).collect()}
    expected = 100 * (math.prod(1 + r / 100 for r in rates[:6]) - 1)
    assert got[D(2024, 1, 1)] == pytest.approx(expected, rel=1e-12)
    assert got[D(2024, 2, 1)] == -100


def test_means_keep_tiny_values(spark):
    cases = {"tiny": [4e-19, 2e-19], "small": [1.234568e-15, 1.234568e-15], "zero": [0.1, 0.2, -0.3], "huge": [1e300, 3e300]}
    df = spark.createDataFrame([(k, v) for k, values in cases.items() for v in values], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(aggregates.exact_mean("v").alias("m")).collect()}
    assert got["zero"] == 0
    for k, expected in (("tiny", 3e-19), ("small", 1.234568e-15), ("huge", 2e300)):
        assert got[k] == pytest.approx(expected, rel=1e-12, abs=0)
