"""Series analyses on small invented series, with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from obsflow.operators import gaps, revisions, windows

D = dt.date


def current(spark, rows):
    return spark.createDataFrame(rows, "series_code long, obs_date date, value double")


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def months(code, first, values):
    """One value per month from ``first`` (year, month) on; None leaves the month out."""
    start = first[0] * 12 + first[1] - 1
    return [(code, D((start + i) // 12, (start + i) % 12 + 1, 1), v) for i, v in enumerate(values) if v is not None]


@pytest.fixture
def landings(spark):
    def at(day):
        return dt.datetime(2026, 1, day, 12)

    rows = [
        (1, D(2025, 1, 2), 5.0, at(1), 1, 2), (1, D(2025, 1, 2), 5.0, at(2), 2, 2),  # known already
        (1, D(2025, 1, 2), 7.0, at(3), 3, 2), (1, D(2025, 1, 2), 6.0, at(3), 3, 9),  # one landing, the later line wins
        (1, D(2025, 1, 2), 6.5, at(4), 5, 2), (1, D(2025, 1, 2), 5.0, at(4), 6, 2),  # equal times, the greater batch wins
        (1, D(2025, 1, 2), 5.0, at(4), 6, 2), (1, D(2025, 1, 2), float("nan"), at(5), 7, 2),  # repeated, invalid
        (1, D(2025, 1, 3), 0.0, at(1), 1, 3), (1, D(2025, 1, 3), -0.0, at(2), 2, 3), (1, None, 1.0, at(2), 2, 4),
    ]
    return spark.createDataFrame(
        rows, "series_code long, obs_date date, value double, landed_at timestamp, batch_id long, line_no int"
    )


def test_spans_of_known_values(landings):
    spans = revisions.value_spans(landings)
    rows = found(spans, F.dayofmonth("obs_date"), F.dayofmonth("known_from"), F.dayofmonth("known_to"), "value")
    assert rows == [(2, 1, 3, 5.0), (2, 3, 4, 6.0), (2, 4, None, 5.0), (3, 1, None, 0.0)]
    state = revisions.known_at(spans, F.lit(dt.datetime(2026, 1, 3, 12)))
    assert found(state, F.dayofmonth("obs_date"), "value") == [(2, 6.0), (3, 0.0)]


def test_runs_of_equal_values(spark):
    values = [5.0, 5.0, 6.0, 5.0, 5.0, 5.0]
    rows = [(1, D(2025, 1, 1 + 3 * i), v) for i, v in enumerate(values)] + [(2, D(2025, 1, 1), 9.0)]
    assert found(windows.constant_runs(current(spark, rows)), "series_code", F.dayofmonth("start_date"), F.dayofmonth("end_date"), "value", "n_obs", "change") == [
        (1, 1, 4, 5.0, 2, None), (1, 7, 7, 6.0, 1, 1.0), (1, 10, 16, 5.0, 3, -1.0), (2, 1, 1, 9.0, 1, None)
    ]


def test_suspect_values(spark):
    # Changes of 1, 1, 1, 20, 21, 1, 1, 50: the typical one is 1.  The last value is never suspect, nor is a lasting step.
    values = [10.0, 11.0, 12.0, 13.0, 33.0, 12.0, 11.0, 12.0, 62.0]
    rows = [(1, D(2025, 1, 1 + i), v) for i, v in enumerate(values)]
    rows += [(2, D(2025, 1, 1 + i), v) for i, v in enumerate([1.0, 2.0, 90.0, 91.0])] + [(3, D(2025, 1, 1), 5.0)]
    columns = "series_code", "value", "previous_value", "next_value", "typical_change"
    assert found(windows.suspect_values(current(spark, rows)), *columns) == [(1, 33.0, 13.0, 12.0, 1.0)]
    # With an even count, the typical change is the mean of the middle two: 1 and 3 here.
    rows = [(1, D(2025, 1, 1 + i), v) for i, v in enumerate([0.0, 1.0, 4.0, 24.0, 3.0, 2.0, 3.0])]
    assert found(windows.suspect_values(current(spark, rows), 9), *columns) == [(1, 24.0, 4.0, 3.0, 2.0)]
    assert found(windows.suspect_values(current(spark, rows), 10), *columns) == []


def test_missing_periods(spark):
    # Series 1: Friday 19 December 2025 to Monday 5 January 2026; Christmas, New Year and weekends split nothing.
    present = [D(2025, 12, 19), D(2025, 12, 23), D(2025, 12, 27), D(2025, 12, 31), D(2026, 1, 5)]
    rows = [(1, d, 1.0) for d in present]
    # Series 2: monthly, dated on different days.  Series 3 starts and ends on a weekend.  Series 4 has no known kind.
    rows += [(2, D(2025, 1, 31), 1.0), (2, D(2025, 2, 1), 1.0), (2, D(2025, 5, 15), 1.0)]
    rows += [(3, D(2025, 3, 1), 1.0), (3, D(2025, 3, 5), 1.0), (3, D(2025, 3, 8), 1.0)]
    rows += [(4, D(2025, 1, 1), 1.0), (4, D(2025, 12, 1), 1.0), (5, D(2025, 1, 1), 1.0)]
    kinds = spark.createDataFrame([(1, "D"), (2, "M"), (3, "D"), (4, None), (6, "M")], "series_code long, periodicity string")
    plan = gaps.gap_requests(current(spark, rows), kinds)
    assert found(plan, "series_code", "date_from", "date_to", "n_missing") == [
        (1, "02/01/2026", "02/01/2026", 1),
        (1, "22/12/2025", "22/12/2025", 1),
        (1, "24/12/2025", "30/12/2025", 4),
        (2, "01/03/2025", "30/04/2025", 2),
        (3, "03/03/2025", "04/03/2025", 2),
        (3, "06/03/2025", "07/03/2025", 2),
    ]
    assert plan.where("n_missing = 4").first()["url"].endswith("/serie/1/dados?formato=json&dataInicial=24/12/2025&dataFinal=30/12/2025")
