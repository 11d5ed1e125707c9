"""Approximate queries checked against exact answers computed by brute force."""

import math
from collections import defaultdict

import pytest

from obsflow.plans import observations
from obsflow.plans.common_sql import CURRENT_OBSERVATIONS_SQL, VALID_OBSERVATIONS_SQL, utc_date_sql
from tests.helpers import duckdb_rows


def _within_rank(values: list[float], q: float, approx: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    return any(v == approx and abs(k - target) <= 0.01 * n + 1 for k, v in enumerate(ordered, start=1))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_yearly_median_rank_error(spark, folder):
    _, rows = duckdb_rows(folder, f"SELECT series_code, year(obs_date), value FROM ({CURRENT_OBSERVATIONS_SQL}) c")
    groups = defaultdict(list)
    for code, year, value in rows:
        groups[(code, year)].append(value)
    got = observations.approx_yearly_median(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.series_code, r.ano)]
        assert r.n_obs == len(values)
        assert _within_rank(values, 0.5, r.approx_median), (r.series_code, r.ano)


def test_approx_value_quantiles_rank_error(spark, folder):
    _, rows = duckdb_rows(folder, f"SELECT series_code, value FROM ({CURRENT_OBSERVATIONS_SQL}) c")
    groups = defaultdict(list)
    for code, value in rows:
        groups[code].append(value)
    got = observations.approx_value_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r.series_code]
        assert r.n_obs == len(values)
        for q, approx in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _within_rank(values, q, approx), (r.series_code, q)


def test_approx_distinct_keys_within_five_percent(spark, folder):
    sql = f"""
    SELECT CAST(date_trunc('month', {utc_date_sql('landed_at')}) AS DATE) AS m, count(*) AS n,
           count(DISTINCT (series_code, data)) FILTER (WHERE data IS NOT NULL) AS k
    FROM raw_observations GROUP BY ALL
    """
    _, rows = duckdb_rows(folder, sql)
    exact = {m: (n, k) for m, n, k in rows}
    got = observations.approx_distinct_keys(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[r.landing_month]
        assert r.n_rows == n
        assert abs(r.approx_keys - k) <= 0.05 * k


def test_approx_series_per_month_within_five_percent(spark, folder):
    sql = f"""
    SELECT CAST(date_trunc('month', obs_date) AS DATE) AS m, count(DISTINCT series_code) AS k
    FROM ({VALID_OBSERVATIONS_SQL}) v GROUP BY ALL
    """
    _, rows = duckdb_rows(folder, sql)
    exact = dict(rows)
    got = observations.approx_series_per_month(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_series - exact[r.period_start]) <= 0.05 * exact[r.period_start]
