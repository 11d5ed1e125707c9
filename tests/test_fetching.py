"""Request plans and fetching with an injected transport (no network)."""

import datetime as dt

import pytest


def _catalog(spark, codes=(11, 433)):
    return spark.createDataFrame([(c,) for c in codes], "series_code long")


def _canned(url, timeout, attempt):
    # Made-up responses for the test: one series answers, one fails.
    if "/serie/11/" in url:
        return 200, '[{"data":"27/05/2016","valor":"0.052531"}]'
    if "/serie/404/" in url:
        return 404, '{"error": "unknown series"}'
    return None, None


def _flaky(url, timeout, attempt):
    # Made-up API for the test: series 2 fails twice, series 3 never answers.
    if "/serie/2/" in url and attempt < 3:
        return 503, "<html>busy</html>"
    if "/serie/3/" in url:
        return None, None
    return 200, "[]"


def test_backfill_retries_until_landed_or_limit(spark, tmp_path):
    from obsflow.plans.fetching import backfill

    catalog = _catalog(spark, (1, 2, 3))
    result = backfill(spark, catalog, str(tmp_path / "payloads"), "2026-12-31", transport=_flaky,
                      days=729, chunk=365, max_rounds=3)
    got = {(r.series_code, r.chunk_no): (r.attempts, r.last_status, r.landed) for r in result.collect()}
    assert got == {
        (1, 0): (1, 200, True), (1, 1): (1, 200, True),
        (2, 0): (3, 200, True), (2, 1): (3, 200, True),
        (3, 0): (3, None, False), (3, 1): (3, None, False),
    }


def test_backfill_stops_when_complete(spark, tmp_path):
    from obsflow.plans.fetching import backfill

    result = backfill(spark, _catalog(spark, (1,)), str(tmp_path / "payloads"), "2026-12-31",
                      transport=_flaky, days=10, chunk=5, max_rounds=5)
    assert {r.attempts for r in result.collect()} == {1}


def test_backfill_resumes_after_a_stop(spark, tmp_path):
    from obsflow.plans.fetching import backfill

    landing = str(tmp_path / "payloads")
    catalog = _catalog(spark, (1, 2, 3))
    backfill(spark, catalog, landing, "2026-12-31", transport=_flaky, days=729, chunk=365, max_rounds=1)
    resumed = backfill(spark, catalog, landing, "2026-12-31", transport=_flaky, days=729, chunk=365, max_rounds=3)
    got = {(r.series_code, r.chunk_no): (r.attempts, r.landed) for r in resumed.collect()}
    assert got[(1, 0)] == (1, True) and got[(2, 1)] == (3, True) and got[(3, 0)] == (3, False)


def test_refetch_pending_asks_only_for_unanswered_requests(spark):
    import datetime as dt

    from obsflow.plans.fetching import refetch_pending

    t = dt.datetime(2026, 1, 1, 8)
    # Made-up landed responses: series 11 failed then succeeded, series 12 only failed.
    responses = spark.createDataFrame(
        [
            (1, 11, t, 1, "u", "01/01/2026", "02/01/2026", 500, "<html/>"),
            (2, 11, t, 2, "u", "01/01/2026", "02/01/2026", 200, "[]"),
            (3, 12, t, 1, "u", "01/01/2026", "02/01/2026", None, None),
        ],
        "response_id long, series_code long, requested_at timestamp, attempt int, url string, "
        "date_from string, date_to string, http_status int, body string",
    )
    asked = []

    def record(url, timeout, attempt):
        asked.append(url)
        return 200, "[]"

    rows = refetch_pending(responses, transport=record).collect()
    assert [r.series_code for r in rows] == [12]
    assert rows[0].url.endswith("/serie/12/dados?formato=json&dataInicial=01/01/2026&dataFinal=02/01/2026")


def test_backfill_of_the_next_day_fetches_its_own_range(spark, tmp_path):
    from obsflow.plans.fetching import backfill

    landing, catalog = str(tmp_path / "payloads"), _catalog(spark, (1,))
    for day in ("30/12/2026", "31/12/2026"):
        as_of = "-".join(reversed(day.split("/")))
        rows = backfill(spark, catalog, landing, as_of, transport=_flaky, days=9, chunk=5, max_rounds=1).collect()
        assert len(rows) == 2 and all(r.landed for r in rows)
        assert day in {r.date_to for r in rows}


def _slow_to_answer(url, timeout, attempt):
    # Made-up API for the test: series 2 answers on the second try only.
    if "/serie/2/" in url and attempt < 2:
        return None, None
    return 200, '[{"data":"01/12/2026","valor":"1.50"},{"data":"02/12/2026","valor":"1.60"}]'
