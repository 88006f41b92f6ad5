"""Jobs without an exact SQL statement, checked against exact or brute-force results."""

import datetime as dt
import math

import numpy as np

from factorgrid.plans import jobs
from factorgrid.plans import reference_sql as R

from helpers import close_rows, duck_rows, rows_of


def test_approx_tickers_per_year_close_to_exact(spark, sf001):
    got = {r.year: (r.tickers, r.rows) for r in jobs.approx_tickers_per_year(spark, sf001).collect()}
    want = {y: (t, n) for y, t, n in duck_rows(
        sf001, "SELECT year(trade_date), count(DISTINCT ticker), count(*) FROM price_bars GROUP BY 1")}
    assert set(got) == set(want)
    for year, (tickers, rows) in want.items():
        assert got[year][1] == rows
        assert abs(got[year][0] - tickers) <= max(2, 0.08 * tickers)


def test_approx_yield_percentile_close_to_exact(spark, sf001):
    approx = {(r.ticker, r.report_date): r.score for r in jobs.approx_yield_percentile(spark, sf001).collect()}
    exact = {(r.ticker, r.report_date): r.score for r in jobs.yield_percentile_score(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, score in exact.items():
        if score is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - score) <= 1.0


def test_return_quantiles_are_lower_quantiles(spark, sf001):
    got = {r.y: (r.n, r.q25, r.q50, r.q75) for r in jobs.return_quantiles_by_growth_bucket(spark, sf001).collect()}
    rows = duck_rows(sf001, f"WITH {R.BUCKETED_EVENTS_CTE} SELECT y, return_1y FROM bucketed "
                            "WHERE y IS NOT NULL AND return_1y IS NOT NULL", places=12)
    assert rows
    buckets = {}
    for y, value in rows:
        buckets.setdefault(y, []).append(value)
    assert set(got) == set(buckets)
    for y, values in buckets.items():
        values.sort()
        n = len(values)
        assert got[y][0] == n
        for p, q in zip((0.25, 0.5, 0.75), got[y][1:]):
            # The smallest value with at least a share p of the values at or below it.
            want = values[max(0, math.ceil(p * n) - 1)]
            assert math.isclose(q, want, rel_tol=1e-9, abs_tol=1e-9)


def test_return_factor_regression_matches_numpy(spark, sf001):
    study = jobs.event_study_table(spark, sf001).dropDuplicates()
    rows = [r for r in study.select("return_1y", "chg", "x_percentile").collect()
            if all(v is not None and math.isfinite(v) for v in r)]
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0, r[1], r[2] / 100.0] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r for r in jobs.return_factor_regression(spark, sf001).collect()}
    assert [got[t].n for t in ("intercept", "chg", "x_percentile")] == [len(rows)] * 3
    for term, b in zip(("intercept", "chg", "x_percentile"), beta):
        assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
    residual = y - x @ beta
    r2 = 1 - residual @ residual / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got["intercept"].r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_price_ingest_resume_at_a_fixed_stop(spark, sf001):
    # Stop at the exact median download time, so some tickers have stored rows and some do not.
    (median,), = duck_rows(sf001, "SELECT quantile_disc(fetched_at, 0.5) FROM price_bars")
    stopped_at = median.replace(tzinfo=dt.timezone.utc)
    got = rows_of(jobs.price_ingest_resume(spark, sf001, stopped_at=stopped_at))
    want = duck_rows(sf001, f"""
        WITH stored AS (
            SELECT ticker, max(trade_date) AS last_stored, count(*) AS stored_rows FROM price_bars
            WHERE fetched_at < TIMESTAMPTZ '{stopped_at.isoformat()}' AND trade_date >= DATE '2013-01-01'
            GROUP BY ticker)
        SELECT t.ticker, s.last_stored,
               coalesce(CAST(s.last_stored + INTERVAL 1 DAY AS DATE), DATE '2013-01-01') AS resume_from,
               coalesce(s.stored_rows, 0) AS stored_rows
        FROM (SELECT DISTINCT ticker FROM tickers WHERE ticker IS NOT NULL) t LEFT JOIN stored s USING (ticker)""")
    assert close_rows(got, want)
    assert any(r[1] is not None for r in got)
