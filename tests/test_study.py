import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorgrid.plans.study import event_study_table, event_study_table_as_written, return_grid
from factorgrid.plans.reports import return_grid_pivot, bucket_maxima

D = dt.date
T = dt.datetime
EARN = "ticker string, report_date date, ttm_net_income_m double, filed_at timestamp, line_no bigint"
BARS = ("ticker string, trade_date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint, fetched_at timestamp")
PAGES = "page_id bigint, ticker string, url string, fetched_at timestamp, http_status int, html string"
EVENT = D(2018, 3, 31)
AS_OF = D(2021, 6, 30)


def _inputs(spark, price_offsets):
    quarters = [D(2017, 3, 31), D(2017, 6, 30), D(2017, 9, 30), D(2017, 12, 31), EVENT]
    earnings = spark.createDataFrame(
        [("X", q, v, T(2018, 5, 1), i) for i, (q, v) in enumerate(zip(quarters, [100.0, 90.0, 95.0, 99.0, 120.0]))], EARN)
    bars = spark.createDataFrame(
        [("X", EVENT + dt.timedelta(days=k), p, p, p, p, p, 1, T(2026, 1, 1)) for k, p in price_offsets.items()],
        BARS)
    # A made-up statement page with ten million shares for the event quarter.
    html = ("<script>var originalData = [{\"field_name\": \"<a href='/s'>Shares Outstanding</a>\", "
            "\"popup_icon\": \"<i></i>\", \"2018-03-31\": \"10\"}];\nvar x = 1;</script>")
    pages = spark.createDataFrame([(1, "X", "https://example.test/X", T(2026, 1, 1), 200, html)], PAGES)
    return earnings, bars, pages


BASE = {-1: 9.0, 2: 10.0, 3: 11.0, 184: 12.0, 365: 15.0, 730: 20.0}


def test_entry_prices_and_values(spark):
    row = event_study_table(*_inputs(spark, BASE), AS_OF).first()
    assert (row.price, row.price_6m, row.price_1y, row.price_2y) == (10.0, 12.0, 15.0, 20.0)
    assert pytest.approx(row.chg) == 0.2
    assert pytest.approx((row.return_6m, row.return_1y, row.return_2y)) == (0.2, 0.5, 1.0)
    assert row.mcap == 1e8 and pytest.approx(row.ni_to_mcap_ratio) == 1.2
    assert row.ttm_net_income == 120e6 and row.prev_ttm_net_income == 100e6 and row.shares == 1e7


def test_as_written_prices(spark):
    row = event_study_table_as_written(*_inputs(spark, BASE), AS_OF).first()
    assert (row.price, row.price_6m, row.price_1y, row.price_2y) == (20.0, None, 15.0, 20.0)
    assert row.return_6m is None and pytest.approx(row.return_1y) == -0.25 and row.return_2y == 0.0
    assert row.mcap == 2e8 and pytest.approx(row.ni_to_mcap_ratio) == 0.6


@pytest.mark.parametrize("last_day, entry, written", [
    (731, (10.0, 20.0), (None, None)),
    (733, (10.0, 20.0), (20.0, None)),
    (734, (10.0, None), (None, None)),
])
def test_two_year_price_moves(spark, last_day, entry, written):
    prices = {k: v for k, v in BASE.items() if k != 730}
    prices[last_day] = 20.0
    e = event_study_table(*_inputs(spark, prices), AS_OF).first()
    w = event_study_table_as_written(*_inputs(spark, prices), AS_OF).first()
    assert (e.price, e.price_2y) == entry
    assert (w.price, w.price_2y) == written


def test_young_events_are_excluded(spark):
    assert event_study_table(*_inputs(spark, BASE), EVENT + dt.timedelta(days=729)).count() == 0
    assert event_study_table(*_inputs(spark, BASE), EVENT + dt.timedelta(days=730)).count() == 1


def _two_companies(spark):
    e1, b1, p1 = _inputs(spark, BASE)
    renamed = [df.withColumn("ticker", F.lit("Y")) for df in (e1, b1)]
    # The second company's made-up page reports twenty million shares.
    html = ("<script>var originalData = [{\"field_name\": \"<a>Shares Outstanding</a>\", "
            "\"2018-03-31\": \"20\"}];\nvar x = 1;</script>")
    p2 = spark.createDataFrame([(2, "Y", "https://example.test/Y", T(2026, 1, 1), 200, html)], PAGES)
    return e1.unionByName(renamed[0]), b1.unionByName(renamed[1]), p1.unionByName(p2)


def test_single_event_has_no_percentile(spark):
    study = event_study_table(*_inputs(spark, BASE), AS_OF)
    assert study.first().x_percentile is None
    assert return_grid(study, "1y").count() == 0


def test_grid_pivot_and_maxima_shapes(spark):
    study = event_study_table(*_two_companies(spark), AS_OF)
    scores = {r.ticker: r.x_percentile for r in study.collect()}
    assert scores == {"X": 100.0, "Y": 0.0}
    cells = sorted((c.x, c.y, c.n) for c in return_grid(study, "1y").collect())
    assert [(x, n) for x, _, n in cells] == [(0, 1), (4, 1)] and cells[0][1] == cells[1][1]
    pivot = {r.statistic: r for r in return_grid_pivot(return_grid(study, "1y")).collect()}
    assert set(pivot) == {"mean", "count", "stddev"}
    assert (pivot["count"].x0, pivot["count"].x1, pivot["count"].x4) == (1.0, None, 1.0)
    assert pivot["stddev"].x0 is None
    maxima = {(r.axis, r.bucket): r.max_value for r in bucket_maxima(study).collect()}
    assert maxima[("x", 0)] == pytest.approx(0.6) and maxima[("x", 4)] == pytest.approx(1.2)
