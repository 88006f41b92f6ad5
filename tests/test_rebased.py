"""Rebased price histories against downloads merged one after the other."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorgrid.sources import rebased
from factorgrid.sources.rebased import price_history_rebased
from factorgrid.sources.tables import read_table


def merge_in_turn(bars):
    """{(ticker, day): (adj_close, factor, fetched_at)} by merging each company's downloads, newest first."""
    downloads = collections.defaultdict(lambda: collections.defaultdict(dict))
    for ticker, day, price, fetched in bars:
        if price is not None and price > 0:
            downloads[ticker][fetched][day] = price
    merged = {}
    for ticker, fetches in downloads.items():
        history = {}
        for fetched in sorted(fetches, reverse=True):
            download = fetches[fetched]
            common = sorted(set(download) & set(history))
            added = {}
            for day in set(download) - set(history):
                nearest = min(common, key=lambda d: (abs((d - day).days), d), default=None)
                factor = history[nearest][0] / download[nearest] if nearest else 1.0
                added[day] = (download[day] * factor, factor, fetched)
            history |= added
        merged |= {(ticker, day): row for day, row in history.items()}
    return merged


def check(bars):
    got = {(r.ticker, r.trade_date): (r.adj_close, r.factor, r.fetched_at) for r in price_history_rebased(bars).collect()}
    want = merge_in_turn(bars.select("ticker", "trade_date", "adj_close", "fetched_at").collect())
    assert got.keys() == want.keys()
    for key, (price, factor, fetched) in want.items():
        assert got[key][:2] == pytest.approx((price, factor), rel=1e-9) and got[key][2] == fetched
    return got


def test_histories_match_downloads_merged_in_turn(spark, data_root):
    check(read_table(spark, os.path.join(data_root, "odd"), "price_bars").filter("trade_date >= '2022-01-01'"))


def test_scale_of_an_older_download_does_not_matter(spark):
    # Made-up downloads: each newer one leaves gaps and overlaps the ones before in a few sessions.
    first = dt.date(2024, 1, 1)
    rows = [("AAA", first + dt.timedelta(days=d), 10.0 + d % 7, dt.datetime(2025, 1, 1 + n))
            for n in range(9) for d in range(n * 8, n * 8 + 30) if (d + n) % 4]
    rows += [("BBB", first, 5.0, dt.datetime(2025, 1, 1)), ("BBB", first + dt.timedelta(days=9), 7.0, dt.datetime(2025, 1, 2)), rows[0]]
    rows += [("BBB", first, None, dt.datetime(2025, 1, 3)), ("BBB", first, float("nan"), dt.datetime(2025, 1, 3))]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double, fetched_at timestamp")
    before = check(bars)
    older = F.col("fetched_at") < F.lit(dt.datetime(2025, 1, 9))
    scaled = bars.withColumn("adj_close", F.when(older & (F.col("ticker") == "AAA"), F.col("adj_close") * 3).otherwise(F.col("adj_close")))
    after = check(scaled)
    assert {k: pytest.approx(v[0]) for k, v in before.items()} == {k: v[0] for k, v in after.items()}


def test_no_row_reads_the_rest_of_its_download(spark, monkeypatch, capsys):
    def shown(table, name):
        table.explain()
        return materialize(table, name)

    materialize = rebased.materialize
    monkeypatch.setattr(rebased, "materialize", shown)
    rows = [("AAA", dt.date(2024, 1, 1 + d), 5.0, dt.datetime(2025, 1, 1)) for d in range(3)]
    price_history_rebased(spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double, fetched_at timestamp"))
    plans = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plans and "unboundedfollowing" not in plans
