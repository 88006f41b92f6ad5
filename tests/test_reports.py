import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from factorgrid.plans import jobs
from factorgrid.plans.reports import return_grid_by_exchange, return_grid_by_sector
from factorgrid.plans.study import STUDY_COLUMNS, bucketed_events
from factorgrid.sources.partitioned import read_by_year, write_by_year

from helpers import close_rows, rows_of

D = dt.date
STUDY = ", ".join(["ticker string", "report_date date"] + [f"{c} double" for c in STUDY_COLUMNS[2:]])
TICKERS = "ticker string, comp_name string, exchange string, sector string, added_at timestamp"


def _event(ticker, day, chg, pct, ret):
    values = dict.fromkeys(STUDY_COLUMNS[2:])
    values.update(chg=chg, x_percentile=pct, return_1y=ret, ni_to_mcap_ratio=pct / 100.0)
    return (ticker, day, *[values[c] for c in STUDY_COLUMNS[2:]])


def _study(spark):
    rows = [
        _event("AAA", D(2018, 3, 31), 0.10, 10.0, 0.05),
        _event("AAA", D(2019, 3, 31), 0.30, 90.0, 0.25),
        _event("BBB", D(2018, 6, 30), -0.20, 50.0, None),
        _event("BBB", D(2018, 9, 30), -0.40, 30.0, -0.10),
        _event("ccc", D(2019, 6, 30), 0.00, 70.0, 0.15),
        _event("ZZZ", D(2020, 3, 31), 0.45, 100.0, 0.40),
    ]
    # The same event twice: the grid counts equal rows once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, STUDY)


def _tickers(spark):
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        # AAA was renamed and its second row names another venue; the smallest wins.
        ("AAA", "aaa-corp", "NYSE", "Tech", t),
        ("AAA", "aaa-holdings", "AMEX", None, t),
        ("BBB", "bbb-inc", None, "Energy", t),
        ("CCC", "ccc-ltd", "NASDAQ", "Tech", t),
        # ZZZ is not on the list at all; ccc (lower case) does not match CCC.
    ], TICKERS)


def _brute_force(study_rows, tickers_rows, column):
    """Group the bucketed events by hand, in Python."""
    attr = {}
    for r in tickers_rows:
        v = getattr(r, column)
        if v is not None:
            attr[r.ticker] = min(attr.get(r.ticker, v), v)
    groups = {}
    for r in study_rows:
        if r.x is None or r.y is None:
            continue
        groups.setdefault((attr.get(r.ticker), r.x, r.y), []).append(r.return_1y)
    out = []
    for (a, x, y), values in groups.items():
        present = [v for v in values if v is not None]
        n = len(present)
        mean = sum(present) / n if n else None
        sd = math.sqrt(sum((v - mean) ** 2 for v in present) / (n - 1)) if n > 1 else None
        out.append((a, x, y, n, mean, sd))
    return out


@pytest.mark.parametrize("column, job", [("exchange", return_grid_by_exchange), ("sector", return_grid_by_sector)])
def test_grid_by_listing_matches_brute_force(spark, column, job):
    study, tickers = _study(spark), _tickers(spark)
    got = rows_of(job(study, tickers))
    want = _brute_force(bucketed_events(study).collect(), tickers.collect(), column)
    assert close_rows(got, sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r)))
    # Each distinct event lands in exactly one group.
    assert sum(r[3] for r in got) == 5


def test_grid_by_exchange_groups(spark):
    got = {(r.exchange, r.x, r.y): r.n for r in return_grid_by_exchange(_study(spark), _tickers(spark)).collect()}
    assert {k[0] for k in got} == {"AMEX", None}


def test_partitioned_round_trip_and_pruning(spark):
    study = _study(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="factorgrid-test-years-"), "events")
    write_by_year(study, path, files_per_year=2)
    back = read_by_year(spark, path)
    assert rows_of(back.select(*STUDY_COLUMNS)) == rows_of(study)
    assert sorted(int(n.split("=")[1]) for n in os.listdir(path) if n.startswith("report_year=")) == [2018, 2019, 2020]
    for year_dir in os.listdir(path):
        if year_dir.startswith("report_year="):
            files = [f for f in os.listdir(os.path.join(path, year_dir)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2
    only = read_by_year(spark, path, years=[2019])
    assert sorted(r.ticker for r in only.collect()) == ["AAA", "ccc"]
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan and "report_year#" in plan


def test_partitioned_job_keeps_every_event(spark, sf001):
    stored = jobs.event_study_table_partitioned(spark, sf001)
    direct = jobs.event_study_table(spark, sf001)
    assert stored.count() == direct.count()
    assert stored.filter(F.col("report_year") != F.year("report_date")).count() == 0
    assert close_rows(rows_of(stored.select(*STUDY_COLUMNS)), rows_of(direct))
