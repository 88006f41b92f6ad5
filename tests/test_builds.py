"""Builds leave their tables, lists and reports, and the study starts from CSV files as well as from tables."""

import datetime as dt

from pyspark.sql import functions as F

from factorgrid.plans import jobs
from factorgrid.plans.builds import run_study, study_from_csv
from factorgrid.sources.csv_io import read_csv_typed, write_csv
from factorgrid.sources.tables import TABLE_TYPES, read_table

from helpers import close_rows, rows_of


def stored(spark, output, name):
    return spark.read.parquet(f"{output}/{name}")


def report_of(spark, output):
    return {r.table: (r.rows, r.tickers) for r in stored(spark, output, "build_report").collect()}


def test_every_load_stores_what_it_reports(spark, odd, tmp_path):
    builds = {
        "earnings": (jobs.earnings_validated_load, {"quarantine": jobs.earnings_quarantine(spark, odd)}),
        "prices": (jobs.price_master_build, {}),
        "shares": (jobs.statement_shares_extract, {}),
        "events": (jobs.event_study_table, {}),
    }
    for table, (job, lists) in builds.items():
        output = f"{tmp_path}/{table}"
        returned = job(spark, odd, output=output)
        report = report_of(spark, output)
        for name, (rows, tickers) in report.items():
            found = stored(spark, output, name)
            assert (rows, tickers) == (found.count(), found.select("ticker").distinct().count())
        assert rows_of(returned) == rows_of(stored(spark, output, table).select(*returned.columns))
        for name, want in lists.items():
            assert rows_of(stored(spark, output, name)) == rows_of(want)
    bars = read_table(spark, odd, "price_bars").filter("trade_date >= '2013-01-01'")
    listed = {r.ticker for r in read_table(spark, odd, "tickers").collect()}
    valid = bars.filter("adj_close is not null and not isnan(adj_close)")
    assert {r.ticker for r in stored(spark, f"{tmp_path}/prices", "tickers_without_prices").collect()} == \
        listed - {r.ticker for r in valid.select("ticker").distinct().collect()}
    disagreeing = valid.groupBy("ticker", "trade_date").agg(F.count_distinct("adj_close").alias("n")).filter("n > 1")
    assert stored(spark, f"{tmp_path}/prices", "conflicts").count() == disagreeing.filter(F.col("ticker").isin(*listed)).count() > 0
    assert {r.reason for r in stored(spark, f"{tmp_path}/shares", "tickers_without_shares").collect()} <= {"no_usable_page", "no_shares_metric"}


def test_loads_of_empty_tables(spark, odd, tmp_path):
    for name in TABLE_TYPES:
        read_table(spark, odd, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.earnings_validated_load, jobs.price_master_build, jobs.statement_shares_extract, jobs.event_study_table):
        assert job(spark, str(tmp_path)).count() == 0


def test_study_from_csv_gives_the_rows_of_the_tables(spark, odd, tmp_path):
    tables = {name: read_table(spark, odd, name) for name in TABLE_TYPES}
    for name, table in tables.items():
        write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/in/{name}")
    as_of = dt.date(2026, 1, 31)
    got = rows_of(study_from_csv(spark, f"{tmp_path}/in", f"{tmp_path}/csv", as_of))
    assert got and close_rows(got, rows_of(run_study(*tables.values(), f"{tmp_path}/tables", as_of)))
    assert report_of(spark, f"{tmp_path}/csv/price_build") == report_of(spark, f"{tmp_path}/tables/price_build")


def test_every_value_survives_csv(spark, tmp_path):
    # Awkward values made up for the test.
    text = [" padded ", "", None, 'a,"b"', "two\nlines", "two\r\nlines\r", "\\", '\\"', "é ☃", "null", "#", "\t"]
    numbers = [float("nan"), float("inf"), float("-inf"), None, 1e-300, -0.1]
    times = [dt.datetime(2024, 3, 31, 1, 2, 3, 456789), None, dt.datetime(1969, 12, 31, 23, 59, 59, 1)]
    rows = [(t, numbers[i % 6], times[i % 3], None if i % 5 == 0 else dt.date(1900 + i, 1, 1)) for i, t in enumerate(text)]
    table = spark.createDataFrame(rows, "t string, d double, at timestamp, day date")
    write_csv(table.select("day", "d", "t", "at"), f"{tmp_path}/t")
    back = read_csv_typed(spark, f"{tmp_path}/t", "t string, d double, at timestamp, day date")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
