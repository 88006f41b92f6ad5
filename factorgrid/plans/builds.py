"""Builds that store their tables, with what was counted and set aside on the way.

Every build writes a folder with its main table, its lists of what was left out,
and ``build_report``, one row per stored table.  Rows are counted in the stored
tables.  Writing again to the same folder replaces the tables, so a build that
stopped half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorgrid.plans.study import event_study_table, return_grid
from factorgrid.sources import earnings as earn
from factorgrid.sources import prices
from factorgrid.sources import statements as stm
from factorgrid.sources.csv_io import read_csv_typed
from factorgrid.sources.tables import PRICE_COLUMNS, TABLE_TYPES

REPORT_TYPES = "table string, rows long, tickers long"


class Build:
    """Tables stored in one folder, and the report on them."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output, self.counts = spark, output.rstrip("/"), []

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table, note its number of rows, and read it back."""
        table.write.mode("overwrite").parquet(f"{self.output}/{name}")
        stored = self.spark.read.schema(table.schema).parquet(f"{self.output}/{name}")
        self.counts.append((name, *stored.agg(F.count(F.lit(1)), F.count_distinct("ticker")).first()))
        return stored

    def report(self) -> DataFrame:
        """Write the counts of all tables stored so far."""
        counts = self.spark.createDataFrame(self.counts, REPORT_TYPES).coalesce(1)
        counts.write.mode("overwrite").parquet(f"{self.output}/build_report")
        return counts


def build_earnings(earnings: DataFrame, output: str) -> DataFrame:
    """Store ``earnings``, one current row per company and quarter, and ``quarantine``, the other rows with the reason."""
    build = Build(earnings.sparkSession, output)
    clean = build.store("earnings", earn.counted_earnings(earnings))
    build.store("quarantine", earn.earnings_quarantine(earnings))
    build.report()
    return clean


def build_prices(price_bars: DataFrame, tickers: DataFrame, output: str, start: dt.date = prices.DEFAULT_START) -> DataFrame:
    """Store ``prices``, the clean daily table of listed companies.

    Also stores ``conflicts``, its sessions whose downloads disagree on the adjusted
    close, and ``tickers_without_prices``, the listed companies that it lacks.  Both
    are read off the stored table, so the bars are shuffled once.
    """
    build = Build(price_bars.sparkSession, output)
    sessions = prices.latest_valid_bars(price_bars.filter(F.col("trade_date") >= F.lit(start)), with_range=True)
    listed = tickers.select("ticker").filter("ticker is not null").distinct()
    stored = build.store("prices", sessions.join(listed, "ticker", "left_semi"))
    build.store("conflicts", stored.filter("min_adj_close < max_adj_close").select(
        *prices.SESSION_KEY, "min_adj_close", "max_adj_close", F.col("adj_close").alias("kept_adj_close")))
    build.store("tickers_without_prices", listed.join(stored.select("ticker").distinct(), "ticker", "left_anti"))
    build.report()
    return stored.select(*PRICE_COLUMNS)


def build_shares(pages: DataFrame, output: str) -> DataFrame:
    """Store ``shares`` per company and statement period, and ``tickers_without_shares`` with the reason."""
    build = Build(pages.sparkSession, output)
    per_ticker = build.store("ticker_shares", stm.ticker_shares(stm.page_shares(pages)))
    shares = build.store("shares", stm.shares_rows(per_ticker))
    build.store("tickers_without_shares", stm.without_shares(per_ticker, per_ticker))
    build.report()
    return shares


def build_events(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, as_of: dt.date, output: str) -> DataFrame:
    """Store ``events``, the event table as of a date."""
    build = Build(earnings.sparkSession, output)
    events = build.store("events", event_study_table(earnings, price_bars, pages, as_of))
    build.report()
    return events


def study_from_csv(spark: SparkSession, inputs: str, output: str, as_of: dt.date | None = None,
                   start: dt.date = prices.DEFAULT_START) -> DataFrame:
    """The whole study from CSV folders: stored price and event tables, and the 6-month and 1-year grids.

    ``inputs`` has the folders tickers, earnings, price_bars and statement_pages; their
    columns may be in any order.  ``as_of`` is by default the last day in the bars.
    """
    tickers, earnings, bars, pages = (
        read_csv_typed(spark, f"{inputs.rstrip('/')}/{name}", types) for name, types in TABLE_TYPES.items())
    return run_study(tickers, earnings, bars, pages, output, as_of, start)


def run_study(tickers: DataFrame, earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, output: str,
              as_of: dt.date | None = None, start: dt.date = prices.DEFAULT_START) -> DataFrame:
    """Build the price table and, on it, the event table; return both grids, told apart by ``horizon``.

    Events of companies that aren't listed stay, but have no prices.
    """
    as_of = as_of or price_bars.agg(F.max("trade_date")).first()[0] or dt.date.today()
    clean = build_prices(price_bars, tickers, f"{output.rstrip('/')}/price_build", start)
    events = build_events(earnings, clean, pages, as_of, f"{output.rstrip('/')}/event_build")
    grids = [return_grid(events, horizon).select(F.lit(horizon).alias("horizon"), "*") for horizon in ("6m", "1y")]
    return grids[0].unionByName(grids[1])
