"""Streaming jobs over a folder of tables, each returning its current rows.

Each job reads one raw table as a stream until all available input is consumed.
``work`` is the folder with its batches and checkpoint, by default a fresh one; give
the same folder again to go on after a stop or when new files have arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorgrid.plans import jobs as batch_jobs
from factorgrid.plans.builds import build_events
from factorgrid.plans.events import earnings_growth_events
from factorgrid.session import scratch_path
from factorgrid.sources.prices import latest_valid_bars, valid_adj_close
from factorgrid.sources.statements import page_shares, shares_rows, ticker_shares
from factorgrid.sources.tables import (
    EARNINGS_COLUMNS,
    PRICE_COLUMNS,
    read_earnings,
    read_price_bars,
    read_statement_pages,
    table_path,
)
from factorgrid.streaming.batches import follow

REFRESH_COLUMNS = ("ticker", "report_date", "chg", "price", "return_1y", "ni_to_mcap_ratio", "x_percentile")


def stream_source(folder: str, name: str) -> str:
    """A streamable path for one stored table (a glob matching its files)."""
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def price_stream_upsert(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The price table: every session's latest-fetched valid bar among all that have arrived."""
    bars = follow(spark, stream_source(folder, "price_bars"), work or scratch_path(spark, "price-stream"),
                  lambda batch: batch.select(*PRICE_COLUMNS).filter(valid_adj_close()), files_per_batch)
    return latest_valid_bars(bars)


def earnings_stream_growth(spark: SparkSession, folder: str, work: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """The growth events of all earnings rows that have arrived; late restatements change them."""
    rows = follow(spark, stream_source(folder, "earnings"), work or scratch_path(spark, "earnings-stream"),
                  lambda batch: batch.select(*EARNINGS_COLUMNS), files_per_batch)
    return earnings_growth_events(rows)


def statement_stream_shares(spark: SparkSession, folder: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The shares of every company's latest usable page.

    Pages are parsed as they arrive, and only their figures are stored; the batches
    also tell what is wrong with each unusable page (column ``problem``).
    """
    figures = follow(spark, stream_source(folder, "statement_pages"), work or scratch_path(spark, "page-stream"),
                     page_shares, files_per_batch)
    return shares_rows(ticker_shares(figures))


def refresh_events(spark: SparkSession, folder: str, store: str, as_of: dt.date) -> DataFrame:
    """Build the event table anew beside the earlier builds in ``store`` and return the newest one.

    All rows are new, since percentile scores of old events shift when events are
    added.  Readers use the newest build that has its report, which is written last, so
    they see the earlier table until the new one is complete.
    """
    build = f"{store.rstrip('/')}/build=b{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    build_events(read_earnings(spark, folder), read_price_bars(spark, folder), read_statement_pages(spark, folder), as_of, build)
    return read_newest_events(spark, store)


def read_newest_events(spark: SparkSession, store: str) -> DataFrame:
    """The event table of the newest complete build in ``store``."""
    reports = spark.read.option("basePath", store).parquet(f"{store.rstrip('/')}/build=*/build_report")
    return spark.read.parquet(f"{store.rstrip('/')}/build={reports.agg(F.max('build')).first()[0]}/events")


def event_study_table_refresh(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                              store: str | None = None) -> DataFrame:
    """Bring the event table stored in ``store`` to ``as_of``.

    Without a ``store`` there is no earlier table; one as of a year before is made first.
    """
    as_of = as_of or batch_jobs.latest_session(spark, folder)
    if store is None:
        store = scratch_path(spark, "event-store")
        refresh_events(spark, folder, store, as_of - dt.timedelta(days=365))
    return refresh_events(spark, folder, store, as_of).select(*REFRESH_COLUMNS)
