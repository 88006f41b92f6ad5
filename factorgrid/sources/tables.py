"""Readers for the four raw tables, with their declared columns.

Each reader selects only the columns the study uses, so Parquet scans read
no more than they must; further pruning and filter pushdown are left to
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKER_COLUMNS = ("ticker", "comp_name", "exchange", "sector", "added_at")
EARNINGS_COLUMNS = ("ticker", "report_date", "ttm_net_income_m", "filed_at", "line_no")
PRICE_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "adj_close",
                 "volume", "fetched_at")
PAGE_COLUMNS = ("page_id", "ticker", "url", "fetched_at", "http_status", "html")

#: Types of the raw inputs, for formats that don't carry their own.
TABLE_TYPES = {
    "tickers": "ticker string, comp_name string, exchange string, sector string, added_at timestamp",
    "earnings": "ticker string, report_date date, ttm_net_income_m double, filed_at timestamp, line_no bigint",
    "price_bars": "ticker string, trade_date date, open double, high double, low double, close double, "
                  "adj_close double, volume bigint, fetched_at timestamp",
    "statement_pages": "page_id bigint, ticker string, url string, fetched_at timestamp, http_status int, html string",
}

TABLE_COLUMNS = {
    "tickers": TICKER_COLUMNS,
    "earnings": EARNINGS_COLUMNS,
    "price_bars": PRICE_COLUMNS,
    "statement_pages": PAGE_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All columns of one stored table, in stored order."""
    return spark.read.parquet(table_path(folder, name))


def read_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickers").select(*TICKER_COLUMNS)


def read_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "earnings").select(*EARNINGS_COLUMNS)


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_bars").select(*PRICE_COLUMNS)


def read_statement_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_pages").select(*PAGE_COLUMNS)
