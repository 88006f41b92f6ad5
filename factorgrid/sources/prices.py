"""Daily price bars: session prices, the clean price table and its checks.

Bars arrive from many downloads.  Each download re-adjusts history, so one
session can carry several ``adj_close`` values; the one that counts is from
the latest-fetched row whose ``adj_close`` is neither null nor NaN.  All
reductions below group by ``(ticker, trade_date)`` (or finer), so a very
liquid ticker that was downloaded again and again spreads over as many
groups as it has sessions, and ``max_by`` combines copies on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.sources.tables import PRICE_COLUMNS

SESSION_KEY = ("ticker", "trade_date")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume", "fetched_at")
DEFAULT_START = dt.date(2013, 1, 1)


def valid_adj_close() -> F.Column:
    return F.col("adj_close").isNotNull() & ~F.isnan(F.col("adj_close"))


def session_prices(price_bars: DataFrame) -> DataFrame:
    """``(ticker, trade_date, adj_close)`` of the latest-fetched valid row.

    The result is hash-partitioned on ``(ticker, trade_date)`` by the
    aggregation, which a following equi-join on the same keys reuses.
    """
    return (
        price_bars.filter(valid_adj_close())
        .groupBy(*SESSION_KEY)
        .agg(F.max_by("adj_close", "fetched_at").alias("adj_close"))
    )


def latest_valid_bars(price_bars: DataFrame, with_range: bool = False) -> DataFrame:
    """One row per session with every column of its latest-fetched valid row.

    ``with_range`` adds min_adj_close and max_adj_close over all valid downloads.

    Rows whose ``adj_close`` is null or NaN never win; exact copies are
    equal, so whichever copy wins gives the same row.
    """
    values = [F.col(c) for c in BAR_VALUES]
    ends = [F.min("adj_close").alias("min_adj_close"), F.max("adj_close").alias("max_adj_close")] if with_range else []
    return (
        price_bars.filter(valid_adj_close())
        .groupBy(*SESSION_KEY)
        .agg(F.max_by(F.struct(*values), "fetched_at").alias("b"), *ends)
        .select(*SESSION_KEY, *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES], *(["min_adj_close", "max_adj_close"] if with_range else []))
    )


def listed_price_bars(price_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars of companies on the master list; exact text match.

    A left-semi join never multiplies rows, so a ticker listed twice does
    not duplicate its bars.
    """
    listed = tickers.select("ticker").filter(F.col("ticker").isNotNull())
    return price_bars.join(listed, "ticker", "left_semi").select(*PRICE_COLUMNS)


def price_master_build(price_bars: DataFrame, tickers: DataFrame,
                       start: dt.date = DEFAULT_START) -> DataFrame:
    """Clean daily price table: listed tickers, sessions from ``start``.

    The date filter reaches the Parquet scan.  Sessions are reduced to one row
    before the listing restriction, so that the many downloads of a company
    never meet in one task.
    """
    bars = price_bars.filter(F.col("trade_date") >= F.lit(start))
    return listed_price_bars(latest_valid_bars(bars), tickers)


def table_counts(price_table: DataFrame) -> DataFrame:
    """Row count, distinct ticker count and date span of a price table."""
    return price_table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def dedupe_exact_rows(price_bars: DataFrame) -> DataFrame:
    """Rows repeated in every column kept once (null = null, NaN = NaN)."""
    return price_bars.select(*PRICE_COLUMNS).dropDuplicates()


def price_bar_conflicts(price_bars: DataFrame) -> DataFrame:
    """Sessions whose downloads disagree on the adjusted close.

    A session's bars are sorted, latest first, and read in turn, so no task has to keep
    a table of all the sessions and downloads that it meets.
    """
    session = Window.partitionBy(*SESSION_KEY)
    latest_first = session.orderBy(F.desc("fetched_at"))
    ranked = price_bars.filter(valid_adj_close()).select(
        *SESSION_KEY, "adj_close", F.row_number().over(latest_first).alias("_row"),
        F.when(F.col("fetched_at").isNotNull(), F.dense_rank().over(latest_first)).alias("_download"))
    compared = ranked.select(
        *SESSION_KEY, "_row", F.coalesce(F.max("_download").over(session), F.lit(0)).cast("bigint").alias("downloads"),
        F.min("adj_close").over(session).alias("min_adj_close"), F.max("adj_close").over(session).alias("max_adj_close"),
        F.col("adj_close").alias("kept_adj_close"))
    return compared.filter((F.col("_row") == 1) & (F.col("min_adj_close") < F.col("max_adj_close"))).select(
        *SESSION_KEY, "downloads", "min_adj_close", "max_adj_close", "kept_adj_close",
        (F.try_divide(F.col("max_adj_close"), F.col("min_adj_close")) - F.lit(1.0)).alias("rel_spread"),
    )


def tickers_without_prices(tickers: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Master-list tickers with no bar holding a valid ``adj_close``.

    Bars are reduced to one row per ticker before the join, so a ticker with
    millions of bars costs one partial-aggregate row per task.
    """
    per_ticker = price_bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.max(F.when(valid_adj_close(), 1).otherwise(0)).alias("_valid"),
    )
    listed = tickers.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return (
        listed.join(per_ticker, "ticker", "left")
        .filter(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
        .select("ticker", F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint").alias("bar_rows"))
    )


def price_ingest_resume(tickers: DataFrame, price_bars: DataFrame, stopped_at,
                        start: dt.date = DEFAULT_START) -> DataFrame:
    """First session each listed ticker must be fetched from after a stop.

    Only rows fetched before ``stopped_at`` count as stored.
    """
    stored = price_bars.filter(
        (F.col("fetched_at") < F.lit(stopped_at)) & (F.col("trade_date") >= F.lit(start))
    )
    per_ticker = stored.groupBy("ticker").agg(
        F.max("trade_date").alias("last_stored"),
        F.count(F.lit(1)).alias("stored_rows"),
    )
    listed = tickers.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return listed.join(per_ticker, "ticker", "left").select(
        "ticker",
        "last_stored",
        F.coalesce(F.date_add("last_stored", 1), F.lit(start)).alias("resume_from"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
    )


def price_session_gaps(price_bars: DataFrame) -> DataFrame:
    """Market sessions missing from each ticker's history.

    Sessions are the distinct dates any ticker traded on (a few thousand
    per decade, so the calendar table stays small whatever the row count).
    Each ticker's expected count is a range count over that calendar,
    written as a difference of running session numbers, so no ticker is
    ever expanded into its dates.
    """
    days = price_bars.select("trade_date").distinct()
    numbered = days.withColumn("_n", F.row_number().over(Window.orderBy("trade_date")))
    spans = price_bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("present"),
    )
    first_n = numbered.select(F.col("trade_date").alias("first_date"), F.col("_n").alias("_first_n"))
    last_n = numbered.select(F.col("trade_date").alias("last_date"), F.col("_n").alias("_last_n"))
    joined = (spans.join(F.broadcast(first_n), "first_date", "left")
              .join(F.broadcast(last_n), "last_date", "left"))
    expected = (F.col("_last_n") - F.col("_first_n") + 1).cast("bigint")
    return joined.select(
        "ticker", "first_date", "last_date",
        expected.alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        (expected - F.col("present")).cast("bigint").alias("missing"),
    )


def approx_tickers_per_year(price_bars: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Distinct tickers per calendar year (HyperLogLog++) and exact bar counts."""
    return price_bars.groupBy(F.year("trade_date").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd=relative_error).alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
    )
