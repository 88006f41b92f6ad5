"""What companies are valued at: day by day through history, and now against the study's grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.functions.dates import utc_date
from factorgrid.functions.numeric import guarded_divide, nan_to_null
from factorgrid.operators.binning import with_bin_of
from factorgrid.operators.ordering import rank_among
from factorgrid.plans.events import VALUE, earnings_growth_events, growth_in_range
from factorgrid.plans.study import UNITS_PER_MILLION, X_BINS, Y_BINS, return_grid
from factorgrid.session import materialize
from factorgrid.sources.prices import session_prices
from factorgrid.sources.statements import statement_shares_extract


def largest_shares(pages: DataFrame) -> DataFrame:
    return statement_shares_extract(pages).groupBy("ticker", "report_date").agg(F.max("shares").alias("shares"))


def earnings_yield(income: str = VALUE) -> F.Column:
    return guarded_divide(F.col(income) * UNITS_PER_MILLION, F.col("price") * F.col("shares"))


def daily_valuation_history(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame) -> DataFrame:
    """Every company's earnings yield on every session, and its percentile among the companies of that day.

    A filing counts from the day after it on.  Filings are laid between a company's
    sessions, and a running maximum carries the latest known quarter forward.
    """
    state = F.struct("report_date", "filed_at", "line_no", nan_to_null(VALUE).alias(VALUE))
    filed = earnings.groupBy("ticker", F.date_add(utc_date("filed_at"), 1).alias("trade_date")).agg(F.max(state).alias("state"))
    sessions = session_prices(price_bars).withColumnRenamed("adj_close", "price")
    known = F.max("state").over(Window.partitionBy("ticker").orderBy("trade_date"))
    carried = sessions.unionByName(filed, allowMissingColumns=True).withColumn("known", known).filter("price is not null")
    valued = carried.select("ticker", "trade_date", "price", "known.report_date", f"known.{VALUE}") \
        .join(largest_shares(pages), ["ticker", "report_date"], "left").withColumn("earnings_yield", earnings_yield())
    # As many rows as there are companies are ranked together.
    day = Window.partitionBy("trade_date")
    rank, rows = F.count("earnings_yield").over(day.orderBy("earnings_yield")), F.count(F.lit(1)).over(day)
    return valued.select("ticker", "trade_date", "price", "report_date", "shares", "earnings_yield", F.when(
        F.col("earnings_yield").isNotNull() & (rows > 1), 100.0 * (rank - 1) / F.nullif(rows - 1, F.lit(0))).alias("percentile"))


def yield_growth_screen(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, study: DataFrame, as_of: dt.date) -> DataFrame:
    """Companies with their latest growth and yield, and the 1-year returns that followed in that cell of the grid.

    ``study`` is the stored event table as of the same day.  Only earnings filed before
    that day count, and a company is left out unless its latest quarter is a growth event
    in the study's range with shares and a price.
    """
    filed = earnings.filter(utc_date("filed_at") < F.lit(as_of))
    latest = filed.groupBy("ticker").agg(F.max("report_date").alias("report_date"))
    priced = session_prices(price_bars.filter(F.col("trade_date") <= F.lit(as_of))).groupBy("ticker").agg(
        F.max("trade_date").alias("price_date"), F.max_by("adj_close", "trade_date").alias("price"))
    companies = materialize(
        growth_in_range(earnings_growth_events(filed)).join(latest, ["ticker", "report_date"])
        .join(largest_shares(pages), ["ticker", "report_date"]).join(priced, "ticker")
        .select("ticker", "report_date", "chg", "price_date", "price", earnings_yield().alias("earnings_yield")), "screened")
    events = study.select(F.count(F.lit(1))).scalar()
    scored = rank_among(companies, "earnings_yield", study, "ni_to_mcap_ratio").withColumn(
        "score", F.when(events > 1, 100.0 * (F.col("rank") - 1) / F.nullif(events - 1, F.lit(0))))
    placed = with_bin_of(scored, F.col("score"), study, F.col("x_percentile"), X_BINS, "x")
    placed = with_bin_of(placed, F.col("chg") * 100.0, study, F.col("chg") * 100.0, Y_BINS, "y")
    return placed.join(F.broadcast(return_grid(study, "1y")), ["x", "y"], "left").select(
        "ticker", "report_date", "chg", "price_date", "price", "earnings_yield", "x", "y",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean_return", "stddev_return")
