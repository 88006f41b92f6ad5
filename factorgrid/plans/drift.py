"""How share prices move around the day earnings are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.functions.dates import utc_date
from factorgrid.operators.asof import TOLERANCE_DAYS
from factorgrid.operators.binning import with_equal_width_bin
from factorgrid.plans.events import growth_in_range
from factorgrid.plans.published import events_as_published
from factorgrid.plans.study import Y_BINS
from factorgrid.session import materialize
from factorgrid.sources.prices import session_prices

#: Sessions of a company that meet the events near them together.
SESSIONS_PER_BLOCK = 64


def numbered_sessions(price_bars: DataFrame) -> DataFrame:
    """Every company's positive session prices, numbered by date, with the market's level that day.

    The market moves each day by the mean move of all companies since their previous
    session.  A company has at most one session per calendar day, and so has the market.
    """
    order = Window.partitionBy("ticker").orderBy("trade_date")
    sessions = materialize(session_prices(price_bars).filter("adj_close > 0").select(
        "ticker", "trade_date", F.col("adj_close").alias("price"), F.row_number().over(order).alias("session"),
        (F.col("adj_close") / F.lag("adj_close").over(order) - 1).alias("move")), "numbered-sessions")
    days = sessions.groupBy("trade_date").agg(F.coalesce(F.avg("move"), F.lit(0.0)).alias("move"))
    levels = days.select("trade_date", F.product(1 + F.col("move")).over(Window.orderBy("trade_date")).alias("market"))
    return sessions.drop("move").join(F.broadcast(levels), "trade_date")


def publication_drift(earnings: DataFrame, price_bars: DataFrame, before: int = 20, after: int = 60, y_bins: int = Y_BINS,
                      tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Mean return and mean return beyond the market's, per growth bucket and session from ``-before`` to ``after``.

    Session 0 is the last one before the day of publication, at most ``tolerance_days``
    earlier; events without one are left out after the growth buckets are drawn.  Events
    meet prices by company and block of sessions, not by the company's whole history.
    """
    events = materialize(growth_in_range(events_as_published(earnings)).select(
        "ticker", "report_date", utc_date("published_at").alias("published"), (F.col("chg") * 100.0).alias("growth")), "published-growth")
    sessions = materialize(numbered_sessions(price_bars), "market-sessions")
    probes = with_equal_width_bin(events, F.col("growth"), y_bins, "y").withColumn("trade_date", F.explode(F.sequence(
        F.date_sub("published", tolerance_days), F.date_sub("published", 1))))
    start = probes.join(sessions, ["ticker", "trade_date"]).groupBy("ticker", "report_date", "y").agg(
        F.max(F.struct("session", "price", "market")).alias("start"))
    block = lambda session: F.floor(session / SESSIONS_PER_BLOCK)
    wanted = start.withColumn("block", F.explode(F.sequence(block(F.col("start.session") - before), block(F.col("start.session") + after))))
    k = F.col("session") - F.col("start.session")
    near = wanted.join(sessions.withColumn("block", block(F.col("session"))), ["ticker", "block"]).filter(k.between(-before, after))
    gain = F.col("price") / F.col("start.price") - 1
    return near.groupBy("y", k.cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(gain).alias("mean_return"),
        F.avg(gain - (F.col("market") / F.col("start.market") - 1)).alias("mean_excess"))
