"""How much prices swing in the year after an event, from daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.plans.study import bucketed_events
from factorgrid.sources.prices import session_prices

WINDOW_DAYS = 365


def price_swings(keys: DataFrame, price_bars: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Volatility and drawdown over the ``days`` after each distinct (ticker, report_date).

    volatility: sample deviation of the returns between neighbouring sessions; null below
    two returns.  drawdown: the largest fall from the highest price so far.  Keys without
    positive prices are left out.  Events meet prices by company and calendar year, so
    no event is compared with a company's whole history.
    """
    last_day = F.date_add("report_date", days)
    windows = keys.select("ticker", "report_date").distinct().withColumn(
        "year", F.explode(F.sequence(F.year("report_date"), F.year(last_day))))
    sessions = session_prices(price_bars).filter("adj_close > 0").withColumn("year", F.year("trade_date"))
    inside = windows.join(sessions, ["ticker", "year"]).filter(F.col("trade_date").between(F.col("report_date"), last_day))
    order = Window.partitionBy("ticker", "report_date").orderBy("trade_date")
    moves = inside.select(
        "ticker", "report_date", (F.col("adj_close") / F.lag("adj_close").over(order) - 1).alias("move"),
        (1 - F.col("adj_close") / F.max("adj_close").over(order)).alias("fall"))
    return moves.groupBy("ticker", "report_date").agg(F.stddev_samp("move").alias("volatility"), F.max("fall").alias("drawdown"))


def post_event_volatility_grid(study: DataFrame, price_bars: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Mean volatility and drawdown after the events of each yield and growth cell; cells as in the return grids."""
    events = bucketed_events(study).filter("x is not null and y is not null").select("ticker", "report_date", "x", "y")
    swings = price_swings(study, price_bars, days)
    return events.join(swings, ["ticker", "report_date"], "left").groupBy("x", "y").agg(
        F.count("volatility").alias("n"), F.avg("volatility").alias("mean_volatility"), F.avg("drawdown").alias("mean_drawdown"))
