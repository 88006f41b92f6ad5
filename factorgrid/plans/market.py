"""Forward returns beyond those of the average stock, to tell the effect of earnings from moves of the market."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.operators.asof import HORIZONS, TOLERANCE_DAYS
from factorgrid.plans.study import RETURN_COLUMNS
from factorgrid.sources.prices import session_prices


def market_returns(price_bars: DataFrame, dates: DataFrame, horizons: Mapping[str, int] = HORIZONS,
                   tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Per distinct ``report_date``: the mean return over all companies to each horizon (market_6m and so on).

    Prices are looked up as for events: the first on the day or up to ``tolerance_days``
    later.  The days asked for go to every task, as there are no more than calendar
    days; each session tells for which of them it counts.
    """
    asked = dates.select("report_date").distinct().select("report_date", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(h).alias("h")) for name, h in horizons.items()])).alias("use"))
    days = asked.groupBy(F.date_add("report_date", F.col("use.h")).alias("day")).agg(
        F.collect_list(F.struct("report_date", F.col("use.name").alias("name"))).alias("uses"))
    late = session_prices(price_bars).select("ticker", "adj_close", "trade_date", F.explode(
        F.sequence(F.lit(0), F.lit(tolerance_days))).alias("late"))
    used = late.withColumn("day", F.date_sub("trade_date", F.col("late"))).join(F.broadcast(days), "day") \
        .select("ticker", "adj_close", "late", F.explode("uses").alias("use"))
    found = used.groupBy("ticker", F.col("use.report_date").alias("report_date")).agg(*[
        F.min_by("adj_close", F.when(F.col("use.name") == name, F.col("late"))).alias(name) for name in horizons])
    return found.filter("price <> 0").groupBy("report_date").agg(*[
        F.avg(F.col(f"price_{h}") / F.col("price") - 1).alias(f"market_{h}") for h in RETURN_COLUMNS])


def market_adjusted_returns(returns: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Forward returns of events with the market's and the difference, excess_6m and so on; null when either is null."""
    joined = returns.join(market_returns(price_bars, returns), "report_date", "left")
    return joined.select("ticker", "report_date", *[c for h in RETURN_COLUMNS for c in (
        f"return_{h}", f"market_{h}", (F.col(f"return_{h}") - F.col(f"market_{h}")).alias(f"excess_{h}"))])
