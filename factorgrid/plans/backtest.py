"""The study's finding as an investment: hold companies by earnings yield, one calendar quarter at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.functions.dates import utc_date
from factorgrid.functions.numeric import nan_to_null
from factorgrid.operators.asof import TOLERANCE_DAYS
from factorgrid.plans.events import VALUE
from factorgrid.plans.study import UNITS_PER_MILLION
from factorgrid.sources.prices import session_prices
from factorgrid.sources.statements import statement_shares_extract

GROUPS = 5


def quarter_start(day: dt.date, later: int = 0) -> dt.date:
    """First day of the calendar quarter that lies ``later`` quarters after the one of ``day``."""
    months = day.year * 12 + (day.month - 1) // 3 * 3 + 3 * later
    return dt.date(months // 12, months % 12 + 1, 1)


def next_quarter(day) -> F.Column:
    """First day of the calendar quarter after ``day``."""
    return F.add_months(F.trunc(day, "quarter"), 3)


def known_earnings(earnings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per company and quarter start from ``first`` to ``last``: its latest report_date filed before, with the figure.

    Each filing counts from the next quarter start on, so the rows are reduced to one
    per company and quarter start before a running maximum carries them forward.
    """
    state = F.struct("report_date", "filed_at", "line_no", nan_to_null(VALUE).alias("income"))
    period = F.greatest(next_quarter(utc_date("filed_at")), F.lit(first))
    filed = earnings.groupBy("ticker", period.alias("from")).agg(F.max(state).alias("state")).filter(F.col("from") <= F.lit(last))
    order = Window.partitionBy("ticker").orderBy("from")
    until = F.coalesce(F.add_months(F.lead("from").over(order), -3), F.lit(last))
    carried = filed.select("ticker", "from", until.alias("until"), F.max("state").over(order).alias("state"))
    return carried.select("ticker", F.explode(F.sequence("from", "until", F.expr("interval 3 months"))).alias("period_start"),
                          "state.report_date", "state.income")


def quarter_prices(price_bars: DataFrame, tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Per company and calendar quarter: the price at its start, its last price, and the price at the next quarter's start.

    A price at a start is the first within ``tolerance_days`` of it.  Such a session
    also counts for the quarter before, so one aggregate finds all three.
    """
    start = F.trunc("trade_date", "quarter")
    early = F.datediff("trade_date", start) <= tolerance_days
    uses = F.array(F.struct(start.alias("period_start"), F.lit(False).alias("follows")),
                   F.when(early, F.struct(F.add_months(start, -3).alias("period_start"), F.lit(True).alias("follows"))))
    used = session_prices(price_bars).select("ticker", "trade_date", "adj_close", early.alias("early"), F.explode(uses).alias("use")) \
        .filter("use is not null")
    follows = F.col("use.follows")
    return used.groupBy("ticker", F.col("use.period_start").alias("period_start")).agg(
        F.min_by("adj_close", F.when(~follows & F.col("early"), F.col("trade_date"))).alias("entry"),
        F.max_by("adj_close", F.when(~follows, F.col("trade_date"))).alias("last"),
        F.min_by("adj_close", F.when(follows, F.col("trade_date"))).alias("exit"))


def earnings_yield_backtest(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, start: dt.date,
                            as_of: dt.date, groups: int = GROUPS) -> DataFrame:
    """Per quarter and yield group: companies held, their mean return, and what one invested at the start has become.

    On a quarter's first day only earnings filed before it are known.  Held are
    companies with an income of 0 or more, shares and a price; group 1 has the lowest
    yields.  A company without a price at the end is sold at its last one.
    """
    first = quarter_start(start, later=int(start != quarter_start(start)))
    last = quarter_start(as_of, later=-1)
    shares = statement_shares_extract(pages).groupBy("ticker", "report_date").agg(F.max("shares").alias("shares"))
    held = (known_earnings(earnings, first, last).filter("income >= 0")
            .join(shares.filter("shares > 0"), ["ticker", "report_date"])
            .join(quarter_prices(price_bars).filter("entry > 0"), ["ticker", "period_start"]))
    valued = held.select("period_start", (F.coalesce("exit", "last") / F.col("entry") - 1).alias("return"), (
        F.col("income") * UNITS_PER_MILLION / (F.col("entry") * F.col("shares"))).alias("yield"))
    # One date's companies are ranked together: as many rows as there are companies.
    day = Window.partitionBy("period_start")
    placed = valued.withColumn("fifth", F.ceil(
        F.count("yield").over(day.orderBy("yield")) * groups / F.count("yield").over(day)).cast("int"))
    means = placed.groupBy("period_start", "fifth").agg(F.count(F.lit(1)).alias("n"), F.avg("return").alias("mean_return"))
    return means.withColumn("value", F.product(1 + F.col("mean_return")).over(Window.partitionBy("fifth").orderBy("period_start")))
