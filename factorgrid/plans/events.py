"""Growth events: company-quarters whose earnings grew from a year ago.

An *event* is a counted earnings row whose TTM income and the TTM income
four reported quarters earlier are both present and non-negative.  Growth
is ``current / prior - 1``; a prior of zero gives +Infinity (kept), and
zero over zero is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.functions.numeric import clip_values, guarded_divide, nan_to_null
from factorgrid.operators.lag import lag_in_file_order, lag_periods
from factorgrid.sources.earnings import counted_earnings

VALUE = "ttm_net_income_m"
PRIOR = "prev_ttm_net_income_m"
LAG_QUARTERS = 4
MIN_AGE_DAYS = 730
GROWTH_RANGE = (-0.5, 0.5)
DISPLAY_RANGE = (-0.20, 0.32)
EVENT_COLUMNS = ("ticker", "report_date", VALUE, PRIOR, "chg")


def ttm_lag_per_ticker(earnings: DataFrame, periods: int = LAG_QUARTERS) -> DataFrame:
    """Counted rows with the TTM income ``periods`` reported quarters earlier."""
    counted = counted_earnings(earnings).select("ticker", "report_date", VALUE)
    return lag_periods(counted, VALUE, "report_date", ("ticker",), periods, out=PRIOR)


def ttm_lag_file_order(earnings: DataFrame, periods: int = LAG_QUARTERS) -> DataFrame:
    """Every feed row with the value ``periods`` lines earlier, any company."""
    rows = earnings.select("line_no", "ticker", "report_date", nan_to_null(VALUE).alias(VALUE))
    return lag_in_file_order(rows, VALUE, "line_no", periods, out=PRIOR).select(
        "line_no", "ticker", "report_date", VALUE, PRIOR)


def growth_from_lagged(lagged: DataFrame) -> DataFrame:
    """Keep non-negative pairs and compute growth; zero over zero drops out."""
    cur, prior = F.col(VALUE), F.col(PRIOR)
    kept = lagged.filter(cur.isNotNull() & prior.isNotNull() & (cur >= 0) & (prior >= 0))
    chg = guarded_divide(cur, prior) - F.lit(1.0)
    return kept.withColumn("chg", chg).filter(F.col("chg").isNotNull())


def earnings_growth_events(earnings: DataFrame) -> DataFrame:
    return growth_from_lagged(ttm_lag_per_ticker(earnings)).select(*EVENT_COLUMNS)


def growth_clipped(events: DataFrame, lo: float = DISPLAY_RANGE[0], hi: float = DISPLAY_RANGE[1]) -> DataFrame:
    """Growth capped to the display range; every event is kept."""
    return events.select("ticker", "report_date", "chg", clip_values("chg", lo, hi).alias("chg_clipped"))


def mature_events(events: DataFrame, as_of: dt.date, min_age_days: int = MIN_AGE_DAYS) -> DataFrame:
    """Events at least ``min_age_days`` old on ``as_of`` (boundary day kept).

    Applied to the raw earnings, the filter reaches the scan; behind the lag it can't.
    """
    cutoff = as_of - dt.timedelta(days=min_age_days)
    return events.filter(F.col("report_date") <= F.lit(cutoff))


def growth_in_range(events: DataFrame, lo: float = GROWTH_RANGE[0], hi: float = GROWTH_RANGE[1]) -> DataFrame:
    """Events with ``lo <= chg <= hi``; +Infinity falls outside."""
    return events.filter(F.col("chg").between(F.lit(lo), F.lit(hi)))


def events_with_shares(events: DataFrame, shares: DataFrame) -> DataFrame:
    """Inner join to shares on the exact statement period.

    Every matching shares row gives an output row, so a repeated figure
    repeats the event, as an inner equi-join does.
    """
    return events.join(shares.select("ticker", "report_date", "shares"), ["ticker", "report_date"], "inner")
