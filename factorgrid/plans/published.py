"""The event study without look-ahead: what was known on the day a quarter was published.

The plain event table takes today's figures and enters on the statement date, when
nobody knew the earnings yet.  Here growth is worked out from the rows published by
the time of the event's own first publication, and the entry is the day after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.functions.dates import utc_date
from factorgrid.functions.numeric import nan_to_null
from factorgrid.operators.asof import HORIZONS, horizon_prices
from factorgrid.plans.events import (
    GROWTH_RANGE,
    LAG_QUARTERS,
    MIN_AGE_DAYS,
    PRIOR,
    VALUE,
    events_with_shares,
    growth_from_lagged,
    growth_in_range,
)
from factorgrid.plans.study import value_events
from factorgrid.session import materialize
from factorgrid.sources.statements import statement_shares_extract

PUBLISHED_COLUMNS = (
    "ticker", "report_date", "published_at", "entry_date", "ttm_net_income", "prev_ttm_net_income", "chg", "price", "shares",
    "return_6m", "return_1y", "return_2y", "mcap", "ni_to_mcap_ratio", "x_percentile",
)


def events_as_published(earnings: DataFrame, periods: int = LAG_QUARTERS) -> DataFrame:
    """Growth of every quarter as it stood at its first publication, with ``published_at``.

    The year-ago quarter is the one ``periods`` places earlier among those published
    by then, and its figure is the latest version of that time.  A window finds the
    quarter in the company's own short list of quarters; the versions are then joined
    on company and quarter.
    """
    versions = earnings.select("ticker", "report_date", nan_to_null(VALUE).alias(VALUE), "filed_at", "line_no")
    first = F.min_by(F.struct(F.col(VALUE), "filed_at"), F.struct("filed_at", -F.col("line_no")))
    quarters = versions.groupBy("ticker", "report_date").agg(first.alias("first")).select(
        "ticker", "report_date", F.col("first.filed_at").alias("published_at"), F.col(f"first.{VALUE}").alias(VALUE))
    earlier = Window.partitionBy("ticker").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    listed = quarters.withColumn("earlier", F.collect_list(F.struct("report_date", "published_at")).over(earlier))
    known = F.filter("earlier", lambda q: q["published_at"] <= F.col("published_at"))
    compared = listed.withColumn("prior_date", F.try_element_at(known, F.lit(-periods))["report_date"]) \
        .drop("earlier").filter("prior_date is not null")
    prior = versions.select("ticker", F.col("report_date").alias("prior_date"), F.col(VALUE).alias(PRIOR), "filed_at", "line_no")
    lagged = compared.join(prior, ["ticker", "prior_date"]).filter("filed_at <= published_at") \
        .groupBy("ticker", "report_date", "published_at", VALUE) \
        .agg(F.max_by(PRIOR, F.struct("filed_at", "line_no")).alias(PRIOR))
    return growth_from_lagged(lagged)


def event_study_as_published(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, as_of: dt.date,
                             min_age_days: int = MIN_AGE_DAYS,
                             growth_range: tuple[float, float] = GROWTH_RANGE) -> DataFrame:
    """The event table with prices counted from the day after publication."""
    events = events_as_published(earnings).withColumn("entry_date", F.date_add(utc_date("published_at"), 1))
    cutoff = as_of - dt.timedelta(days=min_age_days)
    wanted = growth_in_range(events.filter(F.col("entry_date") <= F.lit(cutoff)), *growth_range)
    with_shares = materialize(events_with_shares(wanted, statement_shares_extract(pages)), "published-events")
    priced = horizon_prices(with_shares, price_bars, HORIZONS, date_col="entry_date")
    return value_events(priced, more=("published_at", "entry_date")).select(*PUBLISHED_COLUMNS)
