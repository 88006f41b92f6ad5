"""The event table and the grids of forward returns built from it.

``event_study_table`` holds one row per mature company-quarter event with
growth, the prices at entry and 6 months, 1 year and 2 years later, the
forward returns, market value, earnings yield (``ni_to_mcap_ratio``) and
its percentile.  The grids bucket events by yield percentile (``x``) and
growth (``y``) and summarise a forward return in each cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.functions.numeric import guarded_divide
from factorgrid.operators.asof import HORIZONS, exact_date_prices, horizon_prices
from factorgrid.operators.binning import with_buckets
from factorgrid.operators.ordering import percentile_score
from factorgrid.operators.stats import cell_stats
from factorgrid.plans.events import (
    GROWTH_RANGE,
    MIN_AGE_DAYS,
    PRIOR,
    VALUE,
    earnings_growth_events,
    events_with_shares,
    growth_from_lagged,
    growth_in_range,
    mature_events,
    ttm_lag_file_order,
)
from factorgrid.session import materialize
from factorgrid.sources.statements import statement_shares_extract

UNITS_PER_MILLION = 1_000_000.0
X_BINS = 5
Y_BINS = 10
RETURN_COLUMNS = {"6m": "return_6m", "1y": "return_1y", "2y": "return_2y"}
STUDY_COLUMNS = (
    "ticker", "report_date", "ttm_net_income", "prev_ttm_net_income", "chg",
    "price", "price_6m", "price_1y", "price_2y", "shares",
    "return_6m", "return_1y", "return_2y", "mcap", "ni_to_mcap_ratio", "x_percentile",
)


def value_events(priced: DataFrame, percentile_denominator: str = "all_rows", more: tuple[str, ...] = ()) -> DataFrame:
    """Returns, market value, yield and its pooled percentile; columns named in ``more`` are kept too."""
    p = F.col("price")
    with_values = priced.select(
        "ticker", "report_date", *more,
        (F.col(VALUE) * F.lit(UNITS_PER_MILLION)).alias("ttm_net_income"),
        (F.col(PRIOR) * F.lit(UNITS_PER_MILLION)).alias("prev_ttm_net_income"),
        "chg", "price", "price_6m", "price_1y", "price_2y", "shares",
        (guarded_divide(F.col("price_6m"), p) - F.lit(1.0)).alias("return_6m"),
        (guarded_divide(F.col("price_1y"), p) - F.lit(1.0)).alias("return_1y"),
        (guarded_divide(F.col("price_2y"), p) - F.lit(1.0)).alias("return_2y"),
        (p * F.col("shares")).alias("mcap"),
    ).withColumn("ni_to_mcap_ratio", guarded_divide(F.col("ttm_net_income"), F.col("mcap")))
    # The pooled rank reads its input several times (cut points, value
    # counts, row count, join back), so the valued events are written once.
    with_values = materialize(with_values)
    scored = percentile_score(with_values, "ni_to_mcap_ratio", out="x_percentile",
                              denominator=percentile_denominator)
    return scored.select(*STUDY_COLUMNS, *more)


def forward_returns(priced: DataFrame) -> DataFrame:
    """Simple returns from the entry price to each horizon; null without both prices."""
    return priced.select("ticker", "report_date", *[
        (F.try_divide(F.col(f"price_{h}"), F.col("price")) - F.lit(1.0)).alias(column) for h, column in RETURN_COLUMNS.items()])


def study_events(earnings: DataFrame, as_of: dt.date, min_age_days: int = MIN_AGE_DAYS,
                 growth_range: tuple[float, float] = GROWTH_RANGE) -> DataFrame:
    """Growth events old enough for a two-year window and inside the range.

    A lag only looks back, so rows that are too young leave before it, at the scan.
    """
    events = earnings_growth_events(mature_events(earnings, as_of, min_age_days))
    return growth_in_range(events, *growth_range)


def event_study_table(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame, as_of: dt.date,
                      min_age_days: int = MIN_AGE_DAYS,
                      growth_range: tuple[float, float] = GROWTH_RANGE,
                      percentile_denominator: str = "all_rows") -> DataFrame:
    """One row per mature event with prices, returns, yield and percentile.

    Events are joined to shares first (an inner join that drops events
    without a figure), so the price lookup only probes surviving events.
    The price lookup reads its events twice (probe keys, then the join
    back), so the joined events are written once: the statement pages are
    parsed and the earnings windows run a single time.
    """
    events = study_events(earnings, as_of, min_age_days, growth_range)
    shares = statement_shares_extract(pages)
    with_shares = materialize(events_with_shares(events, shares), "events-with-shares")
    priced = horizon_prices(with_shares, price_bars, HORIZONS)
    return value_events(priced, percentile_denominator)


def event_study_table_as_written(earnings: DataFrame, price_bars: DataFrame, pages: DataFrame,
                                 as_of: dt.date, min_age_days: int = MIN_AGE_DAYS,
                                 growth_range: tuple[float, float] = GROWTH_RANGE) -> DataFrame:
    """The event table as the original study computed it, for comparison.

    Two differences from :func:`event_study_table`:

    * the year-ago value is the value four lines earlier in the feed file,
      across company boundaries and over every row, repeats and
      restatements included;
    * the entry price is overwritten by the two-year lookup: ``price`` is
      the price on day +730, else +733, while ``price_6m``, ``price_1y``
      and ``price_2y`` are exact-day prices at +182, +365 and +730.
    """
    lagged = ttm_lag_file_order(earnings)
    events = growth_from_lagged(lagged).select("ticker", "report_date", VALUE, PRIOR, "chg")
    events = growth_in_range(mature_events(events, as_of, min_age_days), *growth_range)
    with_shares = materialize(events_with_shares(events, statement_shares_extract(pages)),
                              "events-with-shares")
    probes = exact_date_prices(with_shares, price_bars, horizons=(182, 365, 730))
    wanted = probes.filter(F.col("offset").isin(182, 365, 730, 733))
    pivoted = wanted.groupBy("ticker", "report_date").agg(*[
        F.max(F.when(F.col("offset") == o, F.col("price"))).alias(f"p{o}") for o in (182, 365, 730, 733)
    ])
    priced = with_shares.join(pivoted, ["ticker", "report_date"], "left").select(
        "ticker", "report_date", VALUE, PRIOR, "chg", "shares",
        F.coalesce(F.col("p730"), F.col("p733")).alias("price"),
        F.col("p182").alias("price_6m"),
        F.col("p365").alias("price_1y"),
        F.col("p730").alias("price_2y"),
    )
    return value_events(priced, "all_rows")


def bucketed_events(study: DataFrame, x_bins: int = X_BINS, y_bins: int = Y_BINS) -> DataFrame:
    """Distinct study rows with yield bucket ``x`` and growth bucket ``y``.

    Equal rows are counted once; both bin ranges come from all distinct
    rows, before any row is dropped.
    """
    distinct = study.dropDuplicates()
    return with_buckets(distinct, F.col("x_percentile"), F.col("chg") * F.lit(100.0), x_bins, y_bins)


def return_grid(study: DataFrame, horizon: str = "1y", extra_keys: tuple[str, ...] = (),
                x_bins: int = X_BINS, y_bins: int = Y_BINS) -> DataFrame:
    """Count, mean and sample deviation of a forward return per cell.

    A cell exists when at least one event with both buckets falls in it;
    its ``n`` counts events with a return and may be 0.
    """
    value = RETURN_COLUMNS[horizon]
    bucketed = bucketed_events(study, x_bins, y_bins)
    cells = bucketed.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return cell_stats(cells, (*extra_keys, "x", "y"), value)
