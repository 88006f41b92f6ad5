"""Jobs: each reads the raw tables from a folder and returns one result.

Every job has the signature ``job(spark, folder, **parameters)`` where
``folder`` holds ``tickers``, ``earnings``, ``price_bars`` and
``statement_pages`` as Parquet.  Parameters default to the study's
settings; a date ``as_of`` defaults to the last session in the price
bars, the latest day on which the study could have been run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from factorgrid.operators.asof import HORIZONS, exact_date_prices as _exact_date_prices
from factorgrid.operators.asof import horizon_prices as _horizon_prices
from factorgrid.operators.ordering import approx_percentile_score, rank_max
from factorgrid.operators.profile import column_profile as _column_profile
from factorgrid.operators.stats import histogram, kernel_density
from factorgrid.plans import backtest, builds, drift
from factorgrid.plans import events as ev
from factorgrid.plans import foresight, market, published, reports, signals, valuation, volatility
from factorgrid.plans import study as st
from factorgrid.session import materialize, scratch_path
from factorgrid.sources import earnings as earn
from factorgrid.sources import master, prices, rebased
from factorgrid.sources import statements as stm
from factorgrid.sources.csv_io import read_csv_typed, write_csv
from factorgrid.sources.partitioned import write_by_year
from factorgrid.streaming.batches import append_batch, read_batches
from factorgrid.sources.tables import (
    TABLE_COLUMNS,
    read_earnings,
    read_price_bars,
    read_statement_pages,
    read_table,
    read_tickers,
)

HISTOGRAM_WIDTH = 0.04
DENSITY_POINTS = 200
DEFAULT_STATEMENT_BASE = "https://statements.example.test/stocks/charts"

STUDY_SCHEMA = StructType([
    StructField("ticker", StringType()),
    StructField("report_date", DateType()),
    *[StructField(c, DoubleType()) for c in st.STUDY_COLUMNS[2:]],
])


# ---------------------------------------------------------------- parameters

def latest_session(spark: SparkSession, folder: str) -> dt.date:
    """Last trade date in the price bars (one number reaches the driver)."""
    value = read_price_bars(spark, folder).agg(F.max("trade_date")).first()[0]
    return value if value is not None else dt.date.today()


def _as_of(spark, folder, as_of):
    return as_of if as_of is not None else latest_session(spark, folder)


def median_fetch_time(spark: SparkSession, folder: str) -> dt.datetime:
    """Approximate median ``fetched_at``: a default split point of the downloads."""
    bars = read_price_bars(spark, folder)
    value = bars.agg(F.percentile_approx(F.col("fetched_at").cast("double"), 0.5)).first()[0]
    return dt.datetime.fromtimestamp(value, tz=dt.timezone.utc)


# ---------------------------------------------------------------- earnings

def earnings_validated_load(spark, folder, output=None):
    """Store the clean earnings and what was set aside in ``output``; return the clean rows."""
    return builds.build_earnings(read_earnings(spark, folder), output or scratch_path(spark, "earnings-build"))


def earnings_quarantine(spark, folder):
    return earn.earnings_quarantine(read_earnings(spark, folder))


def earnings_restatements(spark, folder):
    return earn.earnings_restatements(read_earnings(spark, folder))


def ttm_lag_per_ticker(spark, folder):
    return ev.ttm_lag_per_ticker(read_earnings(spark, folder))


def ttm_lag_file_order(spark, folder):
    return ev.ttm_lag_file_order(read_earnings(spark, folder))


def earnings_growth_events(spark, folder):
    return ev.earnings_growth_events(read_earnings(spark, folder))


def growth_clipped(spark, folder):
    return ev.growth_clipped(ev.earnings_growth_events(read_earnings(spark, folder)))


def mature_events(spark, folder, as_of=None, min_age_days=ev.MIN_AGE_DAYS):
    as_of = _as_of(spark, folder, as_of)
    return ev.mature_events(ev.earnings_growth_events(read_earnings(spark, folder)), as_of, min_age_days)


def growth_in_range(spark, folder, lo=ev.GROWTH_RANGE[0], hi=ev.GROWTH_RANGE[1]):
    return ev.growth_in_range(ev.earnings_growth_events(read_earnings(spark, folder)), lo, hi)


def _clipped_values(spark, folder):
    """Clipped growth as one stored column.

    The histogram and the density read their input several times (range,
    counts, bin list), so the growth events are computed once and stored.
    """
    events = ev.earnings_growth_events(read_earnings(spark, folder))
    return materialize(ev.growth_clipped(events).select(F.col("chg_clipped").alias("v")), "clipped-growth")


def growth_distribution_histogram(spark, folder, width=HISTOGRAM_WIDTH):
    return histogram(_clipped_values(spark, folder), "v", width)


def growth_distribution_density(spark, folder, points=DENSITY_POINTS, width=HISTOGRAM_WIDTH):
    return kernel_density(_clipped_values(spark, folder), "v", points, width)


# ---------------------------------------------------------------- prices

def _growth_keys(spark, folder):
    """Company and quarter of every growth event, stored since price lookups read them twice."""
    return materialize(ev.earnings_growth_events(read_earnings(spark, folder)).select("ticker", "report_date"), "event-keys")


def event_entry_prices(spark, folder, tolerance_days=3):
    quarters = read_earnings(spark, folder).select("ticker", "report_date").distinct()
    priced = _horizon_prices(quarters, read_price_bars(spark, folder), {"price": 0}, tolerance_days, with_offsets=True)
    return priced.select("ticker", "report_date", F.col("price_offset").alias("offset"), "price")


def horizon_prices(spark, folder):
    priced = _horizon_prices(_growth_keys(spark, folder), read_price_bars(spark, folder), HORIZONS)
    return priced.select(
        "ticker", "report_date",
        F.date_add("report_date", 182).alias("date_6m"),
        F.date_add("report_date", 365).alias("date_1y"),
        F.date_add("report_date", 730).alias("date_2y"),
        "price", "price_6m", "price_1y", "price_2y",
    )


def exact_date_prices(spark, folder):
    return _exact_date_prices(_growth_keys(spark, folder), read_price_bars(spark, folder))


def event_forward_returns(spark, folder):
    priced = _horizon_prices(_growth_keys(spark, folder), read_price_bars(spark, folder), HORIZONS)
    return st.forward_returns(priced)


def asof_price_coverage(spark, folder):
    priced = _horizon_prices(_growth_keys(spark, folder), read_price_bars(spark, folder), HORIZONS, with_offsets=True)
    return reports.asof_price_coverage(priced)


def price_bar_conflicts(spark, folder):
    return prices.price_bar_conflicts(read_price_bars(spark, folder))


def dedupe_exact_rows(spark, folder):
    return prices.dedupe_exact_rows(read_price_bars(spark, folder))


def listed_price_bars(spark, folder):
    return prices.listed_price_bars(read_price_bars(spark, folder), read_tickers(spark, folder))


def tickers_without_prices(spark, folder):
    return prices.tickers_without_prices(read_tickers(spark, folder), read_price_bars(spark, folder))


def price_master_build(spark, folder, start=prices.DEFAULT_START, output=None):
    """Store the clean price table with its lists and report in ``output``; return its rows."""
    return builds.build_prices(read_price_bars(spark, folder), read_tickers(spark, folder),
                               output or scratch_path(spark, "price-build"), start)


def table_counts(spark, folder, start=prices.DEFAULT_START):
    return prices.table_counts(prices.price_master_build(read_price_bars(spark, folder), read_tickers(spark, folder), start))


def price_ingest_resume(spark, folder, stopped_at=None, start=prices.DEFAULT_START):
    stopped_at = stopped_at or median_fetch_time(spark, folder)
    return prices.price_ingest_resume(read_tickers(spark, folder), read_price_bars(spark, folder),
                                      stopped_at, start)


def price_session_gaps(spark, folder):
    return prices.price_session_gaps(read_price_bars(spark, folder))


def approx_tickers_per_year(spark, folder):
    return prices.approx_tickers_per_year(read_price_bars(spark, folder))


def price_history_upsert(spark, folder, cutoff=None, store=None):
    """Keep the downloads from before ``cutoff`` and the later ones as two batches of a price store, and merge them.

    Of every session the latest-fetched valid bar counts, so neither the cutoff nor
    merging a batch again changes the result.
    """
    cutoff = cutoff or median_fetch_time(spark, folder)
    store = store or scratch_path(spark, "price-store")
    bars = read_price_bars(spark, folder).filter(prices.valid_adj_close())
    append_batch(bars.filter(F.col("fetched_at") < F.lit(cutoff)), store, 0)
    append_batch(bars.filter(F.col("fetched_at") >= F.lit(cutoff)), store, 1)
    return prices.latest_valid_bars(read_batches(spark, store))


# ---------------------------------------------------------------- master list

def company_name_lookup(spark, folder):
    return master.company_name_lookup(read_earnings(spark, folder), read_tickers(spark, folder))


def statement_fetch_list(spark, folder, base=DEFAULT_STATEMENT_BASE):
    return master.statement_fetch_list(read_earnings(spark, folder), read_tickers(spark, folder), base)


def distinct_tickers(spark, folder):
    tables = {
        "earnings": read_earnings(spark, folder),
        "tickers": read_tickers(spark, folder),
        "price_bars": read_price_bars(spark, folder),
        "statement_pages": read_statement_pages(spark, folder),
    }
    return master.distinct_tickers({k: v.select("ticker") for k, v in tables.items()})


def column_profile(spark, folder, table="earnings"):
    if table not in TABLE_COLUMNS:
        raise ValueError(f"unknown table {table!r}")
    return _column_profile(read_table(spark, folder, table))


# ---------------------------------------------------------------- statements

def statement_payload_extract(spark, folder):
    return stm.statement_payload_extract(read_statement_pages(spark, folder))


def statement_records(spark, folder):
    return stm.statement_records(read_statement_pages(spark, folder))


def statement_long_form(spark, folder):
    return stm.statement_long_form(read_statement_pages(spark, folder))


def statement_wide(spark, folder):
    return stm.statement_wide(read_statement_pages(spark, folder))


def metric_name_extract(spark, folder):
    return stm.metric_name_extract(read_statement_pages(spark, folder))


def statement_shares_extract(spark, folder, output=None):
    """Store the shares table and the tickers without figures in ``output``; return the shares."""
    return builds.build_shares(read_statement_pages(spark, folder), output or scratch_path(spark, "shares-build"))


def missing_statement_tickers(spark, folder):
    return stm.missing_statement_tickers(read_earnings(spark, folder), read_statement_pages(spark, folder))


def events_with_shares(spark, folder):
    growth = ev.earnings_growth_events(read_earnings(spark, folder))
    shares = stm.statement_shares_extract(read_statement_pages(spark, folder))
    return ev.events_with_shares(growth, shares).select(
        "ticker", "report_date", ev.VALUE, "chg", "shares")


# ---------------------------------------------------------------- the study

def _study(spark, folder, as_of=None, denominator="all_rows"):
    """The event table, materialised once for the reports built on it."""
    as_of = _as_of(spark, folder, as_of)
    return materialize(st.event_study_table(
        read_earnings(spark, folder), read_price_bars(spark, folder),
        read_statement_pages(spark, folder), as_of, percentile_denominator=denominator))


def event_study_table(spark, folder, as_of=None, output=None):
    """Store the event table and its row count in ``output``; return its rows."""
    return builds.build_events(read_earnings(spark, folder), read_price_bars(spark, folder), read_statement_pages(spark, folder),
                               _as_of(spark, folder, as_of), output or scratch_path(spark, "event-build"))


def event_study_table_as_written(spark, folder, as_of=None):
    as_of = _as_of(spark, folder, as_of)
    return st.event_study_table_as_written(read_earnings(spark, folder), read_price_bars(spark, folder),
                                           read_statement_pages(spark, folder), as_of)


def yield_rank_max(spark, folder, as_of=None):
    ranked = rank_max(_study(spark, folder, as_of), "ni_to_mcap_ratio", out="rank")
    return ranked.select("ticker", "report_date", "ni_to_mcap_ratio", "rank")


def yield_percentile_score(spark, folder, as_of=None, denominator="all_rows"):
    """The event table's own pooled score: it ranks exactly these rows."""
    as_of = _as_of(spark, folder, as_of)
    study = st.event_study_table(read_earnings(spark, folder), read_price_bars(spark, folder),
                                 read_statement_pages(spark, folder), as_of,
                                 percentile_denominator=denominator)
    return study.select("ticker", "report_date", "ni_to_mcap_ratio", F.col("x_percentile").alias("score"))


def approx_yield_percentile(spark, folder, as_of=None):
    scored = approx_percentile_score(_study(spark, folder, as_of), "ni_to_mcap_ratio", out="score")
    return scored.select("ticker", "report_date", "ni_to_mcap_ratio", "score")


def equal_width_buckets(spark, folder, as_of=None, x_bins=st.X_BINS, y_bins=st.Y_BINS):
    bucketed = st.bucketed_events(_study(spark, folder, as_of), x_bins, y_bins)
    return bucketed.select("ticker", "report_date", "x_percentile", "chg", "x", "y")


def return_grid_1y(spark, folder, as_of=None):
    return st.return_grid(_study(spark, folder, as_of), "1y")


def return_grid_6m(spark, folder, as_of=None):
    return st.return_grid(_study(spark, folder, as_of), "6m")


def return_grid_2y(spark, folder, as_of=None):
    return st.return_grid(_study(spark, folder, as_of), "2y")


def return_grid_pivot(spark, folder, as_of=None):
    return reports.return_grid_pivot(return_grid_1y(spark, folder, as_of))


def bucket_maxima(spark, folder, as_of=None):
    return reports.bucket_maxima(_study(spark, folder, as_of))


def robust_stddev_range(spark, folder, as_of=None):
    return reports.robust_stddev_range(return_grid_1y(spark, folder, as_of))


def return_grid_by_report_year(spark, folder, as_of=None):
    return reports.return_grid_by_report_year(_study(spark, folder, as_of))


def return_grid_by_sector(spark, folder, as_of=None):
    return reports.return_grid_by_sector(_study(spark, folder, as_of), read_tickers(spark, folder))


def return_grid_by_exchange(spark, folder, as_of=None):
    return reports.return_grid_by_exchange(_study(spark, folder, as_of), read_tickers(spark, folder))


def return_quantiles_by_growth_bucket(spark, folder, as_of=None):
    return reports.return_quantiles_by_growth_bucket(_study(spark, folder, as_of))


def return_factor_regression(spark, folder, as_of=None):
    return reports.return_factor_regression(_study(spark, folder, as_of))


def first_rows_sample(spark, folder, as_of=None, n=10):
    return reports.first_rows_sample(_study(spark, folder, as_of), n)


def ticker_event_funnel(spark, folder, as_of=None):
    as_of = _as_of(spark, folder, as_of)
    earnings = read_earnings(spark, folder)
    return reports.ticker_event_funnel(
        earn.counted_earnings(earnings), ev.earnings_growth_events(earnings),
        _study(spark, folder, as_of), as_of)


def event_study_csv_roundtrip(spark, folder, as_of=None):
    """Write the event table as header CSV to a fresh folder and read it back."""
    path = scratch_path(spark, "event-study-csv")
    write_csv(_study(spark, folder, as_of), path)
    return read_csv_typed(spark, path, STUDY_SCHEMA)


def event_study_table_partitioned(spark, folder, as_of=None, files_per_year=4):
    """Store the event table partitioned by report year and read it back.

    Later reports that filter on ``report_year`` scan only those years.
    """
    path = scratch_path(spark, "event-study-by-year")
    write_by_year(_study(spark, folder, as_of), path, files_per_year=files_per_year)
    return spark.read.parquet(path).select(*st.STUDY_COLUMNS, "report_year")


# ---------------------------------------------------------------- beyond the plain study

def event_study_as_published(spark, folder, as_of=None):
    return published.event_study_as_published(read_earnings(spark, folder), read_price_bars(spark, folder),
                                              read_statement_pages(spark, folder), _as_of(spark, folder, as_of))


def price_history_rebased(spark, folder):
    return rebased.price_history_rebased(read_price_bars(spark, folder))


def post_event_volatility_grid(spark, folder, as_of=None):
    return volatility.post_event_volatility_grid(_study(spark, folder, as_of), read_price_bars(spark, folder))


def earnings_yield_backtest(spark, folder, start=prices.DEFAULT_START, as_of=None):
    return backtest.earnings_yield_backtest(read_earnings(spark, folder), read_price_bars(spark, folder),
                                            read_statement_pages(spark, folder), start, _as_of(spark, folder, as_of))


def market_adjusted_returns(spark, folder):
    returns = materialize(event_forward_returns(spark, folder), "event-returns")
    return market.market_adjusted_returns(returns, read_price_bars(spark, folder))


def ttm_income_from_statements(spark, folder):
    return earn.reconcile_ttm(read_earnings(spark, folder), stm.statement_ttm(read_statement_pages(spark, folder)))


def return_grid_by_size(spark, folder, as_of=None):
    return reports.return_grid_by_size(_study(spark, folder, as_of))


def daily_valuation_history(spark, folder):
    return valuation.daily_valuation_history(read_earnings(spark, folder), read_price_bars(spark, folder),
                                             read_statement_pages(spark, folder))


def yield_growth_screen(spark, folder, as_of=None):
    as_of = _as_of(spark, folder, as_of)
    return valuation.yield_growth_screen(read_earnings(spark, folder), read_price_bars(spark, folder),
                                         read_statement_pages(spark, folder), _study(spark, folder, as_of), as_of)


def grid_out_of_sample(spark, folder, as_of=None):
    return foresight.grid_out_of_sample(_study(spark, folder, as_of))


def publication_drift(spark, folder, before=20, after=60):
    return drift.publication_drift(read_earnings(spark, folder), read_price_bars(spark, folder), before, after)


def statement_signal_scan(spark, folder):
    return signals.statement_signal_scan(read_statement_pages(spark, folder), read_price_bars(spark, folder))
