"""Each job against an independent DuckDB statement of its result."""

import os

import pytest

from factorgrid.plans import jobs
from factorgrid.plans import reference_sql as R
from factorgrid.plans import reference_sql_more as M
from factorgrid.streaming import jobs as stream_jobs

from helpers import close_rows, duck_rows, rows_of

CASES = {
    "earnings_validated_load": R.EARNINGS_VALIDATED_LOAD_SQL,
    "earnings_quarantine": R.EARNINGS_QUARANTINE_SQL,
    "earnings_restatements": R.EARNINGS_RESTATEMENTS_SQL,
    "ttm_lag_file_order": R.TTM_LAG_FILE_ORDER_SQL,
    "earnings_growth_events": R.GROWTH_EVENTS_SQL,
    "event_entry_prices": R.EVENT_ENTRY_PRICES_SQL,
    "horizon_prices": R.HORIZON_PRICES_SQL,
    "price_master_build": R.PRICE_MASTER_BUILD_SQL,
    "price_bar_conflicts": R.PRICE_BAR_CONFLICTS_SQL,
    "tickers_without_prices": R.TICKERS_WITHOUT_PRICES_SQL,
    "company_name_lookup": R.COMPANY_NAME_LOOKUP_SQL,
    "statement_shares_extract": R.SHARES_EXTRACT_SQL,
    "statement_long_form": R.STATEMENT_LONG_FORM_SQL,
    "price_session_gaps": R.PRICE_SESSION_GAPS_SQL,
    "growth_distribution_histogram": R.GROWTH_HISTOGRAM_SQL,
    "event_study_table": R.EVENT_STUDY_TABLE_SQL,
    "yield_rank_max": R.YIELD_RANK_MAX_SQL,
    "return_grid_1y": R.RETURN_GRID_1Y_SQL,
    "return_grid_6m": R.RETURN_GRID_6M_SQL,
    "return_grid_2y": R.RETURN_GRID_2Y_SQL,
    "bucket_maxima": R.BUCKET_MAXIMA_SQL,
    "robust_stddev_range": R.ROBUST_STDDEV_RANGE_SQL,
    "ticker_event_funnel": R.TICKER_EVENT_FUNNEL_SQL,
    "ttm_lag_per_ticker": R.TTM_LAG_PER_TICKER_SQL,
    "growth_clipped": R.GROWTH_CLIPPED_SQL,
    "growth_in_range": R.GROWTH_IN_RANGE_SQL,
    "mature_events": R.MATURE_EVENTS_SQL,
    "events_with_shares": R.EVENTS_WITH_SHARES_SQL,
    "event_forward_returns": R.EVENT_FORWARD_RETURNS_SQL,
    "exact_date_prices": R.EXACT_DATE_PRICES_SQL,
    "asof_price_coverage": R.ASOF_PRICE_COVERAGE_SQL,
    "listed_price_bars": R.LISTED_PRICE_BARS_SQL,
    "dedupe_exact_rows": R.DEDUPE_EXACT_ROWS_SQL,
    "table_counts": R.TABLE_COUNTS_SQL,
    "distinct_tickers": R.DISTINCT_TICKERS_SQL,
    "statement_fetch_list": R.statement_fetch_list_sql(jobs.DEFAULT_STATEMENT_BASE),
    "yield_percentile_score": R.YIELD_PERCENTILE_SCORE_SQL,
    "event_study_csv_roundtrip": R.EVENT_STUDY_CSV_ROUNDTRIP_SQL,
    "first_rows_sample": R.FIRST_ROWS_SAMPLE_SQL,
    "equal_width_buckets": R.EQUAL_WIDTH_BUCKETS_SQL,
    "return_grid_by_report_year": R.RETURN_GRID_BY_REPORT_YEAR_SQL,
    "return_grid_by_sector": R.RETURN_GRID_BY_SECTOR_SQL,
    "return_grid_by_exchange": R.RETURN_GRID_BY_EXCHANGE_SQL,
    "event_study_table_partitioned": R.EVENT_STUDY_TABLE_PARTITIONED_SQL,
    "growth_distribution_density": R.GROWTH_DENSITY_SQL,
    "return_grid_pivot": R.RETURN_GRID_PIVOT_SQL,
    "missing_statement_tickers": R.MISSING_STATEMENT_TICKERS_SQL,
    "event_study_table_as_written": R.EVENT_STUDY_TABLE_AS_WRITTEN_SQL,
    "statement_wide": R.STATEMENT_WIDE_SQL,
    "statement_payload_extract": R.STATEMENT_PAYLOAD_EXTRACT_SQL,
    "metric_name_extract": R.METRIC_NAME_EXTRACT_SQL,
    "column_profile": R.COLUMN_PROFILE_SQL,
    "statement_records": R.STATEMENT_RECORDS_SQL,
    "event_study_as_published": M.EVENT_STUDY_AS_PUBLISHED_SQL,
    "post_event_volatility_grid": M.POST_EVENT_VOLATILITY_GRID_SQL,
    "earnings_yield_backtest": M.EARNINGS_YIELD_BACKTEST_SQL,
    "market_adjusted_returns": M.MARKET_ADJUSTED_RETURNS_SQL,
    "ttm_income_from_statements": M.TTM_INCOME_FROM_STATEMENTS_SQL,
    "return_grid_by_size": M.RETURN_GRID_BY_SIZE_SQL,
    "daily_valuation_history": M.DAILY_VALUATION_HISTORY_SQL,
    "yield_growth_screen": M.YIELD_GROWTH_SCREEN_SQL,
    "grid_out_of_sample": M.GRID_OUT_OF_SAMPLE_SQL,
    "publication_drift": M.PUBLICATION_DRIFT_SQL,
    "statement_signal_scan": M.STATEMENT_SIGNAL_SCAN_SQL,
}


# Study reports share one pipeline; on the odd tables one of them stands for all.
STUDY_REPORTS = {"yield_rank_max", "return_grid_6m", "return_grid_2y", "bucket_maxima",
                 "robust_stddev_range", "ticker_event_funnel", "yield_percentile_score",
                 "event_study_csv_roundtrip", "first_rows_sample", "equal_width_buckets",
                 "return_grid_by_report_year", "return_grid_by_sector", "return_grid_by_exchange",
                 "event_study_table_partitioned", "return_grid_pivot"}
PAIRS = [(n, f) for n in sorted(CASES) for f in ("sf0.01", "odd") if not (f == "odd" and n in STUDY_REPORTS)]


@pytest.mark.parametrize("name, folder_name", PAIRS)
def test_job_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, CASES[name])
    assert close_rows(got, want), (len(got), len(want), [r for r in got if r not in want][:3],
                                   [r for r in want if r not in got][:3])


STORED_CASES = {
    "price_stream_upsert": (stream_jobs.price_stream_upsert, R.MERGED_PRICE_TABLE_SQL),
    "price_history_upsert": (jobs.price_history_upsert, R.MERGED_PRICE_TABLE_SQL),
    "earnings_stream_growth": (stream_jobs.earnings_stream_growth, R.GROWTH_EVENTS_SQL),
    "statement_stream_shares": (stream_jobs.statement_stream_shares, R.SHARES_EXTRACT_SQL),
    "event_study_table_refresh": (stream_jobs.event_study_table_refresh, R.EVENT_STUDY_TABLE_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(STORED_CASES))
def test_incremental_job_matches_reference_sql(spark, sf001, name):
    job, sql = STORED_CASES[name]
    got = rows_of(job(spark, sf001))
    want = duck_rows(sf001, sql)
    assert close_rows(got, want), (len(got), len(want))
