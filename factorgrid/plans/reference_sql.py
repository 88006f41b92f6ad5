"""Independent SQL statements of what the study's queries return.

They are written for DuckDB over the raw tables registered as views
(``tickers``, ``earnings``, ``price_bars``, ``statement_pages``) and use
different formulations from the Spark code where one exists: ``ASOF JOIN``
for the forward price lookup and plain ordered windows for ranks.  Tests
run them next to the Spark jobs and compare the results.  ``as_of`` is the
last session in the price bars, as in the jobs.
"""

from __future__ import annotations

AS_OF = "(SELECT max(trade_date) FROM price_bars)"

# Counted earnings rows and per-ticker growth events.
GROWTH_EVENTS_CTE = """
counted AS (
    SELECT ticker, report_date,
           CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS ttm_net_income_m
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, report_date
                                     ORDER BY filed_at DESC, line_no DESC) AS rn
        FROM earnings) WHERE rn = 1
),
lagged AS (
    SELECT ticker, report_date, ttm_net_income_m,
           lag(ttm_net_income_m, 4) OVER (PARTITION BY ticker ORDER BY report_date) AS prev_ttm_net_income_m
    FROM counted
),
growth AS (
    SELECT * FROM (
        SELECT ticker, report_date, ttm_net_income_m, prev_ttm_net_income_m,
               CASE WHEN prev_ttm_net_income_m = 0
                    THEN CASE WHEN ttm_net_income_m > 0 THEN 'Infinity'::DOUBLE END
                    ELSE ttm_net_income_m / prev_ttm_net_income_m - 1 END AS chg
        FROM lagged
        WHERE ttm_net_income_m >= 0 AND prev_ttm_net_income_m >= 0)
    WHERE chg IS NOT NULL
)"""

# Latest valid adjusted close per session.
SESSION_PRICES_CTE = """
session_prices AS (
    SELECT ticker, trade_date, arg_max(adj_close, fetched_at) AS adj_close
    FROM price_bars
    WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
    GROUP BY ticker, trade_date
)"""

# Shares outstanding from the latest usable statement page of each ticker.
SHARES_CTE = """
payloads AS (
    SELECT page_id, ticker, fetched_at, http_status,
           CASE WHEN position('originalData =' IN html) > 0
                THEN replace(split_part(string_split(html, 'originalData =')[-1], 'var ', 1), ';', '')
           END AS payload
    FROM statement_pages
),
usable AS (
    SELECT * FROM payloads
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
),
latest_page AS (
    SELECT ticker, payload FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM usable) WHERE rn = 1
),
records AS (
    SELECT ticker, rec
    FROM latest_page, unnest(json_extract(payload::JSON, '$[*]')) AS r(rec)
),
named AS (
    SELECT ticker, rec, rec->>'field_name' AS field_name,
           CASE WHEN position('>' IN rec->>'field_name') > 0
                THEN split_part(split_part(rec->>'field_name', '>', 2), '<', 1) END AS metric
    FROM records
),
long_form AS (
    SELECT ticker, try_cast(k AS DATE) AS report_date, metric, rec->>k AS raw_value
    FROM named, unnest(json_keys(rec)) AS u(k)
    WHERE metric IS NOT NULL AND regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(k AS DATE) IS NOT NULL
),
shares AS (
    SELECT ticker, report_date,
           CASE WHEN regexp_full_match(raw_value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN CAST(raw_value AS DOUBLE) * 1e6 ELSE 0.0 END AS shares
    FROM long_form WHERE metric = 'Shares Outstanding'
)"""

# Prices at a horizon: the nearest session on or after the nominal day,
# accepted when it is at most three days later.
_HORIZON_PRICE = """
h{h} AS (
    SELECT e.ticker, e.report_date,
           CASE WHEN sp.trade_date <= e.report_date + INTERVAL {h3} DAY THEN sp.adj_close END AS p
    FROM keys e ASOF LEFT JOIN session_prices sp
      ON e.ticker = sp.ticker AND sp.trade_date >= e.report_date + INTERVAL {h} DAY
)"""

EVENT_STUDY_TABLE_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SESSION_PRICES_CTE},
{SHARES_CTE},
events AS (
    SELECT g.*, s.shares FROM growth g JOIN shares s USING (ticker, report_date)
    WHERE g.report_date <= {AS_OF} - INTERVAL 730 DAY AND g.chg BETWEEN -0.5 AND 0.5
),
keys AS (SELECT DISTINCT ticker, report_date FROM events),
{_HORIZON_PRICE.format(h=0, h3=3)},
{_HORIZON_PRICE.format(h=182, h3=185)},
{_HORIZON_PRICE.format(h=365, h3=368)},
{_HORIZON_PRICE.format(h=730, h3=733)},
priced AS (
    SELECT e.ticker, e.report_date,
           e.ttm_net_income_m * 1e6 AS ttm_net_income, e.prev_ttm_net_income_m * 1e6 AS prev_ttm_net_income,
           e.chg, h0.p AS price, h182.p AS price_6m, h365.p AS price_1y, h730.p AS price_2y, e.shares
    FROM events e
    JOIN h0 USING (ticker, report_date) JOIN h182 USING (ticker, report_date)
    JOIN h365 USING (ticker, report_date) JOIN h730 USING (ticker, report_date)
),
valued AS (
    SELECT *, price_6m / price - 1 AS return_6m, price_1y / price - 1 AS return_1y,
           price_2y / price - 1 AS return_2y, price * shares AS mcap,
           CASE WHEN price * shares = 0
                THEN CASE WHEN ttm_net_income > 0 THEN 'Infinity'::DOUBLE
                          WHEN ttm_net_income < 0 THEN '-Infinity'::DOUBLE END
                ELSE ttm_net_income / (price * shares) END AS ni_to_mcap_ratio
    FROM priced
)
SELECT ticker, report_date, ttm_net_income, prev_ttm_net_income, chg, price, price_6m, price_1y,
       price_2y, shares, return_6m, return_1y, return_2y, mcap, ni_to_mcap_ratio,
       CASE WHEN ni_to_mcap_ratio IS NOT NULL AND count(*) OVER () > 1
            THEN 1e2 * (count(ni_to_mcap_ratio) OVER (ORDER BY ni_to_mcap_ratio
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)
                 / (count(*) OVER () - 1) END AS x_percentile
FROM valued
"""

_BIN = """(CASE WHEN {v} IS NULL THEN NULL ELSE (
    SELECT count(*) FROM range(1, {k}) AS e(i)
    WHERE e.i * ((r.{hi} - r.{lo}) / {k}) + r.{lo} < {v}) END)::INTEGER"""

BUCKETED_EVENTS_CTE = f"""
study AS ({EVENT_STUDY_TABLE_SQL}),
dist AS (SELECT DISTINCT * FROM study),
raw_range AS (
    SELECT min(x_percentile) AS xlo0, max(x_percentile) AS xhi0,
           min(chg * 1e2) AS ylo0, max(chg * 1e2) AS yhi0 FROM dist
),
ranges AS (
    SELECT CASE WHEN xlo0 = xhi0 THEN xlo0 - CASE WHEN xlo0 = 0 THEN 0.001 ELSE abs(xlo0) * 0.001 END ELSE xlo0 END AS xlo,
           CASE WHEN xlo0 = xhi0 THEN xhi0 + CASE WHEN xlo0 = 0 THEN 0.001 ELSE abs(xlo0) * 0.001 END ELSE xhi0 END AS xhi,
           CASE WHEN ylo0 = yhi0 THEN ylo0 - CASE WHEN ylo0 = 0 THEN 0.001 ELSE abs(ylo0) * 0.001 END ELSE ylo0 END AS ylo,
           CASE WHEN ylo0 = yhi0 THEN yhi0 + CASE WHEN ylo0 = 0 THEN 0.001 ELSE abs(ylo0) * 0.001 END ELSE yhi0 END AS yhi
    FROM raw_range
),
bucketed AS (
    SELECT d.*, {_BIN.format(v='d.x_percentile', k=5, lo='xlo', hi='xhi')} AS x,
                {_BIN.format(v='d.chg * 1e2', k=10, lo='ylo', hi='yhi')} AS y
    FROM dist d, ranges r
)"""


def return_grid_sql(return_column: str) -> str:
    """Cell statistics of one forward-return column."""
    return f"""
WITH {BUCKETED_EVENTS_CTE}
SELECT x, y, count({return_column}) AS n, avg({return_column}) AS mean_return,
       stddev_samp({return_column}) AS stddev_return
FROM bucketed WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY x, y
"""


RETURN_GRID_1Y_SQL = return_grid_sql("return_1y")
RETURN_GRID_6M_SQL = return_grid_sql("return_6m")
RETURN_GRID_2Y_SQL = return_grid_sql("return_2y")

GROWTH_EVENTS_SQL = f"WITH {GROWTH_EVENTS_CTE} SELECT * FROM growth"

SHARES_EXTRACT_SQL = f"WITH {SHARES_CTE} SELECT * FROM shares"

EARNINGS_VALIDATED_LOAD_SQL = """
SELECT ticker, report_date,
       CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS ttm_net_income_m,
       filed_at, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, report_date
                                   ORDER BY filed_at DESC, line_no DESC) AS rn FROM earnings)
WHERE rn = 1
"""

EARNINGS_QUARANTINE_SQL = """
WITH ranked AS (
    SELECT *, first_value(ttm_net_income_m) OVER w AS kept_value, first_value(filed_at) OVER w AS kept_filed,
           row_number() OVER w AS rn
    FROM earnings
    WINDOW w AS (PARTITION BY ticker, report_date ORDER BY filed_at DESC, line_no DESC)
)
SELECT ticker, report_date,
       CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS ttm_net_income_m,
       filed_at, line_no,
       CASE WHEN ((ttm_net_income_m IS NULL AND kept_value IS NULL)
                  OR (isnan(ttm_net_income_m) AND isnan(kept_value))
                  OR ttm_net_income_m = kept_value) AND filed_at = kept_filed
            THEN 'repeat' ELSE 'superseded' END AS reason
FROM ranked WHERE rn > 1
"""

EARNINGS_RESTATEMENTS_SQL = """
WITH v AS (
    SELECT ticker, report_date, filed_at, line_no,
           CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS val
    FROM earnings
),
g AS (
    SELECT ticker, report_date, count(*) AS versions,
           count(DISTINCT val) + max(CASE WHEN val IS NULL THEN 1 ELSE 0 END) AS distinct_values,
           arg_min(val, (filed_at, line_no)) AS first_value, min(filed_at) AS first_filed_at,
           arg_max(val, (filed_at, line_no)) AS latest_value, max(filed_at) AS latest_filed_at
    FROM v GROUP BY ticker, report_date
)
SELECT ticker, report_date, versions, first_value, first_filed_at, latest_value, latest_filed_at,
       CASE WHEN first_value <> 0 THEN latest_value / first_value - 1 END AS change
FROM g WHERE distinct_values >= 2
"""

TTM_LAG_FILE_ORDER_SQL = """
SELECT line_no, ticker, report_date, v AS ttm_net_income_m, lag(v, 4) OVER (ORDER BY line_no) AS prev_ttm_net_income_m
FROM (SELECT *, CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS v FROM earnings)
"""

EVENT_ENTRY_PRICES_SQL = f"""
WITH {SESSION_PRICES_CTE},
keys AS (SELECT DISTINCT ticker, report_date FROM earnings)
SELECT k.ticker, k.report_date,
       CASE WHEN sp.trade_date <= k.report_date + INTERVAL 3 DAY THEN (sp.trade_date - k.report_date)::INTEGER END AS "offset",
       CASE WHEN sp.trade_date <= k.report_date + INTERVAL 3 DAY THEN sp.adj_close END AS price
FROM keys k ASOF LEFT JOIN session_prices sp ON k.ticker = sp.ticker AND sp.trade_date >= k.report_date
"""

HORIZON_PRICES_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SESSION_PRICES_CTE},
keys AS (SELECT ticker, report_date FROM growth),
{_HORIZON_PRICE.format(h=0, h3=3)},
{_HORIZON_PRICE.format(h=182, h3=185)},
{_HORIZON_PRICE.format(h=365, h3=368)},
{_HORIZON_PRICE.format(h=730, h3=733)}
SELECT k.ticker, k.report_date, CAST(k.report_date + INTERVAL 182 DAY AS DATE) AS date_6m,
       CAST(k.report_date + INTERVAL 365 DAY AS DATE) AS date_1y, CAST(k.report_date + INTERVAL 730 DAY AS DATE) AS date_2y,
       h0.p AS price, h182.p AS price_6m, h365.p AS price_1y, h730.p AS price_2y
FROM keys k JOIN h0 USING (ticker, report_date) JOIN h182 USING (ticker, report_date)
JOIN h365 USING (ticker, report_date) JOIN h730 USING (ticker, report_date)
"""

PRICE_MASTER_BUILD_SQL = """
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
      FROM price_bars
      WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND trade_date >= DATE '2013-01-01'
        AND ticker IN (SELECT ticker FROM tickers))
WHERE rn = 1
"""

PRICE_BAR_CONFLICTS_SQL = """
SELECT ticker, trade_date, count(DISTINCT fetched_at) AS downloads, min(adj_close) AS min_adj_close,
       max(adj_close) AS max_adj_close, arg_max(adj_close, fetched_at) AS kept_adj_close,
       max(adj_close) / min(adj_close) - 1 AS rel_spread
FROM price_bars WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
GROUP BY ticker, trade_date HAVING count(DISTINCT adj_close) >= 2
"""

TICKERS_WITHOUT_PRICES_SQL = """
SELECT t.ticker, (SELECT count(*) FROM price_bars p WHERE p.ticker = t.ticker) AS bar_rows
FROM (SELECT DISTINCT ticker FROM tickers) t
WHERE NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = t.ticker
                  AND p.adj_close IS NOT NULL AND NOT isnan(p.adj_close))
"""

COMPANY_NAME_LOOKUP_SQL = """
SELECT e.ticker,
       coalesce(translate((SELECT min(comp_name COLLATE "binary") FROM tickers t WHERE t.ticker = e.ticker), '[]''"', ''), '') AS comp_name,
       (SELECT count(DISTINCT comp_name) FROM tickers t WHERE t.ticker = e.ticker) AS names
FROM (SELECT DISTINCT ticker FROM earnings) e
"""

STATEMENT_LONG_FORM_SQL = f"WITH {SHARES_CTE} SELECT ticker, report_date, metric, raw_value FROM long_form"

PRICE_SESSION_GAPS_SQL = """
WITH sessions AS (SELECT DISTINCT trade_date FROM price_bars),
spans AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
                 count(DISTINCT trade_date) AS present FROM price_bars GROUP BY ticker)
SELECT s.ticker, s.first_date, s.last_date,
       (SELECT count(*) FROM sessions d WHERE d.trade_date BETWEEN s.first_date AND s.last_date) AS expected,
       s.present,
       (SELECT count(*) FROM sessions d WHERE d.trade_date BETWEEN s.first_date AND s.last_date) - s.present AS missing
FROM spans s
"""

GROWTH_HISTOGRAM_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
v AS (SELECT CASE WHEN chg >= 0.32 THEN 0.32 WHEN chg <= -0.2 THEN -0.2 ELSE chg END AS v FROM growth),
r AS (SELECT min(v) AS lo, max(v) AS hi, greatest(1, ceil((max(v) - min(v)) / 0.04))::INTEGER AS nb FROM v),
b AS (SELECT least(floor((v - lo) / 0.04)::INTEGER, nb - 1) AS bin FROM v, r)
SELECT g.bin::INTEGER AS bin, r.lo + g.bin * 0.04 AS lower, r.lo + (g.bin + 1) * 0.04 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM r, range(0, (SELECT nb FROM r)) AS g(bin)
WHERE r.lo IS NOT NULL
"""

YIELD_RANK_MAX_SQL = f"""
WITH study AS ({EVENT_STUDY_TABLE_SQL})
SELECT ticker, report_date, ni_to_mcap_ratio,
       CASE WHEN ni_to_mcap_ratio IS NOT NULL THEN
           (SELECT count(*) FROM study s2 WHERE s2.ni_to_mcap_ratio <= s1.ni_to_mcap_ratio) END AS rank
FROM study s1
"""

BUCKET_MAXIMA_SQL = f"""
WITH {BUCKETED_EVENTS_CTE}
SELECT 'x' AS axis, x AS bucket, max(ni_to_mcap_ratio) AS max_value FROM bucketed WHERE x IS NOT NULL GROUP BY x
UNION ALL
SELECT 'y', y, max(chg) FROM bucketed WHERE y IS NOT NULL GROUP BY y
"""

ROBUST_STDDEV_RANGE_SQL = f"""
WITH grid AS ({RETURN_GRID_1Y_SQL})
SELECT quantile_cont(stddev_return, 0.02) AS low, quantile_cont(stddev_return, 0.98) AS high,
       count(stddev_return) AS cells
FROM grid
"""

TICKER_EVENT_FUNNEL_SQL = f"""
WITH study AS ({EVENT_STUDY_TABLE_SQL}),
{GROWTH_EVENTS_CTE}
SELECT t.ticker,
       (SELECT count(*) FROM counted c WHERE c.ticker = t.ticker) AS quarters,
       (SELECT count(*) FROM growth g WHERE g.ticker = t.ticker) AS growth,
       (SELECT count(*) FROM growth g WHERE g.ticker = t.ticker
          AND g.report_date <= {AS_OF} - INTERVAL 730 DAY AND g.chg BETWEEN -0.5 AND 0.5) AS eligible,
       (SELECT count(*) FROM study s WHERE s.ticker = t.ticker) AS with_shares,
       (SELECT count(price) FROM study s WHERE s.ticker = t.ticker) AS with_price,
       (SELECT count(return_1y) FROM study s WHERE s.ticker = t.ticker) AS with_return_1y
FROM (SELECT DISTINCT ticker FROM earnings) t
"""

# Growth-event views: the lag, clipping, range and age filters.
TTM_LAG_PER_TICKER_SQL = f"WITH {GROWTH_EVENTS_CTE} SELECT * FROM lagged"

GROWTH_CLIPPED_SQL = f"""
WITH {GROWTH_EVENTS_CTE}
SELECT ticker, report_date, chg,
       CASE WHEN chg >= 0.32 THEN 0.32 WHEN chg <= -0.2 THEN -0.2 ELSE chg END AS chg_clipped
FROM growth
"""

GROWTH_IN_RANGE_SQL = f"WITH {GROWTH_EVENTS_CTE} SELECT * FROM growth WHERE chg BETWEEN -0.5 AND 0.5"

MATURE_EVENTS_SQL = f"WITH {GROWTH_EVENTS_CTE} SELECT * FROM growth WHERE report_date <= {AS_OF} - INTERVAL 730 DAY"

EVENTS_WITH_SHARES_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SHARES_CTE}
SELECT g.ticker, g.report_date, g.ttm_net_income_m, g.chg, s.shares
FROM growth g JOIN shares s USING (ticker, report_date)
"""

EVENT_FORWARD_RETURNS_SQL = f"""
WITH hp AS ({HORIZON_PRICES_SQL})
SELECT ticker, report_date, price_6m / nullif(price, 0) - 1 AS return_6m,
       price_1y / nullif(price, 0) - 1 AS return_1y, price_2y / nullif(price, 0) - 1 AS return_2y
FROM hp
"""

# Exact-day probes: every growth event at each of the sixteen day offsets.
EXACT_DATE_PRICES_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SESSION_PRICES_CTE},
offsets AS (SELECT h + k AS o FROM (VALUES (0), (182), (365), (730)) AS hs(h), range(0, 4) AS ks(k))
SELECT g.ticker, g.report_date, o.o::INTEGER AS "offset", CAST(g.report_date + o.o * INTERVAL 1 DAY AS DATE) AS probe_date,
       sp.adj_close AS price
FROM growth g CROSS JOIN offsets o
LEFT JOIN session_prices sp ON sp.ticker = g.ticker AND sp.trade_date = CAST(g.report_date + o.o * INTERVAL 1 DAY AS DATE)
"""

# How far the forward lookup looked, per horizon, over all growth events.
ASOF_PRICE_COVERAGE_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SESSION_PRICES_CTE},
horizons AS (SELECT * FROM (VALUES ('0d', 0), ('6m', 182), ('1y', 365), ('2y', 730)) AS t(horizon, h)),
firsts AS (
    SELECT g.ticker, g.report_date, hz.horizon,
           (SELECT min(sp.trade_date - (g.report_date + hz.h * INTERVAL 1 DAY)::DATE) FROM session_prices sp
            WHERE sp.ticker = g.ticker AND sp.trade_date BETWEEN (g.report_date + hz.h * INTERVAL 1 DAY)::DATE
                                                            AND (g.report_date + (hz.h + 3) * INTERVAL 1 DAY)::DATE) AS off
    FROM growth g CROSS JOIN horizons hz
)
SELECT horizon, count(*) AS events, count(*) FILTER (WHERE off = 0) AS found_0,
       count(*) FILTER (WHERE off = 1) AS found_1, count(*) FILTER (WHERE off = 2) AS found_2,
       count(*) FILTER (WHERE off = 3) AS found_3, count(*) FILTER (WHERE off IS NULL) AS missing
FROM firsts GROUP BY horizon
"""

# Price-table views.
LISTED_PRICE_BARS_SQL = """
SELECT * FROM price_bars p WHERE EXISTS (SELECT 1 FROM tickers t WHERE t.ticker = p.ticker)
"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM price_bars"

TABLE_COUNTS_SQL = f"""
WITH pm AS ({PRICE_MASTER_BUILD_SQL})
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM pm
"""

DISTINCT_TICKERS_SQL = """
SELECT 'earnings' AS source, ticker, count(*) AS rows FROM earnings GROUP BY ticker
UNION ALL SELECT 'tickers', ticker, count(*) FROM tickers GROUP BY ticker
UNION ALL SELECT 'price_bars', ticker, count(*) FROM price_bars GROUP BY ticker
UNION ALL SELECT 'statement_pages', ticker, count(*) FROM statement_pages GROUP BY ticker
"""


def statement_fetch_list_sql(base: str) -> str:
    """Fetch addresses from the company names, for a given address base."""
    return f"""
WITH names AS ({COMPANY_NAME_LOOKUP_SQL})
SELECT ticker, comp_name, '{base.rstrip('/')}/' || ticker || '/' || comp_name || '/income-statement?freq=Q' AS url
FROM names
"""


# Views of the event table.
YIELD_PERCENTILE_SCORE_SQL = f"""
WITH study AS ({EVENT_STUDY_TABLE_SQL})
SELECT ticker, report_date, ni_to_mcap_ratio, x_percentile AS score FROM study
"""

EVENT_STUDY_CSV_ROUNDTRIP_SQL = EVENT_STUDY_TABLE_SQL

FIRST_ROWS_SAMPLE_SQL = f"""
WITH study AS ({EVENT_STUDY_TABLE_SQL})
SELECT ticker, report_date, chg, price, return_1y, ni_to_mcap_ratio, x_percentile
FROM study
ORDER BY ticker, report_date, ttm_net_income NULLS FIRST, prev_ttm_net_income NULLS FIRST, chg NULLS FIRST,
         price NULLS FIRST, price_6m NULLS FIRST, price_1y NULLS FIRST, price_2y NULLS FIRST, shares NULLS FIRST,
         return_6m NULLS FIRST, return_1y NULLS FIRST, return_2y NULLS FIRST, mcap NULLS FIRST,
         ni_to_mcap_ratio NULLS FIRST, x_percentile NULLS FIRST
LIMIT 10
"""

EQUAL_WIDTH_BUCKETS_SQL = f"""
WITH {BUCKETED_EVENTS_CTE}
SELECT ticker, report_date, x_percentile, chg, x, y FROM bucketed
"""

RETURN_GRID_BY_REPORT_YEAR_SQL = f"""
WITH {BUCKETED_EVENTS_CTE}
SELECT year(report_date) AS year, x, y, count(return_1y) AS n, avg(return_1y) AS mean_return,
       stddev_samp(return_1y) AS stddev_return
FROM bucketed WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY year(report_date), x, y
"""


def return_grid_by_listing_sql(column: str) -> str:
    """The 1-year grid per smallest non-null master-list value of ``column``."""
    return f"""
WITH {BUCKETED_EVENTS_CTE},
attr AS (SELECT ticker, min({column}) AS {column} FROM tickers GROUP BY ticker)
SELECT a.{column}, b.x, b.y, count(b.return_1y) AS n, avg(b.return_1y) AS mean_return,
       stddev_samp(b.return_1y) AS stddev_return
FROM bucketed b LEFT JOIN attr a ON a.ticker = b.ticker
WHERE b.x IS NOT NULL AND b.y IS NOT NULL
GROUP BY a.{column}, b.x, b.y
"""


RETURN_GRID_BY_SECTOR_SQL = return_grid_by_listing_sql("sector")
RETURN_GRID_BY_EXCHANGE_SQL = return_grid_by_listing_sql("exchange")

EVENT_STUDY_TABLE_PARTITIONED_SQL = f"""
SELECT *, year(report_date) AS report_year FROM ({EVENT_STUDY_TABLE_SQL})
"""

# Gaussian kernel density of clipped growth at 200 points, Scott's bandwidth.
GROWTH_DENSITY_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
v AS (SELECT CASE WHEN chg >= 0.32 THEN 0.32 WHEN chg <= -0.2 THEN -0.2 ELSE chg END AS v FROM growth),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT r.i, s.lo + r.i * (s.hi - s.lo) / 199 AS point, s.n, s.sd * pow(s.n, -0.2) AS h
      FROM s, range(0, 200) AS r(i) WHERE s.n >= 2 AND s.sd > 0),
d AS (SELECT g.i, g.point, g.n, g.h,
             avg(exp(-pow((g.point - v.v) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) AS density
      FROM g, v GROUP BY g.i, g.point, g.n, g.h)
SELECT i::INTEGER AS i, point, density, density * n * 0.04 AS scaled_density, h AS bandwidth FROM d
"""

RETURN_GRID_PIVOT_SQL = f"""
WITH grid AS ({RETURN_GRID_1Y_SQL}),
stacked AS (
    SELECT 'mean' AS statistic, y, x, mean_return::DOUBLE AS value FROM grid
    UNION ALL SELECT 'count', y, x, n::DOUBLE FROM grid
    UNION ALL SELECT 'stddev', y, x, stddev_return::DOUBLE FROM grid
)
SELECT statistic, y::INTEGER AS y,
       max(value) FILTER (WHERE x = 0) AS x0, max(value) FILTER (WHERE x = 1) AS x1,
       max(value) FILTER (WHERE x = 2) AS x2, max(value) FILTER (WHERE x = 3) AS x3,
       max(value) FILTER (WHERE x = 4) AS x4
FROM stacked GROUP BY statistic, y
"""

MISSING_STATEMENT_TICKERS_SQL = f"""
WITH {SHARES_CTE},
page_counts AS (SELECT ticker, count(*) AS pages FROM statement_pages GROUP BY ticker)
SELECT e.ticker,
       CASE WHEN pc.pages IS NULL THEN 'no_page'
            WHEN NOT EXISTS (SELECT 1 FROM usable u WHERE u.ticker = e.ticker) THEN 'no_usable_page'
            ELSE 'no_shares_metric' END AS reason,
       coalesce(pc.pages, 0) AS pages
FROM (SELECT DISTINCT ticker FROM earnings WHERE ticker IS NOT NULL) e
LEFT JOIN page_counts pc ON pc.ticker = e.ticker
WHERE NOT EXISTS (SELECT 1 FROM shares s WHERE s.ticker = e.ticker)
"""

# The original study's table: the year-ago value is the value four lines
# earlier in the whole feed, and the entry price is the day +730 price
# (else +733); the other horizons are exact-day prices.
EVENT_STUDY_TABLE_AS_WRITTEN_SQL = f"""
WITH {SESSION_PRICES_CTE},
{SHARES_CTE},
lagged AS (
    SELECT ticker, report_date, v AS ttm_net_income_m, lag(v, 4) OVER (ORDER BY line_no) AS prev_ttm_net_income_m
    FROM (SELECT *, CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS v FROM earnings)
),
growth AS (
    SELECT * FROM (
        SELECT ticker, report_date, ttm_net_income_m, prev_ttm_net_income_m,
               CASE WHEN prev_ttm_net_income_m = 0
                    THEN CASE WHEN ttm_net_income_m > 0 THEN 'Infinity'::DOUBLE END
                    ELSE ttm_net_income_m / prev_ttm_net_income_m - 1 END AS chg
        FROM lagged
        WHERE ttm_net_income_m >= 0 AND prev_ttm_net_income_m >= 0)
    WHERE chg IS NOT NULL
),
events AS (
    SELECT g.*, s.shares FROM growth g JOIN shares s USING (ticker, report_date)
    WHERE g.report_date <= {AS_OF} - INTERVAL 730 DAY AND g.chg BETWEEN -0.5 AND 0.5
),
priced AS (
    SELECT e.ticker, e.report_date,
           e.ttm_net_income_m * 1e6 AS ttm_net_income, e.prev_ttm_net_income_m * 1e6 AS prev_ttm_net_income, e.chg,
           coalesce(
               (SELECT adj_close FROM session_prices sp WHERE sp.ticker = e.ticker
                  AND sp.trade_date = CAST(e.report_date + INTERVAL 730 DAY AS DATE)),
               (SELECT adj_close FROM session_prices sp WHERE sp.ticker = e.ticker
                  AND sp.trade_date = CAST(e.report_date + INTERVAL 733 DAY AS DATE))) AS price,
           (SELECT adj_close FROM session_prices sp WHERE sp.ticker = e.ticker
              AND sp.trade_date = CAST(e.report_date + INTERVAL 182 DAY AS DATE)) AS price_6m,
           (SELECT adj_close FROM session_prices sp WHERE sp.ticker = e.ticker
              AND sp.trade_date = CAST(e.report_date + INTERVAL 365 DAY AS DATE)) AS price_1y,
           (SELECT adj_close FROM session_prices sp WHERE sp.ticker = e.ticker
              AND sp.trade_date = CAST(e.report_date + INTERVAL 730 DAY AS DATE)) AS price_2y,
           e.shares
    FROM events e
),
valued AS (
    SELECT *, price_6m / price - 1 AS return_6m, price_1y / price - 1 AS return_1y,
           price_2y / price - 1 AS return_2y, price * shares AS mcap,
           CASE WHEN price * shares = 0
                THEN CASE WHEN ttm_net_income > 0 THEN 'Infinity'::DOUBLE
                          WHEN ttm_net_income < 0 THEN '-Infinity'::DOUBLE END
                ELSE ttm_net_income / (price * shares) END AS ni_to_mcap_ratio
    FROM priced
)
SELECT ticker, report_date, ttm_net_income, prev_ttm_net_income, chg, price, price_6m, price_1y,
       price_2y, shares, return_6m, return_1y, return_2y, mcap, ni_to_mcap_ratio,
       CASE WHEN ni_to_mcap_ratio IS NOT NULL AND count(*) OVER () > 1
            THEN 1e2 * (count(ni_to_mcap_ratio) OVER (ORDER BY ni_to_mcap_ratio
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)
                 / (count(*) OVER () - 1) END AS x_percentile
FROM valued
"""

# Chosen statement metrics as columns; the record latest in array order wins.
STATEMENT_WIDE_SQL = f"""
WITH {SHARES_CTE},
indexed AS (
    SELECT ticker, unnest(json_extract(payload::JSON, '$[*]')) AS rec,
           generate_subscripts(json_extract(payload::JSON, '$[*]'), 1) AS idx
    FROM latest_page
),
indexed_named AS (
    SELECT ticker, rec, idx,
           CASE WHEN position('>' IN rec->>'field_name') > 0
                THEN split_part(split_part(rec->>'field_name', '>', 2), '<', 1) END AS metric
    FROM indexed
),
indexed_long AS (
    SELECT ticker, try_cast(k AS DATE) AS report_date, metric, rec->>k AS raw_value, idx
    FROM indexed_named, unnest(json_keys(rec)) AS u(k)
    WHERE metric IS NOT NULL AND regexp_full_match(k, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_cast(k AS DATE) IS NOT NULL
)
SELECT ticker, report_date,
       arg_max(raw_value, idx) FILTER (WHERE metric = 'Revenue') AS revenue,
       arg_max(raw_value, idx) FILTER (WHERE metric = 'Net Income') AS net_income,
       arg_max(raw_value, idx) FILTER (WHERE metric = 'EPS - Earnings Per Share') AS eps,
       arg_max(raw_value, idx) FILTER (WHERE metric = 'Shares Outstanding') AS shares_outstanding
FROM indexed_long GROUP BY ticker, report_date
"""

# Every page's payload and whether it is a JSON array of objects.
STATEMENT_PAYLOAD_EXTRACT_SQL = f"""
WITH {SHARES_CTE},
checked AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_payload FROM payloads
)
SELECT page_id, ticker, fetched_at, http_status, payload,
       coalesce(json_type(valid_payload::JSON) = 'ARRAY'
                AND NOT EXISTS (SELECT 1 FROM unnest(json_extract(valid_payload::JSON, '$[*]')) AS u(e)
                                WHERE json_type(e) <> 'OBJECT'), false) AS parses
FROM checked
"""

# Raw metric labels over all parseable pages, any status, with their text.
METRIC_NAME_EXTRACT_SQL = f"""
WITH {SHARES_CTE},
parsed AS (SELECT payload FROM payloads WHERE json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'),
recs AS (SELECT unnest(json_extract(payload::JSON, '$[*]')) AS rec FROM parsed)
SELECT rec->>'field_name' AS field_name,
       CASE WHEN position('>' IN rec->>'field_name') > 0
            THEN split_part(split_part(rec->>'field_name', '>', 2), '<', 1) END AS metric,
       count(*) AS records
FROM recs GROUP BY rec->>'field_name'
"""

# The stored price table after every download is merged in: the latest
# valid bar of each session, over all tickers and dates.
MERGED_PRICE_TABLE_SQL = """
SELECT ticker, trade_date, open, high, low, close, adj_close, volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
      FROM price_bars WHERE adj_close IS NOT NULL AND NOT isnan(adj_close))
WHERE rn = 1
"""

# The stored event table after its refresh to the latest session.
EVENT_STUDY_TABLE_REFRESH_SQL = f"""
SELECT ticker, report_date, chg, price, return_1y, ni_to_mcap_ratio, x_percentile
FROM ({EVENT_STUDY_TABLE_SQL})
"""

# Type and present-value count of every column of the earnings feed.
COLUMN_PROFILE_SQL = """
WITH cols AS (
    SELECT ordinal_position - 1 AS position, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                          WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END AS data_type
    FROM information_schema.columns WHERE table_name = 'earnings'
),
present AS (
    SELECT column_name, count(*) AS non_null
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM earnings) ON COLUMNS(*) INTO NAME column_name VALUE v)
    GROUP BY column_name
)
SELECT c.position, c.column_name, c.data_type, coalesce(p.non_null, 0) AS non_null,
       (SELECT count(*) FROM earnings) AS total
FROM cols c LEFT JOIN present p USING (column_name)
"""

# Metric records of each ticker's latest usable page, numbered from 0 in
# array order, with the record's keys other than the label and the icon.
STATEMENT_RECORDS_SQL = f"""
WITH {SHARES_CTE},
latest_with_id AS (
    SELECT ticker, page_id, payload FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM usable) WHERE rn = 1
),
numbered AS (
    SELECT page_id, ticker, unnest(json_extract(payload::JSON, '$[*]')) AS rec,
           generate_subscripts(json_extract(payload::JSON, '$[*]'), 1) - 1 AS record_no
    FROM latest_with_id
)
SELECT page_id, ticker, record_no::INTEGER AS record_no, rec->>'field_name' AS field_name,
       map_from_entries(list_transform(
           list_filter(json_keys(rec), lambda k: k NOT IN ('field_name', 'popup_icon')),
           lambda k: struct_pack(key := k, value := rec->>k))) AS "values"
FROM numbered
"""

# The study over the clean price table: bars of companies that aren't listed, or from before 2013, don't exist.
_LISTED_GRIDS = f"""
WITH {BUCKETED_EVENTS_CTE}
SELECT '6m' AS horizon, x, y, count(return_6m) AS n, avg(return_6m) AS mean_return, stddev_samp(return_6m) AS stddev_return
FROM bucketed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
UNION ALL
SELECT '1y', x, y, count(return_1y), avg(return_1y), stddev_samp(return_1y)
FROM bucketed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
"""
STUDY_OF_LISTED_PRICES_SQL = _LISTED_GRIDS.replace(AS_OF, "(SELECT max(trade_date) FROM price_bars p0)").replace(
    "FROM price_bars\n", "FROM (SELECT * FROM price_bars WHERE ticker IN (SELECT ticker FROM tickers) AND trade_date >= DATE '2013-01-01')\n")
