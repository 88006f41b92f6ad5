"""Independent SQL statements of the studies beyond the plain event table, for DuckDB like those in ``reference_sql``."""

from __future__ import annotations

from factorgrid.plans.reference_sql import (
    AS_OF,
    BUCKETED_EVENTS_CTE,
    GROWTH_EVENTS_CTE,
    SESSION_PRICES_CTE,
    SHARES_CTE,
    STATEMENT_WIDE_SQL,
)


def first_price(ticker: str, day: str) -> str:
    """The first session price on ``day`` or up to three days later."""
    return (f"(SELECT arg_min(sp.adj_close, sp.trade_date) FROM session_prices sp WHERE sp.ticker = {ticker} "
            f"AND sp.trade_date BETWEEN {day} AND {day} + INTERVAL 3 DAY)")


# What a reader of the feed saw when each quarter was first published: every quarter's latest version of that time.
PUBLISHED_GROWTH_CTE = """
figures AS (SELECT ticker, report_date, filed_at, line_no,
                   CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS v FROM earnings),
quarters AS (SELECT ticker, report_date, min(filed_at) AS published_at FROM figures GROUP BY ALL),
seen AS (
    SELECT q.ticker, q.report_date AS event_date, q.published_at, f.report_date, f.v
    FROM quarters q JOIN figures f ON f.ticker = q.ticker AND f.filed_at <= q.published_at
    QUALIFY row_number() OVER (PARTITION BY q.ticker, q.report_date, f.report_date ORDER BY f.filed_at DESC, f.line_no DESC) = 1
),
compared AS (SELECT *, lag(v, 4) OVER (PARTITION BY ticker, event_date ORDER BY report_date) AS prior FROM seen),
published AS (
    SELECT ticker, report_date, published_at, (published_at AT TIME ZONE 'UTC')::DATE + 1 AS entry_date, v, prior,
           CASE WHEN prior > 0 THEN v / prior - 1 WHEN v > 0 THEN 'Infinity'::DOUBLE END AS chg
    FROM compared WHERE report_date = event_date AND v >= 0 AND prior >= 0
)"""

EVENT_STUDY_AS_PUBLISHED_SQL = f"""
WITH {PUBLISHED_GROWTH_CTE},
{SESSION_PRICES_CTE},
{SHARES_CTE},
events AS (
    SELECT p.*, s.shares, {first_price('p.ticker', 'p.entry_date')} AS price,
           {first_price('p.ticker', '(p.entry_date + 182)')} AS p6, {first_price('p.ticker', '(p.entry_date + 365)')} AS p1,
           {first_price('p.ticker', '(p.entry_date + 730)')} AS p2
    FROM published p JOIN shares s USING (ticker, report_date)
    WHERE entry_date <= {AS_OF} - 730 AND chg BETWEEN -0.5 AND 0.5
),
valued AS (
    SELECT *, price * shares AS mcap,
           CASE WHEN price * shares <> 0 THEN v * 1e6 / (price * shares)
                WHEN price * shares = 0 AND v > 0 THEN 'Infinity'::DOUBLE END AS ratio FROM events
)
SELECT ticker, report_date, published_at, entry_date, v * 1e6 AS ttm_net_income, prior * 1e6 AS prev_ttm_net_income, chg, price, shares,
       p6 / price - 1 AS return_6m, p1 / price - 1 AS return_1y, p2 / price - 1 AS return_2y, mcap, ratio AS ni_to_mcap_ratio,
       CASE WHEN ratio IS NOT NULL AND count(*) OVER () > 1 THEN
           1e2 * (count(ratio) OVER (ORDER BY ratio RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) / (count(*) OVER () - 1) END AS x_percentile
FROM valued
"""

POST_EVENT_VOLATILITY_GRID_SQL = f"""
WITH {BUCKETED_EVENTS_CTE},
{SESSION_PRICES_CTE},
keys AS (SELECT DISTINCT ticker, report_date FROM study),
paths AS (
    SELECT k.ticker, k.report_date, sp.adj_close / lag(sp.adj_close) OVER w - 1 AS move, 1 - sp.adj_close / max(sp.adj_close) OVER w AS fall
    FROM keys k JOIN session_prices sp ON sp.ticker = k.ticker AND sp.trade_date BETWEEN k.report_date AND k.report_date + 365
    WHERE sp.adj_close > 0 WINDOW w AS (PARTITION BY k.ticker, k.report_date ORDER BY sp.trade_date)
),
swings AS (SELECT ticker, report_date, stddev_samp(move) AS volatility, max(fall) AS drawdown FROM paths GROUP BY ALL)
SELECT x, y, count(volatility) AS n, avg(volatility) AS mean_volatility, avg(drawdown) AS mean_drawdown
FROM bucketed LEFT JOIN swings USING (ticker, report_date) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y
"""

EARNINGS_YIELD_BACKTEST_SQL = f"""
WITH {SESSION_PRICES_CTE},
{SHARES_CTE},
periods AS (
    SELECT d::DATE AS d, (d + INTERVAL 3 MONTH)::DATE AS n FROM generate_series(DATE '2013-01-01', {AS_OF}, INTERVAL 3 MONTH) AS g(d)
    WHERE d + INTERVAL 3 MONTH <= {AS_OF}
),
known AS (
    SELECT p.d, p.n, e.ticker, e.report_date, CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS income
    FROM periods p JOIN earnings e ON (e.filed_at AT TIME ZONE 'UTC') < p.d
    QUALIFY row_number() OVER (PARTITION BY p.d, e.ticker ORDER BY e.report_date DESC, e.filed_at DESC, e.line_no DESC) = 1
),
priced AS (
    SELECT k.*, (SELECT max(shares) FROM shares s WHERE s.ticker = k.ticker AND s.report_date = k.report_date) AS shares,
           {first_price('k.ticker', 'k.d')} AS price, {first_price('k.ticker', 'k.n')} AS following,
           (SELECT arg_max(adj_close, trade_date) FROM session_prices sp WHERE sp.ticker = k.ticker AND sp.trade_date < k.n) AS last
    FROM known k
),
held AS (SELECT *, income / (price * shares) AS yield, coalesce(following, last) / price - 1 AS r FROM priced
         WHERE income >= 0 AND shares > 0 AND price > 0),
placed AS (SELECT *, ceil(5 * (SELECT count(*) FROM held o WHERE o.d = h.d AND o.yield <= h.yield)
                          / (SELECT count(*) FROM held o WHERE o.d = h.d))::INTEGER AS fifth FROM held h),
means AS (SELECT d AS period_start, fifth, count(*) AS n, avg(r) AS mean_return FROM placed GROUP BY ALL)
SELECT *, (SELECT product(1 + e.mean_return) FROM means e WHERE e.fifth = m.fifth AND e.period_start <= m.period_start) AS value FROM means m
"""

MARKET_ADJUSTED_RETURNS_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
{SESSION_PRICES_CTE},
companies AS (SELECT DISTINCT ticker FROM session_prices),
dates AS (SELECT DISTINCT report_date FROM growth),
prices AS (
    SELECT c.ticker, d.report_date, {first_price('c.ticker', 'd.report_date')} AS p0, {first_price('c.ticker', '(d.report_date + 182)')} AS p6,
           {first_price('c.ticker', '(d.report_date + 365)')} AS p1, {first_price('c.ticker', '(d.report_date + 730)')} AS p2
    FROM companies c, dates d
),
returns AS (SELECT ticker, report_date, p6 / p0 - 1 AS r6, p1 / p0 - 1 AS r1, p2 / p0 - 1 AS r2 FROM prices WHERE p0 <> 0),
market AS (SELECT report_date, avg(r6) AS m6, avg(r1) AS m1, avg(r2) AS m2 FROM returns GROUP BY report_date)
SELECT g.ticker, g.report_date, r6 AS return_6m, m6 AS market_6m, r6 - m6 AS excess_6m, r1 AS return_1y, m1 AS market_1y,
       r1 - m1 AS excess_1y, r2 AS return_2y, m2 AS market_2y, r2 - m2 AS excess_2y
FROM growth g LEFT JOIN returns USING (ticker, report_date) LEFT JOIN market USING (report_date)
"""

TTM_INCOME_FROM_STATEMENTS_SQL = f"""
WITH {GROWTH_EVENTS_CTE},
wide AS ({STATEMENT_WIDE_SQL}),
income AS (SELECT ticker, report_date, CASE WHEN regexp_full_match(net_income, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                            THEN net_income::DOUBLE END AS v FROM wide),
added AS (
    SELECT ticker, report_date, v + lag(v, 1) OVER w + lag(v, 2) OVER w + lag(v, 3) OVER w AS total, report_date - lag(report_date, 3) OVER w AS days
    FROM income WINDOW w AS (PARTITION BY ticker ORDER BY report_date)
),
s AS (SELECT ticker, report_date, CASE WHEN days <= 300 THEN total END AS statement_ttm_m FROM added)
SELECT ticker, report_date, CASE WHEN s.ticker IS NULL THEN 'feed' WHEN c.ticker IS NULL THEN 'statements' ELSE 'both' END AS source,
       statement_ttm_m, ttm_net_income_m AS feed_ttm_m, statement_ttm_m - ttm_net_income_m AS difference
FROM s FULL JOIN counted c USING (ticker, report_date)
"""

RETURN_GRID_BY_SIZE_SQL = f"""
WITH {BUCKETED_EVENTS_CTE},
sized AS (SELECT *, greatest(ceil(3 * count(mcap) OVER (ORDER BY mcap RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  / count(mcap) OVER ()) - 1, 0)::INTEGER AS size FROM bucketed WHERE mcap IS NOT NULL)
SELECT size, x, y, count(return_1y) AS n, avg(return_1y) AS mean_return, stddev_samp(return_1y) AS stddev_return
FROM sized WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""

DAILY_VALUATION_HISTORY_SQL = f"""
WITH {SESSION_PRICES_CTE},
{SHARES_CTE},
known AS (
    SELECT sp.ticker, sp.trade_date, e.report_date, CASE WHEN isnan(ttm_net_income_m) THEN NULL ELSE ttm_net_income_m END AS v
    FROM session_prices sp JOIN earnings e ON e.ticker = sp.ticker AND (e.filed_at AT TIME ZONE 'UTC') < sp.trade_date
    QUALIFY row_number() OVER (PARTITION BY sp.ticker, sp.trade_date ORDER BY e.report_date DESC, e.filed_at DESC, e.line_no DESC) = 1
),
largest AS (SELECT ticker, report_date, max(shares) AS shares FROM shares GROUP BY ALL),
valued AS (
    SELECT sp.ticker, sp.trade_date, adj_close AS price, k.report_date, l.shares,
           CASE WHEN adj_close * shares <> 0 THEN v * 1e6 / (adj_close * shares)
                WHEN adj_close * shares = 0 AND v > 0 THEN 'Infinity'::DOUBLE
                WHEN adj_close * shares = 0 AND v < 0 THEN '-Infinity'::DOUBLE END AS earnings_yield
    FROM session_prices sp LEFT JOIN known k USING (ticker, trade_date)
    LEFT JOIN largest l ON l.ticker = sp.ticker AND l.report_date = k.report_date
)
SELECT *, CASE WHEN earnings_yield IS NOT NULL AND count(*) OVER (PARTITION BY trade_date) > 1 THEN
    1e2 * (rank() OVER (PARTITION BY trade_date ORDER BY earnings_yield NULLS LAST)
           + count(*) OVER (PARTITION BY trade_date, earnings_yield) - 2) / (count(*) OVER (PARTITION BY trade_date) - 1) END AS percentile
FROM valued
"""

YIELD_GROWTH_SCREEN_SQL = f"""
WITH {BUCKETED_EVENTS_CTE},
filed AS (SELECT * FROM earnings WHERE (filed_at AT TIME ZONE 'UTC') < {AS_OF}),
known AS (WITH {GROWTH_EVENTS_CTE.replace('FROM earnings', 'FROM filed')} SELECT * FROM growth),
{SESSION_PRICES_CTE},
{SHARES_CTE},
companies AS (
    SELECT k.ticker, k.report_date, k.chg, k.ttm_net_income_m * 1e6 AS income,
           (SELECT max(trade_date) FROM session_prices sp WHERE sp.ticker = k.ticker) AS price_date,
           (SELECT arg_max(adj_close, trade_date) FROM session_prices sp WHERE sp.ticker = k.ticker) AS price,
           (SELECT max(shares) FROM shares s WHERE s.ticker = k.ticker AND s.report_date = k.report_date) AS shares
    FROM known k WHERE k.chg BETWEEN -0.5 AND 0.5 AND k.report_date = (SELECT max(report_date) FROM filed f WHERE f.ticker = k.ticker)
),
valued AS (
    SELECT *, CASE WHEN price * shares <> 0 THEN income / (price * shares) WHEN income > 0 THEN 'Infinity'::DOUBLE END AS earnings_yield
    FROM companies WHERE price IS NOT NULL AND shares IS NOT NULL
),
scored AS (SELECT *, CASE WHEN earnings_yield IS NOT NULL THEN 1e2 * ((SELECT count(*) FROM study WHERE ni_to_mcap_ratio <= earnings_yield) - 1)
                          / ((SELECT count(*) FROM study) - 1) END AS score FROM valued),
placed AS (
    SELECT s.*, CASE WHEN score IS NOT NULL THEN
               (SELECT count(*) FROM range(1, 5) AS e(i) WHERE e.i * ((r.xhi - r.xlo) / 5) + r.xlo < score) END::INTEGER AS x,
           (SELECT count(*) FROM range(1, 10) AS e(i) WHERE e.i * ((r.yhi - r.ylo) / 10) + r.ylo < chg * 1e2)::INTEGER AS y
    FROM scored s, ranges r
),
cells AS (SELECT x, y, count(return_1y) AS n, avg(return_1y) AS mean_return, stddev_samp(return_1y) AS stddev_return
          FROM bucketed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y)
SELECT ticker, report_date, chg, price_date, price, earnings_yield, x, y, coalesce(n, 0) AS n, mean_return, stddev_return
FROM placed LEFT JOIN cells USING (x, y)
"""

GRID_OUT_OF_SAMPLE_SQL = f"""
WITH {BUCKETED_EVENTS_CTE},
usable AS (SELECT report_date, ni_to_mcap_ratio AS ratio, chg * 1e2 AS growth, return_1y AS r FROM dist
           WHERE ni_to_mcap_ratio IS NOT NULL AND isfinite(return_1y)),
years AS (SELECT DISTINCT year(report_date)::INTEGER AS year FROM usable),
training AS (SELECT y.year, u.* FROM years y JOIN usable u ON u.report_date + 368 < make_date(y.year, 1, 1)),
totals AS (SELECT year, count(*) AS n, avg(r) AS overall FROM training GROUP BY year HAVING count(*) > 1),
both_sets AS (SELECT year, true AS trains, ratio, growth, r FROM training
              UNION ALL SELECT year(report_date), false, ratio, growth, r FROM usable),
scored AS (SELECT b.*, n, overall, 1e2 * ((SELECT count(*) FROM training t WHERE t.year = b.year AND t.ratio <= b.ratio) - 1) / (n - 1) AS score
           FROM both_sets b JOIN totals USING (year)),
ends AS (SELECT year, min(score) AS xlo, max(score) AS xhi, min(growth) AS ylo, max(growth) AS yhi FROM scored WHERE trains GROUP BY year),
wide AS (SELECT year, xlo - CASE WHEN xlo < xhi THEN 0 WHEN xlo = 0 THEN 0.001 ELSE abs(xlo) * 0.001 END AS xlo,
                xhi + CASE WHEN xlo < xhi THEN 0 WHEN xlo = 0 THEN 0.001 ELSE abs(xlo) * 0.001 END AS xhi,
                ylo - CASE WHEN ylo < yhi THEN 0 WHEN ylo = 0 THEN 0.001 ELSE abs(ylo) * 0.001 END AS ylo,
                yhi + CASE WHEN ylo < yhi THEN 0 WHEN ylo = 0 THEN 0.001 ELSE abs(ylo) * 0.001 END AS yhi FROM ends),
placed AS (SELECT s.*, (SELECT count(*) FROM range(1, 5) AS e(i) WHERE e.i * ((w.xhi - w.xlo) / 5) + w.xlo < score) AS x,
                  (SELECT count(*) FROM range(1, 10) AS e(i) WHERE e.i * ((w.yhi - w.ylo) / 10) + w.ylo < growth) AS y
           FROM scored s JOIN wide w USING (year)),
cells AS (SELECT year, x, y, avg(r) AS in_cell FROM placed WHERE trains GROUP BY ALL)
SELECT year, any_value(n) AS n_train, count(*) AS n_test, avg((r - coalesce(in_cell, overall)) ** 2) AS mse_grid, avg((r - overall) ** 2) AS mse_mean
FROM placed LEFT JOIN cells USING (year, x, y) WHERE NOT trains GROUP BY year
"""

PUBLICATION_DRIFT_SQL = f"""
WITH {PUBLISHED_GROWTH_CTE},
{SESSION_PRICES_CTE},
events AS (SELECT ticker, report_date, entry_date - 1 AS day, chg * 1e2 AS growth FROM published WHERE chg BETWEEN -0.5 AND 0.5),
ends AS (SELECT min(growth) AS lo, max(growth) AS hi FROM events),
placed AS (SELECT ticker, report_date, day,
                  (SELECT count(*) FROM range(1, 10) AS e(i) WHERE e.i * ((hi - lo) / 10) + lo < growth)::INTEGER AS y FROM events, ends),
sessions AS (SELECT *, row_number() OVER w AS i, adj_close / lag(adj_close) OVER w - 1 AS move
             FROM session_prices WHERE adj_close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
moves AS (SELECT trade_date, ln(1 + coalesce(avg(move), 0)) AS step FROM sessions GROUP BY trade_date),
market AS (SELECT trade_date, exp(sum(step) OVER (ORDER BY trade_date)) AS level FROM moves),
priced AS (SELECT ticker, i, trade_date, adj_close AS p, level FROM sessions JOIN market USING (trade_date)),
started AS (SELECT e.*, s.i, s.p, s.level FROM placed e ASOF JOIN priced s ON e.ticker = s.ticker AND s.trade_date < e.day
            WHERE s.trade_date >= e.day - 3)
SELECT y, (s.i - e.i)::INTEGER AS k, count(*) AS n, avg(s.p / e.p - 1) AS mean_return, avg(s.p / e.p - s.level / e.level) AS mean_excess
FROM started e JOIN priced s ON s.ticker = e.ticker AND s.i BETWEEN e.i - 20 AND e.i + 60 GROUP BY ALL
"""

STATEMENT_SIGNAL_SCAN_SQL = f"""
WITH {SESSION_PRICES_CTE},
{SHARES_CTE.replace("unnest(json_extract(payload::JSON, '$[*]')) AS r(rec)", "unnest(json_extract(payload::JSON, '$[*]')) WITH ORDINALITY AS r(rec, place)")
            .replace("SELECT ticker, rec", "SELECT ticker, place, rec").replace("SELECT ticker, try_cast", "SELECT ticker, place, try_cast")},
latest AS (SELECT ticker, report_date, metric, raw_value FROM long_form WHERE metric <> ''
           QUALIFY row_number() OVER (PARTITION BY ticker, report_date, metric ORDER BY place DESC) = 1),
figures AS (SELECT ticker, report_date, metric, raw_value::DOUBLE AS v FROM latest
            WHERE regexp_full_match(raw_value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
compared AS (SELECT f.*, (SELECT arg_max(p.v, p.report_date) FROM figures p WHERE p.ticker = f.ticker AND p.metric = f.metric
                          AND p.report_date BETWEEN f.report_date - 380 AND f.report_date - 350) AS prior FROM figures f),
grown AS (SELECT *, CASE WHEN prior > 0 THEN v / prior - 1 WHEN v > 0 THEN 'Infinity'::DOUBLE END AS g FROM compared WHERE v >= 0 AND prior >= 0),
priced AS (SELECT *, {first_price('g.ticker', 'g.report_date')} AS p0, {first_price('g.ticker', '(g.report_date + 365)')} AS p1
           FROM (SELECT DISTINCT ticker, report_date FROM grown) g),
both_known AS (SELECT metric, date_trunc('quarter', report_date) AS q, g, p1 / p0 - 1 AS r FROM grown JOIN priced USING (ticker, report_date)
               WHERE g IS NOT NULL AND p0 <> 0 AND p1 IS NOT NULL),
ranked AS (SELECT metric, q, rank() OVER (PARTITION BY metric, q ORDER BY g) + (count(*) OVER (PARTITION BY metric, q, g) - 1) / 2 AS a,
                  rank() OVER (PARTITION BY metric, q ORDER BY r) + (count(*) OVER (PARTITION BY metric, q, r) - 1) / 2 AS b FROM both_known),
quarters AS (SELECT metric, q, count(*) AS n, corr(a, b) AS c FROM ranked GROUP BY ALL
             HAVING count(*) >= 5 AND min(a) < max(a) AND min(b) < max(b))
SELECT metric, count(c) AS periods, coalesce(sum(n), 0)::BIGINT AS n, avg(c) AS mean_correlation,
       avg(c) / nullif(stddev_samp(c) / sqrt(count(c)), 0) AS t_value
FROM (SELECT DISTINCT metric FROM figures) LEFT JOIN quarters USING (metric) GROUP BY metric
"""
