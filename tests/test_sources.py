import datetime as dt

from pyspark.sql import functions as F

from factorgrid.sources.earnings import counted_earnings, earnings_quarantine, earnings_restatements
from factorgrid.sources.master import company_name_lookup
from factorgrid.sources.prices import (
    latest_valid_bars,
    price_bar_conflicts,
    price_master_build,
    price_session_gaps,
    tickers_without_prices,
)
from factorgrid.sources.statements import (
    metric_name_extract,
    missing_statement_tickers,
    statement_payload_extract,
    statement_shares_extract,
    statement_wide,
)
from factorgrid.streaming.batches import append_batch, read_batches

NAN = float("nan")
EARN = "ticker string, report_date date, ttm_net_income_m double, filed_at timestamp, line_no bigint"
BARS = ("ticker string, trade_date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint, fetched_at timestamp")
PAGES = "page_id bigint, ticker string, url string, fetched_at timestamp, http_status int, html string"
D = dt.date
T = dt.datetime


def test_counted_versions_quarantine_and_restatements(spark):
    rows = [
        ("A", D(2020, 3, 31), 10.0, T(2020, 4, 1), 1),
        ("A", D(2020, 3, 31), 10.0, T(2020, 4, 1), 2),   # repeat with a new line number
        ("A", D(2020, 3, 31), 12.0, T(2020, 9, 1), 9),   # restated later
        ("A", D(2020, 6, 30), NAN, T(2020, 7, 1), 3),
        ("A", D(2020, 6, 30), NAN, T(2020, 7, 1), 4),    # NaN repeat
        ("a", D(2020, 6, 30), 5.0, T(2020, 7, 1), 5),    # lower-case ticker is its own company
        ("B", D(2020, 3, 31), 7.0, T(2020, 4, 1), 6),
        ("B", D(2020, 3, 31), None, T(2020, 10, 1), 7),  # a null version still wins
    ]
    df = spark.createDataFrame(rows, EARN)
    kept = {(r.ticker, r.report_date): (r.ttm_net_income_m, r.line_no) for r in counted_earnings(df).collect()}
    assert kept == {("A", D(2020, 3, 31)): (12.0, 9), ("A", D(2020, 6, 30)): (None, 4),
                    ("a", D(2020, 6, 30)): (5.0, 5), ("B", D(2020, 3, 31)): (None, 7)}
    reasons = {r.line_no: r.reason for r in earnings_quarantine(df).collect()}
    assert reasons == {1: "superseded", 2: "superseded", 3: "repeat", 6: "superseded"}
    restated = {r.ticker: r for r in earnings_restatements(df).collect()}
    assert set(restated) == {"A", "B"}
    assert restated["A"].versions == 3 and restated["A"].first_value == 10.0
    assert abs(restated["A"].change - 0.2) < 1e-12
    assert restated["B"].latest_value is None and restated["B"].change is None


def _bar(t, d, adj, fetched, close=1.0):
    return (t, d, close, close, close, close, adj, 100, fetched)


def test_latest_valid_bar_wins_and_conflicts(spark):
    rows = [
        _bar("A", D(2020, 1, 2), 10.0, T(2026, 1, 1)),
        _bar("A", D(2020, 1, 2), 10.5, T(2026, 5, 1)),
        _bar("A", D(2020, 1, 2), None, T(2026, 9, 1)),   # newer but invalid
        _bar("A", D(2020, 1, 2), NAN, T(2026, 10, 1)),
        _bar("A", D(2020, 1, 3), 11.0, T(2026, 1, 1)),
        _bar("A", D(2020, 1, 3), 11.0, T(2026, 1, 1)),   # exact copy
        _bar("B", D(2020, 1, 2), None, T(2026, 1, 1)),
    ]
    bars = spark.createDataFrame(rows, BARS)
    latest = {(r.ticker, r.trade_date): r.adj_close for r in latest_valid_bars(bars).collect()}
    assert latest == {("A", D(2020, 1, 2)): 10.5, ("A", D(2020, 1, 3)): 11.0}
    conflicts = price_bar_conflicts(bars).collect()
    assert len(conflicts) == 1 and conflicts[0].kept_adj_close == 10.5 and conflicts[0].downloads == 2
    tickers = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "y2"), ("C", None), ("a", "z")],
                                    "ticker string, comp_name string")
    missing = {r.ticker: r.bar_rows for r in tickers_without_prices(tickers, bars).collect()}
    assert missing == {"B": 1, "C": 0, "a": 0}
    built = price_master_build(bars, tickers, D(2020, 1, 3)).collect()
    assert [(r.ticker, r.trade_date) for r in built] == [("A", D(2020, 1, 3))]


def test_merge_is_order_free_and_idempotent(spark, tmp_path):
    rows = [_bar("A", D(2020, 1, d), 10.0 + d + f, T(2026, f + 1, 1)) for d in range(2, 6) for f in range(3)]
    rows.append(_bar("A", D(2020, 1, 9), None, T(2026, 12, 1)))
    bars = spark.createDataFrame(rows, BARS)
    one_shot = sorted(map(tuple, latest_valid_bars(bars).collect()))
    early = bars.filter(F.col("fetched_at") < F.lit(T(2026, 2, 15)))
    late = bars.filter(F.col("fetched_at") >= F.lit(T(2026, 2, 15)))
    for number, batch in enumerate((late, early, late)):
        append_batch(batch, str(tmp_path), number)
        if number:
            assert sorted(map(tuple, latest_valid_bars(read_batches(spark, str(tmp_path))).collect())) == one_shot


def test_session_gaps(spark):
    rows = [_bar("A", D(2020, 1, d), 1.0, T(2026, 1, 1)) for d in (2, 3, 6, 7)]
    rows += [_bar("B", D(2020, 1, d), 1.0, T(2026, 1, 1)) for d in (2, 7)]
    got = {r.ticker: (r.expected, r.present, r.missing) for r in price_session_gaps(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {"A": (4, 4, 0), "B": (4, 2, 2)}


def _page(pid, ticker, html, status=200, fetched=T(2026, 1, 1)):
    return (pid, ticker, f"https://example.test/{ticker}", fetched, status, html)


# Made-up statement pages for the test.
GOOD = ("<script>var a = 1; var originalData = [];\nvar originalData = ["
        "{\"field_name\": \"<a href='/s'>Shares Outstanding</a>\", \"popup_icon\": \"<i>&nbsp;</i>\", "
        "\"2020-06-30\": \"12.5\", \"2020-03-31\": \"\", \"2019-12-31\": \"1,200\", \"2019-09-30\": \"-\"},"
        "{\"field_name\": \"<a>Revenue</a>\", \"2020-06-30\": \"7\"},"
        "{\"field_name\": \"<a>Revenue</a>\", \"2020-06-30\": \"8\", \"2020-02-30\": \"9\"},"
        "{\"field_name\": \"Plain\", \"2020-06-30\": \"3\"}"
        "];\nvar b = 2;</script>")
NO_SHARES = "<script>var originalData = [{\"field_name\": \"<a>Revenue</a>\", \"2020-06-30\": \"1\"}];\nvar z;</script>"
TRUNCATED = "<script>var originalData = [{\"field_name\": \"<a>Revenue</a>\", \"2020-06-30\": \"1\"\n"


def test_statement_pages(spark):
    pages = spark.createDataFrame([
        _page(1, "A", GOOD),
        _page(1, "A", GOOD),                                  # saved twice
        _page(2, "A", "Too many requests", 429, T(2026, 2, 1)),
        _page(3, "B", NO_SHARES),
        _page(4, "C", TRUNCATED),
        _page(5, "D", GOOD, 404),
    ], PAGES)
    shares = sorted((r.ticker, r.report_date, r.shares) for r in statement_shares_extract(pages).collect())
    assert shares == [("A", D(2019, 9, 30), 0.0), ("A", D(2019, 12, 31), 0.0),
                      ("A", D(2020, 3, 31), 0.0), ("A", D(2020, 6, 30), 12_500_000.0)]
    wide = {(r.ticker, r.report_date): r for r in statement_wide(pages).collect()}
    assert wide[("A", D(2020, 6, 30))].revenue == "8"
    assert wide[("A", D(2020, 6, 30))].shares_outstanding == "12.5"
    assert ("A", D(2020, 2, 1)) not in wide
    parses = {(r.page_id, r.http_status): r.parses for r in statement_payload_extract(pages).collect()}
    assert parses == {(1, 200): True, (2, 429): False, (3, 200): True, (4, 200): False, (5, 404): True}
    names = {r.field_name: (r.metric, r.records) for r in metric_name_extract(pages).collect()}
    assert names["Plain"] == (None, 3) and names["<a>Revenue</a>"] == ("Revenue", 7)
    earnings = spark.createDataFrame([(t, D(2020, 6, 30), 1.0, T(2020, 7, 1), i)
                                      for i, t in enumerate("ABCDE")], EARN)
    missing = {r.ticker: (r.reason, r.pages) for r in missing_statement_tickers(earnings, pages).collect()}
    assert missing == {"B": ("no_shares_metric", 1), "C": ("no_usable_page", 1),
                       "D": ("no_usable_page", 1), "E": ("no_page", 0)}


def test_company_names(spark):
    tickers = spark.createDataFrame([("A", "b-co"), ("A", "[a] 'co'"), ("B", None), ("A", "b-co")],
                                    "ticker string, comp_name string")
    earnings = spark.createDataFrame([("A", D(2020, 1, 1), 1.0, T(2020, 1, 1), 1),
                                      ("B", D(2020, 1, 1), 1.0, T(2020, 1, 1), 2),
                                      ("Z", D(2020, 1, 1), 1.0, T(2020, 1, 1), 3)], EARN)
    got = {r.ticker: (r.comp_name, r.names) for r in company_name_lookup(earnings, tickers).collect()}
    assert got == {"A": ("a co", 2), "B": ("", 0), "Z": ("", 0)}


def test_missing_shares_follow_the_latest_usable_page(spark):
    pages = spark.createDataFrame([
        # F: shares on an older page, but the latest usable page has none.
        _page(10, "F", GOOD, 200, T(2026, 1, 1)),
        _page(11, "F", NO_SHARES, 200, T(2026, 3, 1)),
        # G: the latest fetch was throttled; the usable page before it counts.
        _page(12, "G", GOOD, 200, T(2026, 1, 1)),
        _page(13, "G", "Too many requests", 429, T(2026, 3, 1)),
        # H: a later truncated page does not hide the earlier good one.
        _page(14, "H", GOOD, 200, T(2026, 1, 1)),
        _page(15, "H", TRUNCATED, 200, T(2026, 3, 1)),
    ], PAGES)
    earnings = spark.createDataFrame([(t, D(2020, 6, 30), 1.0, T(2020, 7, 1), i)
                                      for i, t in enumerate("FGH")], EARN)
    missing = {r.ticker: (r.reason, r.pages) for r in missing_statement_tickers(earnings, pages).collect()}
    assert missing == {"F": ("no_shares_metric", 2)}
    shares = {r.ticker for r in statement_shares_extract(pages).collect()}
    assert shares == {"G", "H"}


def test_conflicts_keep_no_table_of_all_downloads(spark, capsys):
    day, later = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first, second, third = (dt.datetime(2025, 1, n) for n in (1, 2, 3))
    rows = [("A", day, 2.0, first), ("A", day, 2.0, first), ("A", day, 3.0, second), ("A", day, float("nan"), third),
            ("A", later, 4.0, first), ("A", later, 4.0, second), ("B", day, 5.0, third), ("B", day, None, first)]
    found = price_bar_conflicts(spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double, fetched_at timestamp"))
    assert [tuple(r) for r in found.collect()] == [("A", day, 2, 2.0, 3.0, 3.0, 0.5)]
    found.explain()
    assert "HashAggregate" not in capsys.readouterr().out
