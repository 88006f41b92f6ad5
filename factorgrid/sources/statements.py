"""Saved income-statement pages: payloads, records and shares outstanding.

Each page is one row; nothing is collected per ticker.  The flow is

1. cut the payload out of the HTML and check it is strict JSON
   (:func:`page_payloads`);
2. keep, per ticker, the usable page fetched last (:func:`latest_usable_pages`,
   a grouped ``max_by`` on ``fetched_at``);
3. explode its JSON array into records (:func:`statement_records`) and the
   records' date keys into a long table (:func:`statement_long_form`);
4. pivot or filter the long table (:func:`statement_wide`,
   :func:`statement_shares_extract`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.functions.payload import (
    RECORDS,
    STRICT,
    embedded_payload,
    has_only_text_values,
    is_record_array,
    is_single_value,
    last_values,
    read_records,
)
from factorgrid.functions.text import extract_tag_text

NON_VALUE_KEYS = ("field_name", "popup_icon")
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SHARES_METRIC = "Shares Outstanding"
# Metrics laid out as columns by statement_wide: (column, metric name on the page).
WIDE_METRICS = (
    ("revenue", "Revenue"),
    ("net_income", "Net Income"),
    ("eps", "EPS - Earnings Per Share"),
    ("shares_outstanding", "Shares Outstanding"),
)
SHARES_UNIT = 1_000_000.0
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def page_payloads(pages: DataFrame) -> DataFrame:
    """Every page row with its payload and whether it can be used.

    Columns: page_id, ticker, fetched_at, http_status, payload, parses
    (strict JSON array of objects), usable (parses, and status 200).
    """
    with_payload = pages.select(
        "page_id", "ticker", "fetched_at", "http_status",
        embedded_payload("html").alias("payload"),
    )
    return (with_payload.withColumn("parses", is_record_array(F.col("payload")))
            .withColumn("usable", F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("parses")))


def statement_payload_extract(pages: DataFrame) -> DataFrame:
    return page_payloads(pages).select(
        "page_id", "ticker", "fetched_at", "http_status", "payload", "parses")


def latest_usable_pages(payloads: DataFrame) -> DataFrame:
    """Per ticker, the usable page with the latest ``fetched_at``.

    Saved-twice pages are identical rows, so any copy may win a tie.
    """
    return (
        payloads.filter(F.col("usable"))
        .groupBy("ticker")
        .agg(F.max_by(F.struct("page_id", "payload"), F.struct("fetched_at", "page_id")).alias("p"))
        .select("ticker", F.col("p.page_id").alias("page_id"), F.col("p.payload").alias("payload"))
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "ticker",
        F.posexplode(read_records(F.col("payload"))).alias("record_no", "record"),
    )


def statement_records(pages: DataFrame) -> DataFrame:
    """One row per metric record of each ticker's latest usable page whose values are all text."""
    return _records_of(latest_usable_pages(page_payloads(pages).filter(has_only_text_values(F.col("payload")))))


def _long_form(records: DataFrame) -> DataFrame:
    """Records with a metric name, one row per valid ``YYYY-MM-DD`` key."""
    named = records.select(
        "ticker", "record_no", extract_tag_text(F.col("field_name")).alias("metric"), "values",
    ).filter(F.col("metric").isNotNull())
    exploded = named.select(
        "ticker", "record_no", "metric",
        F.explode("values").alias("key", "raw_value"),
    )
    dated = exploded.filter(F.col("key").rlike(DATE_KEY_PATTERN)).withColumn(
        "report_date", F.try_to_date(F.col("key"), "yyyy-MM-dd"))
    return dated.filter(F.col("report_date").isNotNull())


def statement_long_form(pages: DataFrame) -> DataFrame:
    """One row per company, period and metric with the raw text value."""
    return _long_form(statement_records(pages)).select(
        "ticker", "report_date", "metric", "raw_value")


def statement_wide(pages: DataFrame) -> DataFrame:
    """One row per (ticker, report_date), one column per chosen metric.

    The pivot values are given explicitly, so Spark does not scan the data
    to discover them; for a metric that occurs in several records the value
    from the record latest in array order wins.
    Every period of the long form gets a row, even one without any chosen
    metric; one grouped aggregate over the long form does it all, so the
    pages are parsed once.
    """
    long = _long_form(statement_records(pages))
    aggs = [
        F.max_by(F.when(F.col("metric") == name, F.col("raw_value")),
                 F.when(F.col("metric") == name, F.col("record_no"))).alias(column)
        for column, name in WIDE_METRICS
    ]
    return long.groupBy("ticker", "report_date").agg(*aggs).select(
        "ticker", "report_date", *[c for c, _ in WIDE_METRICS])


def plain_number(text: F.Column) -> F.Column:
    """A plain decimal number; null for blanks, '-', thousands separators and any other text."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def statement_figures(pages: DataFrame) -> DataFrame:
    """Every metric's number per company and period: ticker, report_date, metric, value.

    Where a metric occurs in several records, the one latest in array order counts;
    if that is no plain decimal number, there is no figure.
    """
    named = _long_form(statement_records(pages)).filter("metric <> ''")
    return named.groupBy("ticker", "report_date", "metric").agg(F.max_by("raw_value", "record_no").alias("raw_value")).select(
        "ticker", "report_date", "metric", plain_number(F.col("raw_value")).alias("value")).filter("value is not null")


def statement_ttm(pages: DataFrame, quarters: int = 4, longest_days: int = 300) -> DataFrame:
    """Net income over the last ``quarters`` statement periods, in millions, per company and period.

    Null when a figure is missing, or when the periods span more than ``longest_days``,
    since then a quarter lies unreported between them.
    """
    recent = Window.partitionBy("ticker").orderBy("report_date").rowsBetween(1 - quarters, 0)
    income = statement_wide(pages).select("ticker", "report_date", plain_number(F.col("net_income")).alias("income"))
    whole = (F.count("income").over(recent) == quarters) & (
        F.datediff("report_date", F.min("report_date").over(recent)) <= longest_days)
    return income.select("ticker", "report_date", F.when(whole, F.sum("income").over(recent)).alias("statement_ttm_m"))


def parse_shares(raw) -> F.Column:
    """Millions of shares as text to a count; blank, '-' or malformed gives 0."""
    text = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(plain_number(text) * F.lit(SHARES_UNIT), F.lit(0.0))


def page_shares(pages: DataFrame) -> DataFrame:
    """Every page's dated shares figures instead of its text: page_id, ticker, fetched_at, http_status, problem, shares.

    ``problem`` is null for a usable page, else ``http_status``, ``no_payload`` or
    ``bad_json``.  ``shares`` is an array of report_date and shares.  The records of a
    page are parsed once, and only these few figures are left to shuffle.
    """
    read = pages.select("page_id", "ticker", "fetched_at", "http_status", embedded_payload("html").alias("payload")) \
        .withColumn("records", F.from_json("payload", RECORDS, STRICT))
    sound = is_single_value(F.col("payload")) & F.coalesce(F.forall("records", lambda r: r.isNotNull()), F.lit(False))
    problem = (F.when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), F.lit("http_status"))
               .when(F.col("payload").isNull(), F.lit("no_payload")).when(~sound, F.lit("bad_json")))
    named = F.filter(F.transform("records", last_values), lambda r: extract_tag_text(r["field_name"]) == SHARES_METRIC)
    figures = F.transform(F.flatten(F.transform(named, F.map_entries)), lambda e: F.struct(
        F.when(e["key"].rlike(DATE_KEY_PATTERN), F.try_to_date(e["key"], "yyyy-MM-dd")).alias("report_date"),
        parse_shares(e["value"]).alias("shares")))
    judged = read.withColumn("problem", problem)
    return judged.select("page_id", "ticker", "fetched_at", "http_status", "problem", F.when(
        F.col("problem").isNull(), F.filter(figures, lambda f: f["report_date"].isNotNull())).alias("shares"))


def ticker_shares(figures: DataFrame) -> DataFrame:
    """Per ticker: how many pages, whether one is usable, and the shares figures of the latest usable one."""
    usable = F.col("problem").isNull()
    return figures.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("pages"), F.max(usable).alias("usable"),
        F.max_by(F.when(usable, F.col("shares")), F.when(usable, F.struct("fetched_at", "page_id"))).alias("shares"))


def shares_rows(per_ticker: DataFrame) -> DataFrame:
    return per_ticker.select("ticker", F.explode("shares").alias("s")).select("ticker", "s.report_date", "s.shares")


def statement_shares_extract(pages: DataFrame) -> DataFrame:
    """Shares outstanding per company and statement period, in units."""
    return shares_rows(ticker_shares(page_shares(pages)))


def without_shares(tickers: DataFrame, per_ticker: DataFrame) -> DataFrame:
    """Tickers without shares figures, with the reason.

    ``no_page``: no saved page; ``no_usable_page``: pages exist but none is
    status 200 with a strict JSON payload; ``no_shares_metric``: the latest
    usable page has no dated ``Shares Outstanding`` record.
    """
    wanted = tickers.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    joined = wanted.join(per_ticker, "ticker", "left").filter(F.coalesce(F.size("shares") <= 0, F.lit(True)))
    reason = (F.when(F.col("pages").isNull(), F.lit("no_page"))
              .when(~F.col("usable"), F.lit("no_usable_page")).otherwise(F.lit("no_shares_metric")))
    return joined.select("ticker", reason.alias("reason"), F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"))


def missing_statement_tickers(earnings: DataFrame, pages: DataFrame) -> DataFrame:
    """Event tickers without shares figures, with the reason."""
    return without_shares(earnings, ticker_shares(page_shares(pages)))


def metric_name_extract(pages: DataFrame) -> DataFrame:
    """Distinct raw metric labels over all parseable pages, any status."""
    parsed = page_payloads(pages).filter("parses")
    records = _explode_records(parsed).select(F.col("record").getItem("field_name").alias("field_name"))
    return records.groupBy("field_name").agg(F.count(F.lit(1)).alias("records")).select(
        "field_name", extract_tag_text(F.col("field_name")).alias("metric"), "records")


def _records_of(latest_pages: DataFrame) -> DataFrame:
    records = _explode_records(latest_pages)
    values = F.map_filter("record", lambda k, v: ~k.isin(*NON_VALUE_KEYS))
    return records.select(
        "page_id", "ticker", F.col("record_no").cast("int").alias("record_no"),
        F.col("record").getItem("field_name").alias("field_name"), values.alias("values"))
