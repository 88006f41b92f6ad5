"""The TTM net income feed: current versions, set-aside rows and restatements.

The feed holds repeats (same figure, new line number) and restatements
(same company and quarter, later ``filed_at``).  The *counted* version of a
quarter is the row with the latest ``filed_at`` and then the largest
``line_no``.  It is found with a grouped ``max_by`` whose partial aggregation
runs before the shuffle, so a quarter with very many versions collapses on
the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.functions.numeric import nan_to_null

KEY = ("ticker", "report_date")
VALUE = "ttm_net_income_m"


def _version_order() -> F.Column:
    return F.struct(F.col("filed_at"), F.col("line_no"))


def latest_versions(earnings: DataFrame) -> DataFrame:
    """Latest version of each quarter with the raw (NaN-preserving) value."""
    cols = ["ticker", "report_date", VALUE, "filed_at", "line_no"]
    return (
        earnings.select(*cols)
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols[2:]]), _version_order()).alias("v"))
        .select(*KEY, *[F.col(f"v.{c}").alias(c) for c in cols[2:]])
    )


def counted_earnings(earnings: DataFrame) -> DataFrame:
    """One current row per (ticker, report_date); NaN income becomes null.

    A null or NaN figure is still a version: it is not skipped in favour of
    an older non-null one.  Ticker text is kept exactly as written.
    """
    latest = latest_versions(earnings)
    return latest.withColumn(VALUE, nan_to_null(VALUE))


def earnings_quarantine(earnings: DataFrame) -> DataFrame:
    """Rows the validated load sets aside, with the reason.

    ``repeat``: the kept row has the same figure (NaN equal to NaN, null
    equal to null) and the same ``filed_at``; otherwise ``superseded``.
    The kept rows are joined back on the quarter key; a quarter with many
    versions is a skewed join key, which adaptive execution splits.
    """
    kept = latest_versions(earnings).select(
        *KEY,
        F.col(VALUE).alias("_kept_value"),
        F.col("filed_at").alias("_kept_filed_at"),
        F.col("line_no").alias("_kept_line_no"),
    )
    rows = earnings.select("ticker", "report_date", VALUE, "filed_at", "line_no")
    joined = rows.join(kept, list(KEY), "inner").filter(F.col("line_no") != F.col("_kept_line_no"))
    same = (F.col(VALUE).eqNullSafe(F.col("_kept_value"))
            & F.col("filed_at").eqNullSafe(F.col("_kept_filed_at")))
    return joined.select(
        "ticker", "report_date", VALUE, "filed_at", "line_no",
        F.when(same, F.lit("repeat")).otherwise(F.lit("superseded")).alias("reason"),
    )


def earnings_restatements(earnings: DataFrame) -> DataFrame:
    """Quarters published with at least two different figures.

    NaN counts as null and null counts as a value of its own.  ``change`` is
    latest / first - 1, null when either is null or the first is zero.
    """
    v = nan_to_null(VALUE)
    order = _version_order()
    grouped = earnings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias("_distinct"),
        F.min_by(F.struct(v.alias("value"), F.col("filed_at")), order).alias("_first"),
        F.max_by(F.struct(v.alias("value"), F.col("filed_at")), order).alias("_latest"),
    )
    first, latest = F.col("_first.value"), F.col("_latest.value")
    return grouped.filter(F.col("_distinct") >= 2).select(
        *KEY,
        "versions",
        first.alias("first_value"),
        F.col("_first.filed_at").alias("first_filed_at"),
        latest.alias("latest_value"),
        F.col("_latest.filed_at").alias("latest_filed_at"),
        (F.try_divide(latest, F.when(first != 0, first)) - F.lit(1.0)).alias("change"),
    )


def reconcile_ttm(earnings: DataFrame, statement_income: DataFrame) -> DataFrame:
    """The feed's figures beside those added up from statements, one row per company and period in either.

    ``source`` tells which of them hold the pair, with or without a figure.
    """
    feed = counted_earnings(earnings).select(*KEY, F.col(VALUE).alias("feed_ttm_m"), F.lit(True).alias("fed"))
    both = statement_income.withColumn("stated", F.lit(True)).join(feed, list(KEY), "full")
    source = F.when(F.col("stated") & F.col("fed"), "both").when(F.col("stated"), "statements").otherwise("feed")
    return both.select(*KEY, source.alias("source"), "statement_ttm_m", "feed_ttm_m",
                       (F.col("statement_ttm_m") - F.col("feed_ttm_m")).alias("difference"))
