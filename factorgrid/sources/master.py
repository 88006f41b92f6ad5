"""The master list of companies: names, fetch addresses, ticker inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.functions.text import format_statement_url, strip_characters

# Characters deleted from company names before they are used in addresses.
NAME_STRIP_CHARACTERS = "[]'\""


def company_name_lookup(earnings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each earnings ticker's company name from the master list.

    The smallest non-null name (binary order) wins, cleaned of brackets and
    quotes; an unknown ticker gets the empty string.  ``names`` counts the
    distinct non-null names found.  The master list is reduced to one row
    per ticker before the join, so the join never multiplies events.
    """
    names = (
        tickers.filter(F.col("comp_name").isNotNull())
        .groupBy("ticker")
        .agg(F.min("comp_name").alias("_name"), F.count_distinct("comp_name").alias("names"))
    )
    event_tickers = earnings.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return event_tickers.join(names, "ticker", "left").select(
        "ticker",
        F.coalesce(strip_characters(F.col("_name"), NAME_STRIP_CHARACTERS), F.lit("")).alias("comp_name"),
        F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names"),
    )


def statement_fetch_list(earnings: DataFrame, tickers: DataFrame, base: str) -> DataFrame:
    """Address of each event ticker's quarterly income-statement page."""
    named = company_name_lookup(earnings, tickers)
    return named.select(
        "ticker", "comp_name", format_statement_url(base, F.col("ticker"), F.col("comp_name")).alias("url"))


def distinct_tickers(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct exact ticker texts per source table, with their row counts."""
    parts = [
        df.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("source"), "ticker", "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
