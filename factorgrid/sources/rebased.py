"""One price history per company out of downloads with different dividend adjustments.

Every download adjusts all of its history for the dividends known at that time, so
prices of two downloads can't be compared as they are.  Downloads are merged newest
first: an older one only adds the sessions still missing, scaled so that it agrees
with the merged history on the nearest session that both hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.session import materialize
from factorgrid.sources.prices import SESSION_KEY, valid_adj_close


def price_history_rebased(price_bars: DataFrame) -> DataFrame:
    """One row per session: ticker, trade_date, adj_close, factor, fetched_at of the download that gave it.

    A session comes from the newest download that holds it.  A download that shares no
    session with newer ones keeps its values.  Scaling goes from one download to the
    next newer one and so on; instead of merging them one after the other, every
    session points at the session it is scaled by, and the pointers are followed for
    all companies at once.  No step gathers a company's downloads.
    """
    bars = price_bars.filter(valid_adj_close() & (F.col("adj_close") > 0)).select(*SESSION_KEY, "fetched_at", F.col("adj_close").alias("own"))
    downloads = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("fetched_at"), F.desc("own"))
    repeated = F.coalesce(F.lag("fetched_at").over(downloads) == F.col("fetched_at"), F.lit(False))
    compared = bars.withColumns({"newest": F.first(F.struct("fetched_at", "own")).over(downloads), "repeated": repeated}) \
        .filter("not repeated").withColumn("given", F.col("newest.fetched_at") == F.col("fetched_at"))
    # A session that a newer download gave ties this download to the merged history.
    tie = F.when(~F.col("given"), F.struct(F.col("trade_date").alias("day"), (F.col("newest.own") / F.col("own")).alias("ratio")))
    # Both directions look back: a frame that reaches to the end is read again for every row.
    download = Window.partitionBy("ticker", "fetched_at")
    seen = (Window.unboundedPreceding, -1)
    tied = compared.select(
        *SESSION_KEY, "fetched_at", "own", "given",
        F.last(tie, ignorenulls=True).over(download.orderBy("trade_date").rowsBetween(*seen)).alias("before"),
        F.last(tie, ignorenulls=True).over(download.orderBy(F.desc("trade_date")).rowsBetween(*seen)).alias("after")).filter("given")
    to_before, to_after = F.datediff("trade_date", "before.day"), F.datediff("after.day", "trade_date")
    nearest = F.when(to_after < to_before, F.col("after")).otherwise(F.coalesce("before", "after"))
    sessions = materialize(tied.withColumn("tie", nearest).select(
        *SESSION_KEY, "fetched_at", "own", F.col("tie.day").alias("tied_to"), F.col("tie.ratio").alias("ratio")), "tied-sessions")
    factors = follow_ties(sessions).withColumnsRenamed({"trade_date": "tied_to", "factor": "onward"})
    factor = F.coalesce(F.col("ratio") * F.coalesce("onward", F.lit(1.0)), F.lit(1.0))
    return sessions.join(factors, ["ticker", "tied_to"], "left").withColumn("factor", factor).select(
        *SESSION_KEY, (F.col("own") * F.col("factor")).alias("adj_close"), "factor", "fetched_at")


def follow_ties(sessions: DataFrame) -> DataFrame:
    """The factor of every session that others are tied to and that is tied itself: ticker, trade_date, factor.

    Each round lets a session jump over the one it points at, which doubles the
    steps taken, so the rounds grow with the logarithm of a company's downloads.
    """
    targets = sessions.select("ticker", F.col("tied_to").alias("trade_date")).filter("trade_date is not null").distinct()
    links = sessions.filter("tied_to is not null").join(targets, list(SESSION_KEY), "left_semi") \
        .select(*SESSION_KEY, "tied_to", F.col("ratio").alias("factor"))
    while True:
        links = materialize(links, "price-ties")
        if links.filter("tied_to is not null").isEmpty():
            return links.drop("tied_to")
        onward = links.select("ticker", F.col("trade_date").alias("tied_to"), F.col("tied_to").alias("next"),
                              F.col("factor").alias("onward"))
        links = links.join(onward, ["ticker", "tied_to"], "left").select(
            *SESSION_KEY, F.col("next").alias("tied_to"), (F.col("factor") * F.coalesce("onward", F.lit(1.0))).alias("factor"))
