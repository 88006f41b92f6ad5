"""Forward as-of price lookups by day offset.

For an event on day ``d`` and horizon ``H`` the price is the one on the
first of ``d+H, d+H+1, ..., d+H+tolerance`` that has a price; the lookup
never looks backward.  Instead of a range join (which would compare every
event with the company's whole history) the distinct event keys are
expanded to their few probe dates, equi-joined once with the downloaded bars
on ``(ticker, date)``, and reduced with ``min`` over ``(offset, age, price)``
structs, which picks the first day and that day's latest download in one
aggregate.  Probes and bars are both shuffled and sorted for that join, so no
machine has to hold all probes, however many events there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Horizons of the study in calendar days, with the column each fills.
HORIZONS: Mapping[str, int] = {"price": 0, "price_6m": 182, "price_1y": 365, "price_2y": 730}
TOLERANCE_DAYS = 3


def _probes(keys: DataFrame, date_col: str, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Each key repeated once per (horizon, extra day) with its probe date."""
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(k).alias("k")) for h, k in offsets])
    return keys.select("*", F.explode(pairs).alias("_p")).select(
        *keys.columns,
        F.col("_p.h").alias("_h"),
        F.col("_p.k").alias("_k"),
        F.date_add(F.col(date_col), F.col("_p.h") + F.col("_p.k")).alias("_probe_date"),
    )


def _match_bars(probes: DataFrame, bars: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Probes with every valid price of their day, and ``_age``: of one day's prices the smallest age counts.

    ``bars`` are either session prices or raw downloads; of those the latest one
    counts.  The merge hint keeps Spark from sending the probes to every task: it
    judges them by the size of the stored events, which compress to less than a byte each.
    """
    age = -F.unix_micros("fetched_at") if "fetched_at" in bars.columns else F.lit(0)
    valid = bars.filter(F.col("adj_close").isNotNull() & ~F.isnan("adj_close"))
    return probes.join(valid.select(F.col("ticker").alias(key), F.col("trade_date").alias("_probe_date"), "adj_close",
                                    age.alias("_age")).hint("merge"), [key, "_probe_date"], how)


def exact_date_prices(events: DataFrame, bars: DataFrame, horizons: Sequence[int] = (0, 182, 365, 730),
                      tolerance_days: int = TOLERANCE_DAYS, key: str = "ticker",
                      date_col: str = "report_date") -> DataFrame:
    """One row per event key and day offset with the price on exactly that day."""
    keys = events.select(key, date_col).distinct()
    offsets = [(h, k) for h in horizons for k in range(tolerance_days + 1)]
    probes = _probes(keys, date_col, offsets).withColumn("offset", (F.col("_h") + F.col("_k")).cast("int"))
    found = (_match_bars(probes, bars, key, "left").groupBy(key, date_col, "offset", "_probe_date")
             .agg(F.min_by("adj_close", "_age").alias("price")))
    return found.select(key, date_col, "offset", F.col("_probe_date").alias("probe_date"), "price")


def horizon_prices(events: DataFrame, bars: DataFrame, horizons: Mapping[str, int] = HORIZONS,
                   tolerance_days: int = TOLERANCE_DAYS, key: str = "ticker",
                   date_col: str = "report_date", with_offsets: bool = False) -> DataFrame:
    """Attach the first available price at each horizon to every event row.

    ``bars`` are raw downloads or session prices ``(ticker, trade_date,
    adj_close)``.  Events keep their rows even without a price (left join), and
    a repeated event row stays repeated.  With ``with_offsets`` each horizon
    also gets ``<column>_offset``, the extra days the lookup needed.  The
    events are read twice (distinct keys, then the join back), so a costly
    event table should be stored first.
    """
    keys = events.select(key, date_col).distinct()
    offsets = [(h, k) for h in sorted(set(horizons.values())) for k in range(tolerance_days + 1)]
    probes = _probes(keys, date_col, offsets)
    matched = _match_bars(probes, bars, key)
    firsts = [F.min(F.when(F.col("_h") == h, F.struct("_k", "_age", "adj_close"))).alias(column) for column, h in horizons.items()]
    found = matched.groupBy(key, date_col).agg(*firsts)
    outputs = []
    for column in horizons:
        outputs.append(F.col(f"{column}.adj_close").alias(column))
        if with_offsets:
            outputs.append(F.col(f"{column}._k").cast("int").alias(f"{column}_offset"))
    reduced = found.select(key, date_col, *outputs)
    return events.join(reduced, [key, date_col], "left")
