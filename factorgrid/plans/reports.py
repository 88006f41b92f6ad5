"""Reports over the event table: grids, axis labels, fits and funnels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.operators.ordering import rank_max
from factorgrid.operators.stats import cell_stats, least_squares, robust_range
from factorgrid.plans.events import MIN_AGE_DAYS, GROWTH_RANGE
from factorgrid.plans.study import X_BINS, bucketed_events, return_grid
from factorgrid.session import materialize

STATISTICS = (("mean", "mean_return"), ("count", "n"), ("stddev", "stddev_return"))
HORIZON_LABELS = {"price": "0d", "price_6m": "6m", "price_1y": "1y", "price_2y": "2y"}


def return_grid_pivot(cells: DataFrame, x_bins: int = X_BINS) -> DataFrame:
    """Cells laid out as growth-bucket rows by yield-bucket columns.

    One row per statistic and ``y``; columns ``x0`` .. ``x{k-1}`` always
    exist.  The pivot values are listed explicitly, so no pass over the
    data is needed to discover them, and the input has at most one row per
    cell.
    """
    stacked = cells.select(
        "x", "y",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("statistic"), F.col(col).cast("double").alias("value"))
            for label, col in STATISTICS
        ])).alias("s"),
    ).select("s.statistic", "y", "x", "s.value")
    wide = stacked.groupBy("statistic", "y").pivot("x", list(range(x_bins))).agg(F.first("value"))
    return wide.select(
        "statistic", F.col("y").cast("int").alias("y"),
        *[F.col(str(i)).cast("double").alias(f"x{i}") for i in range(x_bins)],
    )


def bucket_maxima(study: DataFrame) -> DataFrame:
    """Largest yield per yield bucket and largest growth per growth bucket."""
    bucketed = bucketed_events(study)
    x_side = (bucketed.filter(F.col("x").isNotNull()).groupBy("x")
              .agg(F.max("ni_to_mcap_ratio").alias("max_value"))
              .select(F.lit("x").alias("axis"), F.col("x").alias("bucket"), "max_value"))
    y_side = (bucketed.filter(F.col("y").isNotNull()).groupBy("y")
              .agg(F.max("chg").alias("max_value"))
              .select(F.lit("y").alias("axis"), F.col("y").alias("bucket"), "max_value"))
    return x_side.unionByName(y_side)


def robust_stddev_range(cells: DataFrame) -> DataFrame:
    """2nd and 98th percentiles of the cells' standard deviations."""
    return robust_range(cells, "stddev_return")


def return_grid_by_size(study: DataFrame) -> DataFrame:
    """The 1-year grid split by thirds of market value, pooled over all dates; 0 is the smallest.

    Equal values share a third.  Buckets come from the whole table.
    """
    bucketed = materialize(bucketed_events(study), "bucketed-events")
    ranked = rank_max(bucketed, "mcap", out="rank")
    valued = bucketed.select(F.count("mcap")).scalar()
    size = F.when(3 * F.col("rank") <= valued, 0).when(3 * F.col("rank") <= 2 * valued, 1).otherwise(2)
    cells = ranked.filter("x is not null and y is not null").withColumn("size", size)
    return cell_stats(cells, ("size", "x", "y"), "return_1y")


def return_grid_by_report_year(study: DataFrame) -> DataFrame:
    """The 1-year grid split by calendar year of the statement period.

    Buckets come from the whole table, so cells of different years are
    comparable.
    """
    bucketed = bucketed_events(study).withColumn("year", F.year("report_date"))
    cells = bucketed.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return cells.groupBy("year", "x", "y").agg(
        F.count("return_1y").alias("n"),
        F.avg("return_1y").alias("mean_return"),
        F.stddev_samp("return_1y").alias("stddev_return"),
    )


def ticker_attribute(tickers: DataFrame, column: str) -> DataFrame:
    """One row per exact ticker text: its smallest non-null ``column``.

    A ticker listed twice (a renamed company) still gives one row, so the
    join that follows never multiplies events.
    """
    return tickers.groupBy("ticker").agg(F.min(column).alias(column))


def return_grid_by_listing(study: DataFrame, tickers: DataFrame, column: str) -> DataFrame:
    """The 1-year grid split by a master-list attribute of the company.

    Buckets come from the whole event table, so cells of different groups
    share their edges.  Companies missing from the list, or listed without
    the attribute, form the null group.
    """
    bucketed = bucketed_events(study)
    cells = bucketed.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    grouped = cells.join(ticker_attribute(tickers, column), "ticker", "left")
    return grouped.groupBy(column, "x", "y").agg(
        F.count("return_1y").alias("n"),
        F.avg("return_1y").alias("mean_return"),
        F.stddev_samp("return_1y").alias("stddev_return"),
    )


def return_grid_by_sector(study: DataFrame, tickers: DataFrame) -> DataFrame:
    """The 1-year grid split by the company's sector (null is a group)."""
    return return_grid_by_listing(study, tickers, "sector")


def return_grid_by_exchange(study: DataFrame, tickers: DataFrame) -> DataFrame:
    """The 1-year grid split by listing venue, to compare markets (null is a group)."""
    return return_grid_by_listing(study, tickers, "exchange")


def return_quantiles_by_growth_bucket(study: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the 1-year return in each growth bucket.

    ``percentile_approx`` keeps a mergeable sketch per bucket, so a bucket
    holding a large share of all events never gathers its rows in one
    place; every reported value is one of the bucket's own returns.
    """
    bucketed = bucketed_events(study)
    present = bucketed.filter(F.col("y").isNotNull() & F.col("return_1y").isNotNull())
    return present.groupBy("y").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_1y", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("y", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def return_factor_regression(study: DataFrame) -> DataFrame:
    """OLS of 1-year return on growth and yield percentile (as a fraction)."""
    finite = F.lit(float("inf"))
    rows = study.dropDuplicates()
    usable = rows.filter(
        F.col("return_1y").isNotNull() & F.col("chg").isNotNull() & F.col("x_percentile").isNotNull()
        & (F.abs("return_1y") != finite) & (F.abs("chg") != finite) & (F.abs("x_percentile") != finite)
    ).select("return_1y", "chg", (F.col("x_percentile") / F.lit(100.0)).alias("x_percentile"))
    return least_squares(usable, "return_1y", ["chg", "x_percentile"])


def first_rows_sample(study: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` events by ticker, date and then every other column.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own
    best ``n`` rows and only those are merged.
    """
    shown = ("ticker", "report_date", "chg", "price", "return_1y", "ni_to_mcap_ratio", "x_percentile")
    rest = [c for c in study.columns if c not in ("ticker", "report_date")]
    order = [F.col("ticker").asc(), F.col("report_date").asc(), *[F.col(c).asc_nulls_first() for c in rest]]
    return study.orderBy(*order).limit(n).select(*shown)


def asof_price_coverage(priced: DataFrame) -> DataFrame:
    """How often each horizon's lookup found a price and how far it looked.

    ``priced`` carries ``<horizon>_offset`` columns from the as-of lookup.
    All horizons are counted in one aggregate over ``priced`` (one pass),
    and the single result row is then unfolded into one row per horizon.
    """
    per_horizon = []
    for column, label in HORIZON_LABELS.items():
        off = F.col(f"{column}_offset")
        per_horizon.append(F.struct(
            F.lit(label).alias("horizon"),
            F.count(F.lit(1)).alias("events"),
            *[F.count(F.when(off == k, 1)).alias(f"found_{k}") for k in range(4)],
            F.count(F.when(off.isNull(), 1)).alias("missing"),
        ))
    return priced.agg(F.array(*per_horizon).alias("h")).select(F.inline("h"))


def ticker_event_funnel(counted: DataFrame, growth: DataFrame, study: DataFrame, as_of: dt.date,
                        min_age_days: int = MIN_AGE_DAYS,
                        growth_range: tuple[float, float] = GROWTH_RANGE) -> DataFrame:
    """Per company, quarters surviving each step to a row with a 1-year return.

    Each step is counted with its own grouped aggregate and the counts are
    joined on the ticker, one row per company on each side.
    """
    cutoff = as_of - dt.timedelta(days=min_age_days)
    quarters = counted.groupBy("ticker").agg(F.count(F.lit(1)).alias("quarters"))
    steps = growth.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("growth"),
        F.count(F.when((F.col("report_date") <= F.lit(cutoff))
                       & F.col("chg").between(F.lit(growth_range[0]), F.lit(growth_range[1])), 1)).alias("eligible"),
    )
    final = study.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("with_shares"),
        F.count("price").alias("with_price"),
        F.count("return_1y").alias("with_return_1y"),
    )
    joined = quarters.join(steps, "ticker", "left").join(final, "ticker", "left")
    counts = ("quarters", "growth", "eligible", "with_shares", "with_price", "with_return_1y")
    return joined.select("ticker", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
