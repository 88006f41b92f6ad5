"""Lags that stand for "a year ago" in a quarterly feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.operators.ordering import default_ranges, range_cut_points, range_offsets, with_range


def lag_periods(df: DataFrame, value: str, order_by: str, partition_by: Sequence[str] = ("ticker",),
                periods: int = 4, out: str | None = None) -> DataFrame:
    """Value ``periods`` rows earlier within each partition.

    Rows are counted, not dates: a missing quarter shifts the comparison.
    The partition key is the company, whose rows are bounded by the number
    of reported quarters after versions are collapsed.
    """
    out = out or f"prev_{value}"
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    return df.withColumn(out, F.lag(value, periods).over(w))


def lag_in_file_order(df: DataFrame, value: str, order_by: str, periods: int = 4,
                      out: str | None = None, ranges: int | None = None) -> DataFrame:
    """Value ``periods`` rows earlier in the whole table, whatever the company.

    ``order_by`` is a unique key giving the file order.  The key is cut into
    ranges at approximate quantiles and one partitioned window per range
    gives each row its number and its in-range lag (no single-task window,
    one shuffle).  Only the first ``periods`` rows of a range need a value
    from an earlier range; those values are the last ``periods`` rows of
    the ranges before, gathered into a table of at most ``ranges * periods``
    rows that every task receives whole.  That table comes from a second
    window pass which column pruning narrows to the range, the order key
    and the value, so the full rows are shuffled once.
    """
    out = out or f"prev_{value}"
    cuts = range_cut_points(df, order_by, ranges or default_ranges(df.sparkSession))
    ranged = with_range(df, order_by, cuts)
    w = Window.partitionBy("_range").orderBy(order_by)
    within = ranged.select("*", F.row_number().over(w).alias("_rn"), F.lag(value, periods).over(w).alias("_lag"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = range_offsets(sizes, "_n").join(sizes, "_range")
    positioned = within.join(F.broadcast(offsets), "_range", "left")
    position = F.col("_offset") + F.col("_rn")
    carried = positioned.filter(F.col("_rn") > F.col("_n") - F.lit(periods)).select(
        (position + F.lit(periods)).alias("_pos"), F.col(value).alias("_carried"))
    return (
        positioned.withColumn("_pos", position)
        .join(F.broadcast(carried), "_pos", "left")
        .withColumn(out, F.when(F.col("_rn") > F.lit(periods), F.col("_lag")).otherwise(F.col("_carried")))
        .drop("_range", "_rn", "_lag", "_n", "_offset", "_pos", "_carried")
    )
