"""Equal-width bins over the observed range of a column.

With observed ``lo`` and ``hi`` and ``k`` bins, interior edge ``i`` is
``i * ((hi - lo) / k) + lo`` for ``i = 1 .. k-1``, evaluated in that order
in double precision.  A value's bin is the number of interior edges strictly
below it, so bins are right-closed and ``lo`` falls in bin 0.  When
``lo == hi`` both ends move out by ``0.001 * |lo|`` (0.001 at zero).  The
range is a pair of scalar subqueries over the whole input, and the bin is a
sum of ``k - 1`` comparisons, so it stays inside whole-stage code
generation.  ``width_bucket`` is not used: it is left-closed and puts the
maximum into an overflow bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_range_bounds(df: DataFrame, value: Column, lo_name: str, hi_name: str, population: DataFrame | None = None) -> DataFrame:
    """Add the observed range of ``value`` in ``population``, by default ``df`` itself, as two columns.

    The range is one scalar subquery returning a struct; it is attached as
    columns once so that later expressions refer to the columns instead of
    repeating the subquery.
    """
    bounds = (df if population is None else population).select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    return _with_widened_range(df, lo, hi, lo_name, hi_name)


def _with_widened_range(df: DataFrame, lo: Column, hi: Column, lo_name: str, hi_name: str) -> DataFrame:
    """Add both ends of a range as columns; ends that are equal move apart."""
    staged = df.withColumns({f"{lo_name}_raw": lo, f"{hi_name}_raw": hi})
    lo_c, hi_c = F.col(f"{lo_name}_raw"), F.col(f"{hi_name}_raw")
    pad = F.when(lo_c == 0, F.lit(0.001)).otherwise(F.abs(lo_c) * F.lit(0.001))
    return staged.withColumns({
        lo_name: F.when(lo_c == hi_c, lo_c - pad).otherwise(lo_c),
        hi_name: F.when(lo_c == hi_c, hi_c + pad).otherwise(hi_c),
    }).drop(f"{lo_name}_raw", f"{hi_name}_raw")


def _bin_expression(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    below = F.lit(0)
    for i in range(1, bins):
        edge = F.lit(float(i)) * width + lo
        below = below + F.when(edge < value, F.lit(1)).otherwise(F.lit(0))
    return F.when(value.isNotNull(), below).cast("int")


def with_equal_width_bin(df: DataFrame, value: Column, bins: int, out: str) -> DataFrame:
    """Add ``out``: the bin of ``value`` among ``bins`` equal-width bins of ``df``."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    lo_name, hi_name = f"_{out}_lo", f"_{out}_hi"
    ranged = _with_range_bounds(df, value, lo_name, hi_name)
    return ranged.withColumn(out, _bin_expression(value, F.col(lo_name), F.col(hi_name), bins)).drop(
        lo_name, hi_name)


def with_bin_of(df: DataFrame, value: Column, population: DataFrame, member: Column, bins: int, out: str) -> DataFrame:
    """Add ``out``: the bin of ``value`` among the bins of ``member`` in ``population``; the end bins are open."""
    ranged = _with_range_bounds(df, member, "_lo", "_hi", population)
    known = F.when(F.col("_lo").isNotNull(), value)
    return ranged.withColumn(out, _bin_expression(known, F.col("_lo"), F.col("_hi"), bins)).drop("_lo", "_hi")


def with_bin_within(df: DataFrame, value: Column, lo: Column, hi: Column, bins: int, out: str) -> DataFrame:
    """Add ``out``: the bin of ``value`` between each row's own ``lo`` and ``hi``; the end bins are open."""
    ranged = _with_widened_range(df, lo, hi, "_lo", "_hi")
    return ranged.withColumn(out, _bin_expression(value, F.col("_lo"), F.col("_hi"), bins)).drop("_lo", "_hi")


def with_buckets(df: DataFrame, x_value: Column, y_value: Column, x_bins: int = 5,
                 y_bins: int = 10) -> DataFrame:
    """Add ``x`` and ``y`` bucket columns; ranges come from all rows of ``df``."""
    with_x = with_equal_width_bin(df, x_value, x_bins, "x")
    return with_equal_width_bin(with_x, y_value, y_bins, "y")
