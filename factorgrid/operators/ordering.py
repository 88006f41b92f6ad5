"""Global order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one
task.  These helpers instead cut the order key into ranges at approximate
quantiles (fixed as literals, so every branch of a plan sees the same
ranges), number rows inside each range with a partitioned window, and add
the counts of earlier ranges from a table with one row per range.  The cut
points only affect balance; positions and ranks are exact.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def default_ranges(spark: SparkSession) -> int:
    """One range per shuffle partition, so range windows fill the cluster."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def range_cut_points(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Strictly increasing finite cut points splitting ``column`` into ranges.

    Computed with one ``percentile_approx`` pass (a mergeable sketch, no
    shuffle of rows); at most ``ranges - 1`` numbers reach the driver.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    value = F.col(column).cast("double")
    finite = df.filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))))
    row = finite.agg(F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("q")).first()
    cuts = row["q"] if row is not None and row["q"] is not None else []
    return sorted(set(float(c) for c in cuts))


def with_range(df: DataFrame, column: str, cuts: list[float], out: str = "_range") -> DataFrame:
    """Add the range number of ``column`` (binary search inside the JVM)."""
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = f"{out}_in"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(column).cast("double")))
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def range_offsets(counts: DataFrame, count_col: str) -> DataFrame:
    """Rows in all earlier ranges, per range.

    The input has one row per range (at most the number of cut points plus
    one), so ordering it in one task is bounded work.
    """
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_range", F.coalesce(F.sum(count_col).over(w), F.lit(0)).alias("_offset"))


def global_positions(df: DataFrame, order_col: str, out: str = "position",
                     ranges: int | None = None) -> DataFrame:
    """Number rows 1..N in ascending ``order_col`` order (a unique key)."""
    spark = df.sparkSession
    cuts = range_cut_points(df, order_col, ranges or default_ranges(spark))
    ranged = with_range(df, order_col, cuts)
    within = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = range_offsets(sizes, "_n")
    return (
        within.join(F.broadcast(offsets), "_range", "left")
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_range", "_rn", "_offset")
    )


def rank_max(df: DataFrame, value: str, out: str = "rank", ranges: int | None = None) -> DataFrame:
    """Ascending rank with ties at their highest position; null stays null.

    ``rank`` = number of rows whose ``value`` is non-null and <= this row's
    value, so +Infinity ranks last.  Rows are first reduced to one row per
    distinct value with its multiplicity (a map-side combined aggregate),
    ranks are computed on that table, and rows are joined back by value.  A
    value held by a large share of the rows is a skewed join key whose
    other side is a single row; adaptive execution splits it.  Null values
    take no part in the join.
    """
    spark = df.sparkSession
    present = df.filter(F.col(value).isNotNull())
    counts = present.groupBy(value).agg(F.count(F.lit(1)).alias("_m"))
    cuts = range_cut_points(counts, value, ranges or default_ranges(spark))
    ranged = with_range(counts, value, cuts)
    running = ranged.withColumn(
        "_run",
        F.sum("_m").over(Window.partitionBy("_range").orderBy(value)
                         .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sizes = ranged.groupBy("_range").agg(F.sum("_m").alias("_n"))
    offsets = range_offsets(sizes, "_n")
    ranks = running.join(F.broadcast(offsets), "_range", "left").select(
        value, (F.col("_offset") + F.col("_run")).cast("bigint").alias(out))
    ranked = present.join(ranks, value, "left")
    missing = df.filter(F.col(value).isNull()).withColumn(out, F.lit(None).cast("bigint"))
    return ranked.unionByName(missing)


def percentile_score(df: DataFrame, value: str, out: str = "score",
                     denominator: str = "all_rows", ranges: int | None = None) -> DataFrame:
    """``100 * (rank - 1) / (N - 1)`` with ``rank`` from :func:`rank_max`.

    ``N`` counts all rows (``all_rows``, so with nulls present the top score
    stays below 100) or only rows with a value (``non_null``).  It is a
    scalar subquery, computed once and shared by every task.  The score is
    null where the rank is null or ``N`` is 1.
    """
    if denominator == "all_rows":
        total = df.select(F.count(F.lit(1))).scalar()
    elif denominator == "non_null":
        total = df.select(F.count(value)).scalar()
    else:
        raise ValueError(f"denominator must be 'all_rows' or 'non_null', not {denominator!r}")
    ranked = rank_max(df, value, out="_rank", ranges=ranges)
    score = F.try_divide(F.lit(100.0) * (F.col("_rank") - F.lit(1)), (total - F.lit(1)).cast("double"))
    return ranked.withColumn(out, score).drop("_rank")


def approx_percentile_score(df: DataFrame, value: str, out: str = "score",
                            grid: int = 1000) -> DataFrame:
    """Percentile score for very large tables, without shuffling the rows.

    Rows are placed into ``grid`` value ranges cut at approximate quantiles;
    each range keeps a few statistics (a tiny table, at most ``grid + 1``
    rows, broadcast to every task): its row count, how many rows equal its
    lower cut point, and the smallest and largest value above that point.
    A value equal to the cut point gets its exact rank -- a value held by
    many rows always becomes a cut point, so heavy ties are exact.  Above
    it the rank is interpolated linearly, so equal values get equal scores,
    larger values never get smaller ones, and the rank error is at most the
    number of rows strictly inside one range (about ``N / grid``).
    """
    total = df.select(F.count(F.lit(1))).scalar()
    cuts = range_cut_points(df, value, grid)
    present = with_range(df.filter(F.col(value).isNotNull()), value, cuts)
    lower = F.element_at(F.array(*[F.lit(c) for c in [float("-inf"), *cuts]]), F.col("_range") + F.lit(1))
    v = F.col(value)
    staged = present.withColumn("_lower", lower)
    above = v > F.col("_lower")
    stats = staged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(~above, 1)).alias("_n_low"),
        F.min(F.when(above, v)).alias("_lo"),
        F.max(v).alias("_hi"))
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    table = stats.select("_range", "_n", "_n_low", "_lo", "_hi",
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    span = F.col("_hi") - F.col("_lo")
    frac = (F.when(v >= F.col("_hi"), F.lit(1.0))
            .when(span.isNull() | (span <= 0) | F.isnan(span), F.lit(1.0))
            .otherwise(F.try_divide(v - F.col("_lo"), span)))
    inside = F.greatest(F.lit(1.0), (F.col("_n") - F.col("_n_low")) * frac)
    approx_rank = F.col("_offset") + F.col("_n_low") + F.when(above, inside).otherwise(F.lit(0.0))
    score = F.try_divide(F.lit(100.0) * (approx_rank - F.lit(1)), (total - F.lit(1)).cast("double"))
    scored = (staged.join(F.broadcast(table), "_range", "left")
              .withColumn(out, score)
              .drop("_range", "_lower", "_n", "_n_low", "_lo", "_hi", "_offset"))
    missing = df.filter(v.isNull()).withColumn(out, F.lit(None).cast("double"))
    return scored.unionByName(missing)


def rank_among(df: DataFrame, value: str, population: DataFrame, member: str, out: str = "rank") -> DataFrame:
    """How many rows of ``population`` have a ``member`` at most ``value``; null for a null value.

    Both sides are cut into the same ranges and counted inside them, so neither is
    compared with the other row by row.
    """
    cuts = range_cut_points(population, member, default_ranges(df.sparkSession))
    carried = F.struct(*[F.col(c) for c in df.columns])
    members = population.filter(F.col(member).isNotNull()).select(
        F.col(member).cast("double").alias("_at"), F.lit(1).alias("_one"), F.lit(None).cast(df.schema).alias("_row"))
    asked = df.select(F.col(value).cast("double").alias("_at"), F.lit(0).alias("_one"), carried.alias("_row"))
    ranged = with_range(members.unionByName(asked.filter("_at is not null")), "_at", cuts)
    offsets = range_offsets(ranged.groupBy("_range").agg(F.sum("_one").alias("_n")), "_n")
    within = F.sum("_one").over(Window.partitionBy("_range").orderBy("_at"))
    ranked = ranged.withColumn("_within", within).filter("_row is not null").join(F.broadcast(offsets), "_range") \
        .select("_row.*", (F.col("_offset") + F.col("_within")).cast("long").alias(out))
    return ranked.unionByName(df.filter(F.col(value).isNull()).withColumn(out, F.lit(None).cast("long")))
