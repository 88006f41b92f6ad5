"""Summaries: cell statistics, distributions, robust ranges and fits.

All whole-table statistics are aggregates whose partial results are merged
after the map side, so only a handful of rows per task cross the network.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: non-null count, mean and sample standard deviation.

    A group whose values are all null still appears, with ``n = 0``; the
    mean is null at ``n = 0`` and the deviation below two values.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean_return"),
        F.stddev_samp(value).alias("stddev_return"),
    )


def histogram(df: DataFrame, value: str, width: float) -> DataFrame:
    """Counts in ``width``-wide bins starting at the observed minimum.

    ``nb = max(1, ceil((hi - lo) / width))`` bins; a value goes to
    ``min(floor((v - lo) / width), nb - 1)``, so the last bin is closed.
    Empty bins appear with count 0.  Bin counts are a grouped aggregate;
    the list of bins is generated from ``nb``, which depends only on the
    data range and the width.
    """
    v = F.col(value)
    present = df.filter(v.isNotNull())
    bounds = present.select(F.struct(F.min(v).alias("lo"), F.max(v).alias("hi"))).scalar()
    w = F.lit(float(width))
    staged = present.withColumns({"_lo": bounds.getField("lo"), "_hi": bounds.getField("hi")})
    lo, hi = F.col("_lo"), F.col("_hi")
    nb = F.greatest(F.lit(1), F.ceil((hi - lo) / w).cast("int"))
    bin_of = F.least(F.floor((v - lo) / w).cast("int"), nb - F.lit(1))
    counts = staged.groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"), F.first("_lo").alias("_lo"), F.first(nb).alias("_nb"))
    # The bin list comes from the observed range: one generated row per bin,
    # produced from the first (smallest) non-empty bin's row.
    frame = counts.filter(F.col("bin") == 0).select(
        F.col("_lo"), F.explode(F.sequence(F.lit(0), F.col("_nb") - F.lit(1))).alias("bin"))
    return frame.join(counts.select("bin", "count"), "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * w).alias("lower"),
        (F.col("_lo") + (F.col("bin") + F.lit(1)) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(df: DataFrame, value: str, points: int = 200, bin_width: float = 0.04) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid over the data range.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)``.  Equal values are counted first,
    and each distinct value adds its kernel, times its count, to every grid point.
    A task sums up its own values, so ``points`` sums are all that leaves it.
    ``scaled_density`` multiplies by ``n * bin_width`` to overlay a histogram of that width.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("times"))
    stats = df.select(F.struct(F.count(value).alias("n"), F.stddev_samp(value).alias("s"),
                               F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    staged = counted.withColumn("of", stats).select("v", "times", "of.*").filter((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    at = staged.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")).withColumn(
        "point", F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    z = (F.col("point") - F.col("v")) / F.col("h")
    sums = at.groupBy("i", "point").agg(F.sum(F.col("times") * F.exp(-(z * z) / F.lit(2.0))).alias("k"),
                                        F.first("n").alias("n"), F.first("h").alias("bandwidth"))
    density = F.col("k") / (F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2.0 * math.pi)))
    return sums.select("i", "point", density.alias("density"),
                       (density * F.col("n") * F.lit(float(bin_width))).alias("scaled_density"), "bandwidth")


def robust_range(df: DataFrame, value: str, low: float = 0.02, high: float = 0.98) -> DataFrame:
    """2nd and 98th percentiles (linear interpolation) and the value count."""
    present = df.filter(F.col(value).isNotNull())
    return present.agg(
        F.percentile(F.col(value), low).alias("low"),
        F.percentile(F.col(value), high).alias("high"),
        F.count(F.lit(1)).alias("cells"),
    )


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares with intercept, from one pass of sums.

    The normal equations need only the sums of products of the target and
    features, which one aggregate gathers (``O(p^2)`` numbers whatever the
    row count).  The small system is solved in the JVM with Gauss-Jordan
    elimination written as column expressions over that one-row result; a
    singular design or fewer than ``p + 1`` rows gives null coefficients.
    """
    names = ["intercept", *features]
    cols = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    y = F.col(target).cast("double")
    p = len(cols)
    sums = {}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(p):
        aggs.append(F.sum(cols[i] * y).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs)
    # Augmented matrix [X'X | X'y]; each elimination step is its own
    # projection, so expressions refer to the previous step's columns.
    keep = ["n", "sy", "syy", *[f"xy{i}" for i in range(p)]]
    cur = row.select(*keep, *[
        F.col(f"xx{min(i, j)}_{max(i, j)}").alias(f"m{i}_{j}") for i in range(p) for j in range(p)
    ], *[F.col(f"xy{i}").alias(f"m{i}_{p}") for i in range(p)], F.lit(False).alias("singular"))
    scale = F.greatest(F.lit(1.0), F.abs(F.col("m0_0")))
    cur = cur.withColumn("_scale", scale)
    for c in range(p):
        pivot = F.col(f"m{c}_{c}")
        tiny = F.abs(pivot) <= F.lit(1e-12) * F.col("_scale")
        safe = F.when(tiny, F.lit(1.0)).otherwise(pivot)
        cur = cur.withColumn("singular", F.col("singular") | tiny).withColumn("_pivot", safe)
        cur = cur.withColumns({f"m{c}_{k}": F.col(f"m{c}_{k}") / F.col("_pivot") for k in range(p + 1)})
        updates = {}
        for r in range(p):
            if r != c:
                for k in range(p + 1):
                    updates[f"m{r}_{k}"] = F.col(f"m{r}_{k}") - F.col(f"m{r}_{c}") * F.col(f"m{c}_{k}")
        cur = cur.select(*[F.col(x) for x in cur.columns if x not in updates],
                         *[e.alias(name) for name, e in updates.items()])
    ok = (~F.col("singular")) & (F.col("n") >= F.lit(p))
    fitted = cur.select(
        "n", "sy", "syy", *[F.col(f"xy{i}") for i in range(p)],
        *[F.when(ok, F.col(f"m{i}_{p}")).alias(f"b{i}") for i in range(p)],
    )
    # Residual sum of squares: y'y - b'X'y; total: y'y - (sum y)^2 / n.
    explained = sum((F.col(f"b{i}") * F.col(f"xy{i}") for i in range(p)), F.lit(0.0))
    sse = F.col("syy") - explained
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    r2 = F.when(F.col("b0").isNotNull() & (sst > 0), F.lit(1.0) - sse / sst)
    terms = F.array(*[F.struct(F.lit(names[i]).alias("term"), F.col(f"b{i}").alias("coefficient"))
                      for i in range(p)])
    return fitted.select(F.explode(terms).alias("t"), "n", r2.alias("r2")).select(
        "t.term", "t.coefficient", F.col("n").cast("bigint").alias("n"), "r2")
