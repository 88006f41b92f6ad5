"""Whether the grid foretells returns: each year's events are predicted from what was known before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorgrid.operators.asof import TOLERANCE_DAYS
from factorgrid.operators.binning import with_bin_within
from factorgrid.operators.ordering import default_ranges, range_cut_points, with_range
from factorgrid.plans.study import X_BINS, Y_BINS
from factorgrid.session import materialize

#: Days until an event's 1-year return is known for certain.
KNOWN_AFTER_DAYS = 365 + TOLERANCE_DAYS


def events_by_test_year(study: DataFrame) -> DataFrame:
    """Every event once per year it serves: year, training, ratio, growth, return_1y.

    An event is tested in its own year and trains every year that begins after its
    1-year return was known, so it is repeated at most once per calendar year.
    """
    events = study.dropDuplicates().filter("ni_to_mcap_ratio is not null and abs(return_1y) < double('Infinity')").select(
        F.year("report_date").alias("tested"), (F.year(F.date_add("report_date", KNOWN_AFTER_DAYS)) + 1).alias("first"),
        F.col("ni_to_mcap_ratio").alias("ratio"), (F.col("chg") * 100.0).alias("growth"), "return_1y")
    last = study.select(F.max(F.year("report_date"))).scalar()
    trained = F.when(F.col("first") <= last, F.sequence("first", last))
    training = events.select(F.explode(trained).alias("year"), F.lit(True).alias("training"), "ratio", "growth", "return_1y")
    return events.select(F.col("tested").alias("year"), F.lit(False).alias("training"), "ratio", "growth", "return_1y").unionByName(training)


def scored_by_year(events: DataFrame) -> DataFrame:
    """Add ``score``: the percentile of the ratio among the training events of its year.

    Ranks are counted within ranges of the ratio, so that no year's events meet in one task.
    """
    ranged = with_range(events, "ratio", range_cut_points(events, "ratio", default_ranges(events.sparkSession)))
    trains = F.col("training").cast("long")
    sizes = ranged.groupBy("year", "_range").agg(F.sum(trains).alias("in_range"))
    # One row per year and range.
    year = Window.partitionBy("year")
    offsets = sizes.select("year", "_range", F.sum("in_range").over(year).alias("n_train"), (
        F.sum("in_range").over(year.orderBy("_range")) - F.col("in_range")).alias("offset"))
    rank = F.col("offset") + F.sum(trains).over(Window.partitionBy("year", "_range").orderBy("ratio"))
    return ranged.join(F.broadcast(offsets), ["year", "_range"]).filter("n_train > 1") \
        .withColumn("score", 100.0 * (rank - 1) / (F.col("n_train") - 1)).drop("_range", "offset")


def grid_out_of_sample(study: DataFrame, x_bins: int = X_BINS, y_bins: int = Y_BINS) -> DataFrame:
    """Per year the squared error of the grid's predictions beside that of always predicting the mean.

    ``study`` is the stored event table.  Later years' events change nothing in a year's
    row: its scores, bins and means come from its training events alone.  An event whose
    cell has no training event is predicted by the mean of all.
    """
    scored = materialize(scored_by_year(materialize(events_by_test_year(study), "events-by-test-year")), "scored-by-year")
    training = scored.filter("training")
    bounds = training.groupBy("year").agg(F.avg("return_1y").alias("overall"), *[
        f(c).alias(f"{name}_{c}") for c in ("score", "growth") for name, f in (("lo", F.min), ("hi", F.max))])
    placed = scored.join(F.broadcast(bounds), "year")
    for value, bins, out in (("score", x_bins, "x"), ("growth", y_bins, "y")):
        placed = with_bin_within(placed, F.col(value), F.col(f"lo_{value}"), F.col(f"hi_{value}"), bins, out)
    # At most one row per year and cell.
    cells = placed.filter("training").groupBy("year", "x", "y").agg(F.avg("return_1y").alias("in_cell"))
    tested = placed.filter("not training").join(F.broadcast(cells), ["year", "x", "y"], "left")
    error = lambda prediction: F.avg(F.pow(F.col("return_1y") - prediction, F.lit(2.0)))
    return tested.groupBy("year").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        error(F.coalesce("in_cell", "overall")).alias("mse_grid"), error(F.col("overall")).alias("mse_mean"))
