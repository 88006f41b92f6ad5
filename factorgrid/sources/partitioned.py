"""Tables stored as Parquet folders partitioned by a date's calendar year.

Reports that look at a few report years read only those folders: a filter
on the partition column becomes a ``PartitionFilters`` entry of the scan and
the other years are never listed.  Rows are spread over a fixed number of
files per year by a hash of the row key, so one busy year is written by
several tasks instead of one, and each file is sorted by the key so its
row-group statistics prune lookups of single companies as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YEAR_COLUMN = "report_year"
FILES_PER_YEAR = 4


def with_year(df: DataFrame, date_col: str = "report_date", out: str = YEAR_COLUMN) -> DataFrame:
    return df.withColumn(out, F.year(F.col(date_col)))


def write_by_year(df: DataFrame, path: str, date_col: str = "report_date",
                  key: Sequence[str] = ("ticker", "report_date"),
                  files_per_year: int = FILES_PER_YEAR) -> None:
    """Overwrite ``path`` with ``df`` partitioned by the year of ``date_col``.

    The shuffle key is ``(year, hash(key) mod files_per_year)``, so every
    year gets at most ``files_per_year`` files whatever the number of
    upstream tasks, and no year sits in a single task.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(files_per_year))
    (with_year(df, date_col)
     .repartition(YEAR_COLUMN, spread)
     .sortWithinPartitions(YEAR_COLUMN, *key)
     .write.mode("overwrite")
     .partitionBy(YEAR_COLUMN)
     .parquet(path))


def read_by_year(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """Read a year-partitioned folder; with ``years`` only those folders are scanned."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.filter(F.col(YEAR_COLUMN).isin(*[int(y) for y in years]))
    return df
