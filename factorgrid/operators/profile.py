"""Column profile of a table: type and present-value count per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in order: position, name, DDL type, non-null, total.

    One aggregate counts every column at once (NaN counts as present); the
    one-row result is unpivoted into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(entries).alias("e"), "_total").select(
        F.col("e.position").cast("int").alias("position"),
        "e.column_name", "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("_total").cast("bigint").alias("total"),
    )
