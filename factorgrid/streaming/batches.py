"""Streamed rows kept as one folder per micro-batch.

A batch that Spark replays after a failure overwrites its own folder, so nothing is
lost or counted twice, and no stored row is ever changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def append_batch(batch: DataFrame, log: str, number: int) -> None:
    """Write a batch to its folder of ``log``; writing it again replaces it."""
    batch.write.mode("overwrite").parquet(f"{log}/batch={number}")


def read_batches(spark: SparkSession, log: str) -> DataFrame:
    """The rows of all batches."""
    return spark.read.parquet(log).drop("batch")


def follow(spark: SparkSession, source: str, work: str, prepare: Callable[[DataFrame], DataFrame],
           files_per_batch: int | None = None) -> DataFrame:
    """Append what is new in the Parquet files at ``source`` and return all rows appended so far.

    ``work`` holds the batches and the stream's checkpoint; a later call with the same
    folder carries on where the last one stopped or failed.  ``prepare`` is applied to
    every batch; it may only look at single rows.
    """
    schema = spark.read.parquet(source).schema
    log = f"{work.rstrip('/')}/batches"
    # A folder without rows gives the log its columns before the first batch.
    append_batch(prepare(spark.createDataFrame([], schema)), log, -1)
    arrivals = spark.readStream.schema(schema)
    if files_per_batch:
        arrivals = arrivals.option("maxFilesPerTrigger", files_per_batch)
    query = (arrivals.parquet(source).writeStream
             .foreachBatch(lambda batch, number: append_batch(prepare(batch), log, number))
             .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, log)
