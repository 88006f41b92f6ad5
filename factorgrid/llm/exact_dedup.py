"""Exact deduplication of texts as a stream with keyed state on disk.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space.  The stream keeps, per SHA-256 digest of the
normalised text, the smallest identifier seen, the locator of its content and
the number of rows, in a RocksDB state store without expiry, so a copy is
found however much later it arrives and a restarted stream carries on from
its checkpoint.  Rows that hit a digest are then compared with the kept text
byte for byte.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorgrid.session import materialize, scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    # Executors give a store's memory back after each batch.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Without this every state partition sets megabytes of disk aside.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str | Column) -> Column:
    """The text with runs of ASCII white space as one space; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@contextlib.contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def track_digests(arrivals: DataFrame, state_path: str, checkpoint_path: str) -> None:
    """Consume the stream ``arrivals`` (text_sha256, id, locator) and store what its state holds.

    Each batch writes the digests it touched to its own folder under
    ``state_path``; a batch that is replayed after a failure writes the same
    folder again.
    """
    state = arrivals.groupBy("text_sha256").agg(
        F.min(F.struct("id", "locator")).alias("first"), F.count(F.lit(1)).alias("group_size"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")

    with disk_backed_state(arrivals.sparkSession):
        query = (state.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
        query.awaitTermination()


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest key stays.  Null texts equal
    empty ones.  Of rows that repeat with the same key, each is kept or
    dropped together with its key, since nothing tells them apart.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    work = scratch_path(spark, "exact-dedup")
    hashed = docs.select(F.col(key).alias("id"), normalised(text).alias("content")) \
        .select("id", F.sha2(F.col("content"), 256).alias("text_sha256"), F.input_file_name().alias("locator"))
    hashed.write.parquet(f"{work}/arrivals")
    arrived = spark.read.parquet(f"{work}/arrivals")
    track_digests(spark.readStream.schema(arrived.schema).parquet(f"{work}/arrivals"),
                  f"{work}/state", f"{work}/checkpoint")
    # Over the batches of a stream the first id only falls and the count only grows.
    stored = spark.read.schema("text_sha256 string, first struct<id: " + dict(arrived.dtypes)["id"]
                               + ", locator: string>, group_size long").parquet(f"{work}/state/*") \
        if arrived.limit(1).count() else None
    if stored is None:
        return arrived.select(F.col("id").alias(key), F.col("id").alias("keep_id"), F.lit(0).cast("long").alias(
            "group_size"), F.lit(True).alias("kept"), "text_sha256")
    groups = stored.groupBy("text_sha256").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size")) \
        .select("text_sha256", F.col("first.id").alias("keep_id"), "group_size")
    marked = arrived.select("id", "text_sha256").join(materialize(groups, "exact-groups"), "text_sha256")
    return confirm_bytes(docs, marked, key, text)


def confirm_bytes(docs: DataFrame, marked: DataFrame, key: str, text: str) -> DataFrame:
    """Compare the whole text of every hit with the kept text; a row that differs stays."""
    content = docs.select(F.col(key).alias("id"), normalised(text).alias("content"))
    hits = marked.filter("group_size > 1")
    kept = hits.filter(F.col("id").eqNullSafe(F.col("keep_id"))).select("id").distinct()
    kept_text = content.join(kept, "id", "left_semi").groupBy(F.col("id").alias("keep_id")) \
        .agg(F.first("content").alias("kept_content"))
    differing = (content.join(hits.filter("id != keep_id"), "id").join(kept_text, "keep_id")
                 .filter("content != kept_content").select("id").distinct().withColumn("differs", F.lit(True)))
    out = marked.join(differing, "id", "left")
    keep_id = F.when(F.col("differs"), F.col("id")).otherwise(F.col("keep_id"))
    return out.select(F.col("id").alias(key), keep_id.alias("keep_id"),
                      F.when(F.col("differs"), F.lit(1).cast("long")).otherwise(F.col("group_size")).alias("group_size"),
                      F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_repeated_rows(docs: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """One row of those that share a key and a text; ``keys`` has every key that occurs more than once."""
    keys = materialize(keys, "repeated-keys")
    if keys.isEmpty():
        return docs
    digest = max(docs.columns, key=len) + "_digest"  # longer than any other name, so it is new
    once = docs.join(keys, key, "left_semi").withColumn(digest, F.sha2(normalised(text), 256)).dropDuplicates([key, digest])
    return docs.join(keys, key, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without later copies of a text or repeated rows, columns unchanged."""
    marked = materialize(mark_copies(docs, key, text).select(key, "kept"), "exact-marks")
    # Stored, so that a small list of copies goes to the documents instead of shuffling them.
    dropped = materialize(marked.filter("not kept").select(key).distinct(), "exact-copies")
    repeated = marked.filter("kept").groupBy(key).count().filter("count > 1").select(key)
    return drop_repeated_rows(docs.join(dropped, key, "left_anti").select(*docs.columns), repeated, key, text)
