"""The corpus pipeline: every stage keeps the documents' columns and does its job on what the last one kept."""

import os
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from factorgrid.llm.exact_dedup import normalised


def test_stages_in_turn(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    copies = docs.filter("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    near = docs.filter("n_chars > 2000").limit(5).withColumns({"doc_id": F.col("doc_id") + 2_000_000, "text": F.concat("text", F.lit(" end"))})
    odd = docs.limit(1).select(F.lit(3_000_000).cast("long").alias("doc_id"), *[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[1:]])
    docs.unionByName(copies).unionByName(near).unionByName(odd).unionByName(docs.limit(3)).write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        current = corpus_pipeline.materialize(stage(spark, current, str(tmp_path)), "stage")
        kept[name] = current
    quality, exact, joined, mixed, encoded = kept.values()
    assert all(frame.columns == docs.columns for frame in (quality, exact, joined, mixed))
    assert quality.filter("text is null").isEmpty() and 100 < quality.select("doc_id").distinct().count() < 250
    assert exact.count() == exact.select(normalised("text")).distinct().count() == quality.select(normalised("text")).distinct().count()
    ids = {r.doc_id for r in joined.select("doc_id").collect()}
    assert ids and not any(i + 2_000_000 in ids for i in ids)
    times = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert set(times) <= ids and max(times.values()) <= 2
    tokens = encoded.collect()
    assert Counter(r.doc_id for r in tokens) == times and all(len(r.ids) == r.n_tokens > 0 for r in tokens)
