"""The operators with their production parameters, applied to whole tables of a folder.

Each function takes the session and the folder with the Parquet tables.  Paths
of public vocabulary files come from a folder argument, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorgrid.llm import byte_pairs, exact_dedup, fertility, jaccard_join, license_scan, mixing, repeated_text, sharding
from factorgrid.llm import toxicity, vector_codes, warc
from factorgrid.llm.license_texts import NOTICES, PHRASES
from factorgrid.session import materialize, scratch_path
from factorgrid.sources.tables import read_table

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 16
CRAWL_TIME = "2024-01-01T00:00:00Z"
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_TOTAL = 1.5
MIX_MOST = 2.0


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels, by the key's checksum, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scored = toxicity.score_texts(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: four-word shingles, Jaccard similarity of 0.85 or more."""
    return jaccard_join.near_groups(read_table(spark, folder, "documents"), 4, 85)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur elsewhere too."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents"), 400)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; counts per shard differ by one at most."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sized, "doc_id", SHARDS, order=("text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all texts equal to it."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str, archives: str | None = None) -> DataFrame:
    """Archive every page as WARC records, read the archives back and return their merged capture index."""
    pages = read_table(spark, folder, "pages")
    path = archives or scratch_path(spark, "archives")
    warc.write_archives(pages, path, CRAWL_TIME)
    id_type = dict(pages.dtypes)["page_id"]
    return warc.merge_runs(warc.read_runs(spark, path)).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url_key", "captured_at", "key_range", "place")


def document_quality(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Every document's quality measures and verdict."""
    return fertility.judge_quality(read_table(spark, folder, "documents"), vocabulary_path(PIECE_FILE, vocabularies))


def document_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return byte_pairs.encode_texts(read_table(spark, folder, "documents"), vocabulary_path(BYTE_PAIR_FILE, vocabularies))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), word_count(), MIX_WEIGHTS, MIX_TOTAL, MIX_MOST)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices; the score is the largest share of one that it holds."""
    scanned = license_scan.find_templates(read_table(spark, folder, "documents"), PHRASES + NOTICES)
    found = F.filter("spans", lambda s: s["found"])
    phrases = F.filter("spans", lambda s: s["found"] & (s["template"] < len(PHRASES)))

    def joined(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform("phrases", lambda s: s["first"].cast("long"))
    return scanned.select("*", found.alias("found"), phrases.alias("phrases")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined("phrases").alias("base_labels"), joined("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of eight bytes, its error, and the errors of all embeddings with its label."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    codes = materialize(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))
