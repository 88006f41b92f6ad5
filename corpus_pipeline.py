"""A text corpus from raw documents to tokens, in stages that each keep what the last one kept.

``run`` applies the stages in order and stores each result, so a lost executor
or a restart costs one stage at most.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorgrid.llm import byte_pairs, exact_dedup, fertility, jaccard_join, mixing
from factorgrid.llm.queries import BYTE_PAIR_FILE, MIX_MOST, MIX_TOTAL, MIX_WEIGHTS, PIECE_FILE, vocabulary_path, word_count
from factorgrid.session import materialize
from factorgrid.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose tokens look like clean prose of their language."""
    judged = materialize(fertility.judge_quality(docs, vocabulary_path(PIECE_FILE)).filter("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(judged, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of all with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.draw_mix(docs, word_count(), MIX_WEIGHTS, MIX_TOTAL, MIX_MOST)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    return byte_pairs.encode_texts(docs, vocabulary_path(BYTE_PAIR_FILE), ids=True)


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
