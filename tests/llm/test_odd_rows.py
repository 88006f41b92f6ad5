"""Every operator on rows with nulls, repeats, ties and clashing column names, and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from factorgrid.llm import byte_pairs, exact_dedup, fertility, jaccard_join, mixing, repeated_text, secret_findings, sharding, toxicity
from factorgrid.llm.queries import BYTE_PAIR_FILE, PIECE_FILE, word_count

SCHEMA = ("doc_id long, text string, lang string, source string, id long, n long, size string, component string, "
          "content string, digest string, shard int, slot int, bucket int, copies int, region int, path string")


@pytest.fixture(scope="module")
def rows(spark):
    texts = [(1, None), (2, ""), (3, "  \t\n"), (4, "one two"), (5, "one two"), (5, "one two"), (6, "word " * 20_000),
             (7, "☃ <|endoftext|> \x00 é \U0001f600"), (8, "plain words of a text that says one thing after another once")]
    filler = [7, 7, "x", "x", "x", "x", 7, 7, 7, 7, 7, "x"]
    return spark.createDataFrame([(i, t, None if i % 2 else "en", None if i % 3 else "a", *filler) for i, t in texts], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(4, 1), (8, 0), (99, 1)], "doc_id long, toxic int")
    return toxicity.score_texts(docs, labels)


def scanned(docs):
    # Invented findings.
    labelled = docs.sparkSession.createDataFrame(
        [("0123456789abcdef0123", 'token = "', None, 1), ("example-token-12345", "commit ", "test", 0)] * 3,
        "candidate string, before string, path string, secret int")
    return secret_findings.scan_secrets(docs, labelled)


PER_ROW = {
    "toxicity": scored,
    "near copies": jaccard_join.near_groups,
    "repeated strings": lambda d: repeated_text.remove_repeats(d, 400),
    "shards": lambda d: sharding.assign_shards(d, "doc_id", 4, order=("text",)),
    "quality": lambda d: fertility.judge_quality(d, vocabulary(PIECE_FILE)),
    "exact copies": exact_dedup.mark_copies,
    "tokens": lambda d: byte_pairs.encode_texts(d, vocabulary(BYTE_PAIR_FILE)),
    "mix": lambda d: mixing.mix_sources(d, word_count(), (3.0, 1.0), 1.5),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_per_document(rows, name):
    assert sorted(r.doc_id for r in PER_ROW[name](rows).collect()) == [1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert PER_ROW[name](rows.limit(0)).count() == 0


def test_secret_scan_of_odd_rows(rows):
    assert scanned(rows).count() == 0
    found = scanned(rows.limit(1).withColumn("text", F.lit('x\ntoken = "abcdef0123456789abcdef"'))).collect()
    assert [(r.position, r.length, r.secret) for r in found] == [(11, 22, True)]


@pytest.mark.parametrize("stage", [exact_dedup.drop_copies, jaccard_join.drop_near_copies])
def test_filters_keep_the_columns(rows, stage):
    kept = stage(rows)
    assert kept.columns == rows.columns and 0 < kept.count() <= rows.count()
    assert stage(rows.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [exact_dedup.drop_copies, jaccard_join.drop_near_copies])
def test_filters_drop_repeated_rows(spark, stage):
    docs = spark.createDataFrame([(1, "a b"), (7, "x  y"), (7, "x  y"), (7, "z"), (8, "x y")], "doc_id long, text string")
    assert sorted(tuple(r) for r in stage(docs).collect()) == [(1, "a b"), (7, "x  y"), (7, "z")]


def test_drawn_mix_repeats_documents_as_planned(rows):
    drawn = mixing.draw_mix(rows, word_count())
    planned = mixing.mix_sources(rows, word_count()).agg(F.sum("copies")).first()[0]
    assert drawn.columns == rows.columns and drawn.count() == planned
    assert mixing.draw_mix(rows.limit(0), word_count()).count() == 0
