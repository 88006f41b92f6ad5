"""License phrases and notices in texts, found by votes for diagonals.

Every place of a text is joined to the template places with the same hash of two
words, and votes for their difference, the diagonal, if the words that follow agree
too.  All votes of one copy of a template lie on one diagonal; words added to or
missing from the copy move the rest to a neighbouring one, so neighbouring diagonals
are merged.  A merged span counts when it covers enough of the template's words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that have to agree for a vote; shorter templates vote with all their words.
VOTE_WORDS = 4
#: Diagonals are neighbours when at most one word in so many of the template lies between them.
WORDS_PER_SHIFT = 10
#: Templates are sent to every task up to this number of words in all.
MOST_BROADCAST = 1_000_000


def text_words(text: str | Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(column, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def template_places(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per template place: template, label, n_template, at, the words of its vote and the hash of the first two."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words = re.findall(WORD, text.translate(str.maketrans(UPPER, LOWER)))
        if len(words) < 2:
            raise ValueError(f"a template needs two words at least: {text!r}")
        length = min(VOTE_WORDS, len(words))
        rows += [(number, label, len(words), at, words[at:at + length]) for at in range(len(words) - length + 1)]
    places = spark.createDataFrame(rows, "template int, label string, n_template int, at int, vote array<string>")
    places = places.withColumn("pair", pair_hash("vote"))
    return F.broadcast(places) if len(rows) <= MOST_BROADCAST else places


def pair_hash(words: str) -> Column:
    return F.xxhash64(F.get(words, F.lit(0)), F.get(words, F.lit(1)))


def find_templates(docs: DataFrame, templates: Sequence[tuple[str, str]], key: str = "doc_id", text: str = "text",
                   coverage: float = 0.8) -> DataFrame:
    """One row per document: ``key``, n_words, spans.

    ``spans`` is an array of template (its number), label, first (word of the text,
    from 0), last, covered (share of the template's words found, 0 to 1) and found,
    which is true from ``coverage`` on.  Short templates are only found whole.

    Null and empty texts have no words and no spans.  Rows that repeat are scanned
    each for itself, since a row is told apart by its place in the table.  An empty
    table gives an empty result.
    """
    words = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), text_words(text).alias("words"))
    last = F.greatest(F.size("words") - 1, F.lit(0))
    places = words.select("key", "row", F.size("words").alias("n_words"), F.posexplode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, VOTE_WORDS))).alias("place", "following"))
    known = template_places(docs.sparkSession, templates)
    agrees = (F.col("pair") == pair_hash("following")) & (F.slice("following", 1, F.size("vote")) == F.col("vote"))
    # The first place of each text stays without a vote, so that every text has a row.
    votes = places.join(known, agrees, "left").filter("template is not null or place = 0").select(
        "key", "row", "n_words", "place", "template", "label", "n_template", "at", F.size("vote").alias("n_vote"))
    return merge_diagonals(votes, coverage).withColumnRenamed("key", key)


def merge_diagonals(votes: DataFrame, coverage: float) -> DataFrame:
    diagonal = F.col("place") - F.col("at")
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    merged = votes.withColumn("diagonal", diagonal).withColumn(
        "begins", F.when(step <= F.floor(F.col("n_template") / WORDS_PER_SHIFT), 0).otherwise(1)).withColumn(
        "span", F.sum("begins").over(order))
    found = merged.groupBy("row", "template", "span").agg(
        *[F.first(c).alias(c) for c in ("key", "n_words", "label", "n_template", "n_vote")],
        F.min("place").alias("first"), F.max(F.col("place") + F.col("n_vote") - 1).alias("last"), F.collect_set("at").alias("ats"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "ats", lambda at: F.sequence(at, at + F.col("n_vote") - 1))))) / F.col("n_template")
    whole = F.col("n_template") < WORDS_PER_SHIFT
    spans = found.withColumn("covered", covered).select("row", "key", "n_words", F.when(F.col("template").isNotNull(), F.struct(
        "template", "label", "first", "last", "covered",
        (F.col("covered") >= F.when(whole, 1.0).otherwise(coverage)).alias("found"))).alias("one"))
    return spans.groupBy("row").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"),
                                    F.array_sort(F.collect_list("one")).alias("spans")).drop("row")
