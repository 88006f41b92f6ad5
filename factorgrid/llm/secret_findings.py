"""Secret findings in texts, with false positives removed by a random forest.

A candidate is the value assigned to a name such as ``password`` or ``api_key``,
whatever its length or characters, or else a run of sixteen or more key
characters with letters and digits.
Most candidates are no secrets but checksums, identifiers or placeholders.  A
random forest trained on labelled findings tells them apart by the candidate's
length, how often its characters change kind, how much of it is made of
dictionary words, the path it was found in and the words next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorgrid.session import materialize

SECRET_WORDS = r"auth(?!or(?!i))|bearer|credential|key(?!board|word)|pass(?:code|phr|w|(?![a-z]))|private|pwd|secret|token"
#: A secret-like name and what assigns a value to it.  The lookahead rules out most places by the first three letters.
NAMED = rf"(?i:(?=[abckpst][aeoruw][acdeiksty])(?:{SECRET_WORDS}))[\w.-]{{0,64}}+[\\\"'`\])]{{0,4}}+\h*+(?:=>|:=|={{1,3}}+|:(?!:))\h*+"
#: How a value starts, unlike what follows the padding of a key.
VALUE_START = r"(?:[^\s\"'`\\=,;&)\]}<>.:]|\\*+[\"'`][^\s\"'`\\=,;&)\]}<>.:/])"
#: An assignment inside a value is a candidate of its own.
INNER = NAMED + VALUE_START
#: All of an assignment before its value: also the opening quote and the scheme of an authorization header.
LEAD = NAMED + r"(\\*+[\"'`])?+(?i:(?:basic|bearer|token)\h++)?+"
QUOTED = rf"(?!\h*+\1)(?:(?!\1|{INNER})(?:\\.|[^\r\n]))++(?=\1)"
#: An unquoted value ends before white space, a tag or the next assignment, without the punctuation there.
VALUE_END = r"[\\\"'`,;.(){}\[\]<>]{0,8}+(?:\s|\z)|[\\\"'`)\]}]{0,8}+[&,;]\h*+[\"'`]?[\w.%-]{1,64}+[\"'`]?\h*+[=:]|</"
UNQUOTED = rf"(?:(?!{VALUE_END}|{INNER})\S)++(?!{INNER})"
KEY_CHARACTERS = "[A-Za-z0-9+/_-]"
#: A run with letters and digits and its padding.  What has a value assigned to it is a name and no key.
KEY = (rf"(?<!{KEY_CHARACTERS})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])(?={KEY_CHARACTERS}{{16}})(?!{KEY_CHARACTERS}*?{INNER})"
       rf"{KEY_CHARACTERS}{{16,}}+(?:={{1,2}}+(?!=|{VALUE_START}))?+(?!=++{VALUE_START})")
CANDIDATE = rf"{LEAD}(?:{QUOTED}|{UNQUOTED})|{KEY}"
#: Characters kept on either side of a candidate.
CONTEXT = 48
#: Words that placeholders and plain identifiers are made of.
DICTIONARY = ("access account admin api app auth bucket change client code config data default demo dummy example file "
              "false generated here image insert key local main my name none null page password placeholder private public replace "
              "required sample secret server service some string test this token true user value version xxxx your").split()
OTHER_WORDS = r"checksum|commit|digest|etag|hash|\bid\b|md5|revision|serial|sha-?\d*|uuid|version"
TEST_PATHS = r"doc|example|fixture|mock|sample|test"
FEATURES = ("length", "changes", "distinct", "digits", "covered", "test_path", "secret_word", "other_word", "assigned", "quoted", "marks", "blanks",
            "secret_word_after", "other_word_after")


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``key``, finding (its number in the text), position, candidate, before, after, path."""
    found = docs.select(F.col(key), F.col(path).cast("string").alias("path"), F.col(text).alias("content")).filter(F.col("content").rlike(CANDIDATE))
    parts = found.withColumn("matches", F.regexp_extract_all("content", F.lit(CANDIDATE), F.lit(0))) \
        .withColumn("between", F.split("content", CANDIDATE, -1))
    each = parts.select(key, "path", "matches", "between", F.posexplode("matches").alias("finding", "match")) \
        .withColumn("candidate", F.regexp_replace("match", "^" + LEAD, "")) \
        .withColumn("lead", F.left("match", F.length("match") - F.length("candidate")))
    number = F.col("finding")
    lengths = lambda pieces, n: F.aggregate(F.slice(pieces, F.lit(1), n), F.lit(0), lambda total, piece: total + F.length(piece))
    position = lengths("between", number + 1) + lengths("matches", number) + F.length("lead")
    return each.select(key, "finding", position.alias("position"), "candidate",
                       F.right(F.concat(F.element_at("between", number + 1), "lead"), F.lit(CONTEXT)).alias("before"),
                       F.left(F.element_at("between", number + 2), F.lit(CONTEXT)).alias("after"), "path")


def describe(findings: DataFrame) -> DataFrame:
    """The findings with the features the forest looks at."""
    candidate, before = F.col("candidate"), F.lower(F.coalesce("before", F.lit("")))
    after = F.lower(F.coalesce("after", F.lit("")))
    length = F.greatest(F.length(candidate), F.lit(1))
    share = lambda pattern, of: F.regexp_count(of, F.lit(pattern)) / length
    flag = lambda of, pattern: F.coalesce(of.rlike(pattern), F.lit(False)).cast("double")
    values: dict[str, Column] = {
        "length": length.cast("double"),
        "changes": share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])", candidate),
        "distinct": F.size(F.array_distinct(F.split(F.lower(candidate), ""))) / length,
        "digits": share("[0-9]", candidate),
        "covered": 1 - F.length(F.regexp_replace(F.lower(candidate), "|".join(DICTIONARY), "")) / length,
        "test_path": flag(F.lower("path"), TEST_PATHS),
        "secret_word": flag(before, SECRET_WORDS), "other_word": flag(before, OTHER_WORDS),
        "assigned": flag(before, r"[=:]>?\s*[\"'`]?$"), "quoted": flag(before, r"[\"'`]$"),
        "marks": share(r"[^\sA-Za-z0-9]", candidate), "blanks": share(r"\s", candidate),
        "secret_word_after": flag(after, SECRET_WORDS), "other_word_after": flag(after, OTHER_WORDS)}
    described = findings.withColumns(values)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(described)


def train_forest(labelled: DataFrame, most: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 1) -> RandomForestClassificationModel:
    """Fit the forest on about ``most`` labelled findings, sampled at random, or all if there are fewer.

    ``labelled`` has candidate, before, path and secret (0 or 1), and after
    where the text behind the candidates is known.
    """
    if "after" not in labelled.columns:
        labelled = labelled.withColumn("after", F.lit(""))
    known = labelled.filter("candidate is not null and secret is not null").select("candidate", "before", "after", "path", "secret")
    share = most / max(known.count(), 1)
    # Stored, as the forest reads its rows several times.
    sample = materialize(known.sample(share, seed) if share < 1 else known, "labelled-findings")
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(describe(sample).select("features", F.col("secret").cast("double").alias("secret")))


def scan_secrets(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source",
                 threshold: float = 0.5) -> DataFrame:
    """One row per candidate in the texts: where it is, its digest, the forest's score and verdict.

    Returns ``key``, finding, position (characters before it), length,
    candidate_sha256, score and secret.  The candidate itself is not returned.
    Null and empty texts have no candidates; a null path counts as no test
    path.  Repeated rows are reported each; an empty table gives an empty result.
    """
    model = train_forest(labelled)
    scored = model.transform(describe(find_candidates(docs, key, text, path)))
    score = vector_to_array("probability")[1]
    return scored.select(key, "finding", "position", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"),
                         score.alias("score"), (score >= threshold).alias("secret"))
