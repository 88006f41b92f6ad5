"""Quality rules from how public tokenizers split a text.

Clean prose of one language uses a vocabulary in much the same way: so many
characters per token, hardly any tokens that stand for single bytes, and much
the same variety of tokens in any stretch of text.  Each document is measured
with a public vocabulary, and the medians and spreads of the measures over all
documents of its language (of its script where the language is missing) give
the bands outside which a document is rejected.

Two fixed rules come first: a text needs ten words, and at most a fifth of its
words may stand in five-word sequences that the text repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.llm.text_batches import release_memory, text_slices
from factorgrid.session import materialize

WORDS = regex.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = regex.compile(r"[#*$%&|<>]")
SCRIPTS = ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Thai", "Hangul", "Hiragana", "Han")
SCRIPT = regex.compile("|".join(rf"(?P<{s}>\p{{{s}}})" for s in SCRIPTS))
#: Words whose tokens are kept between batches.
REMEMBERED = 200_000
#: Tokens per window of the entropy, so that long and short texts compare.
WINDOW = 64

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, chars_error double, byte_share double, token_entropy double, n_windows long")


def repeated_words(ids: np.ndarray, n: int = 5) -> int:
    """How many words lie in an ``n``-word sequence that occurs twice or more."""
    if len(ids) <= n:
        return 0
    key = np.zeros(len(ids) - n + 1, np.uint64)
    for k in range(n):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ids[k:k + len(key)].astype(np.uint64) + np.uint64(1)
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    starts = times[which] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(starts), 1)
    np.add.at(covered, np.flatnonzero(starts) + n, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def window_entropy(tokens: np.ndarray, width: int = WINDOW) -> tuple[float | None, int]:
    """Mean entropy in bits of the token counts of whole windows, and their number."""
    windows = len(tokens) // width
    if not windows:
        return None, 0
    rows = np.sort(tokens[:windows * width].reshape(windows, width), axis=1)
    edge = np.ones((windows, width + 1), bool)
    edge[:, 1:width] = rows[:, 1:] != rows[:, :-1]
    at = np.flatnonzero(edge)
    same_row = at[1:] // (width + 1) == at[:-1] // (width + 1)
    counts = np.diff(at)[same_row]
    return float(math.log2(width) - (counts * np.log2(counts)).sum() / (width * windows)), windows


def repeated_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            repeated += line in seen
            seen.add(line)
    return repeated


class Fertility:
    """Measures texts with a sentence-piece vocabulary, word by word."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def learn(self, words: set[str]) -> None:
        if len(self.ids) > REMEMBERED:
            self.forget()
        new = list(words.difference(self.ids))
        if not new:
            return
        found = self.model.encode(new, num_threads=1)
        self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.tokens = np.concatenate([self.tokens, np.fromiter((t for f in found for t in f), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) for f in found])])

    def measure(self, text: str, words: list[str]) -> tuple:
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        chars = np.fromiter(map(len, words), np.int64, len(words))
        each = self.starts[ids + 1] - self.starts[ids]
        total = int(each.sum())
        first = np.cumsum(each) - each
        tokens = self.tokens[np.repeat(self.starts[ids] - first, each) + np.arange(total)]
        ratio = error = share = None
        if total:
            ratio = float(chars.sum() / total)
            error = float(np.sqrt(((chars - ratio * each) ** 2).sum()) / total)
            share = float(self.is_byte[tokens].mean())
        return (len(words), int(chars.sum()), len(SYMBOLS.findall(text)), repeated_lines(text), repeated_words(ids),
                total, ratio, error, share, *window_entropy(tokens))


def measure_texts(docs: DataFrame, vocabulary: str, key: str, text: str, lang: str) -> DataFrame:
    """id, band (language or script) and the measures of every document."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    rows = docs.select(F.col(key).alias("id"), F.col(lang).cast("string").alias("band"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, band string, {MEASURES}"
    names = [c.split()[0] for c in MEASURES.split(", ")]
    types = [pa.float64() if c.endswith("double") else pa.int64() for c in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = Fertility(SparkFiles.get(name))
        for part in text_slices(batches, "text"):
            texts = part["text"].to_pylist()
            words = [WORDS.findall(t) for t in texts]
            meter.learn({w for ws in words for w in ws})
            found = [meter.measure(t, ws) for t, ws in zip(texts, words)]
            bands = [b or "script " + ((m := SCRIPT.search(t)) and m.lastgroup or "none")
                     for b, t in zip(part["band"].to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(bands, pa.string()), *[pa.array(c, t) for c, t in zip(zip(*found), types)]],
                ["id", "band", *names])
        # Spark reuses this process for other tasks.
        del meter
        release_memory()

    return rows.mapInArrow(measure, schema)


def fit_bands(measured: DataFrame) -> DataFrame:
    """Centre and spread of each measure per band, from all documents that pass the fixed rules.

    The spread is the median distance from the median, scaled to a standard
    deviation; that of the entropy is for a single window.
    """
    sound = measured.filter(~F.col("base_failed"))
    middle = lambda c: F.percentile_approx(c, 0.5, 10_000)
    centre = sound.groupBy("band").agg(middle("chars_per_token").alias("chars_centre"),
                                       middle("byte_share").alias("byte_centre"),
                                       middle("token_entropy").alias("entropy_centre"))
    spread = lambda value, at: 1.4826 * middle(F.abs(F.col(value) - F.col(at)))
    # Stored tables of a row per language: Spark sees their size and sends them to the documents.
    centre = materialize(centre, "fertility-centres")
    return materialize(sound.join(centre, "band").groupBy("band").agg(
        F.first("chars_centre").alias("chars_centre"), F.first("byte_centre").alias("byte_centre"),
        F.first("entropy_centre").alias("entropy_centre"),
        spread("chars_per_token", "chars_centre").alias("chars_spread"),
        spread("byte_share", "byte_centre").alias("byte_spread"),
        (1.4826 * middle(F.abs(F.col("token_entropy") - F.col("entropy_centre")) * F.sqrt("n_windows"))).alias("entropy_spread")),
        "fertility-bands")


def judge_quality(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  widths: float = 4.0) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    A document is rejected when its characters per token lie more than
    ``widths`` spreads from its band's centre, with three standard errors of
    its own allowed on top, when its share of byte tokens exceeds the centre by
    as much and a twentieth, or when its token entropy lies below the centre by
    ``widths`` spreads for its number of windows and a tenth of a bit.  Texts
    under one window are not judged by entropy.  Null texts count as empty and
    fail the fixed rules.  Repeated rows are judged each; an empty table gives
    an empty result.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialize(measure_texts(docs, vocabulary, key, text, lang).withColumn("base_failed", base), "fertility")
    judged = measured.join(fit_bands(measured), "band", "left")
    off_length = F.abs(F.col("chars_per_token") - F.col("chars_centre")) > widths * F.col("chars_spread") + 3 * F.col("chars_error")
    off_bytes = F.col("byte_share") > F.col("byte_centre") + widths * F.col("byte_spread") + 0.05
    off_entropy = F.col("token_entropy") < (F.col("entropy_centre") - 0.1 - widths * F.col("entropy_spread")
                                            / F.sqrt(F.greatest("n_windows", F.lit(1))))
    outside = F.coalesce(off_length, F.lit(False)) | F.coalesce(off_bytes, F.lit(False)) | F.coalesce(off_entropy, F.lit(False))
    return judged.select(F.col("id").alias(key), *[c.split()[0] for c in MEASURES.split(", ")], "base_failed",
                         (~F.col("base_failed") & ~outside).alias("kept"))
