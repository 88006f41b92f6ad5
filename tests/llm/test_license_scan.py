"""The license scan against a plain search for phrases, and on notices with changed words."""

import re
from collections import Counter

from factorgrid.llm.license_scan import find_templates
from factorgrid.llm.license_texts import NOTICES, PHRASES
from factorgrid.llm.queries import document_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIT_NOTICE = NOTICES[0][1]
# Made-up texts: names of licenses in all sorts of company.
TEXTS = [
    None, "", "...", "license", "MIT", "mit License", "the MIT-license, MIT license! MIT", "mit licenses",
    "GNU General Public License or Apache License", "gnu general public  licence", "cc by cc by cc by", "CC-BY-NC 4.0",
    "É mit license É", "mité license", "word " * 30_000 + "apache license " * 2_000,
    "mit license", "mit license",
]


def plain_scan(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    places = [(at, label) for label, phrase in PHRASES for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_plain_search(spark, tmp_path):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS)]
    rows.append(rows[6])  # a repeated row
    spark.createDataFrame(rows, "doc_id long, text string, label string, row string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_licenses(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, *r[1:6]) for r in got) == Counter((i, *plain_scan(text)) for i, text, *_ in rows)
    assert all(0 <= r.score <= 1 for r in got)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def test_a_notice_is_found_with_words_added_and_missing(spark):
    words = MIT_NOTICE.split()
    changed = "before " * 7 + " ".join(words[:20] + ["truly", "and"] + words[20:40] + words[42:]) + " after"
    half = " ".join(words[:len(words) // 2])
    docs = spark.createDataFrame([(1, changed), (2, half), (3, "software and associated documentation")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_templates(docs, NOTICES).collect()}
    assert [(s.label, s.first) for s in spans[1] if s.found] == [("mit", 7)]
    assert spans[1][0].last == len(WORD.findall(changed.lower())) - 2
    assert [s.found for s in spans[2]] == [False] and 0.4 < spans[2][0].covered < 0.6
    assert all(not s.found for s in spans[3])


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_templates(docs, PHRASES).collect() == []
