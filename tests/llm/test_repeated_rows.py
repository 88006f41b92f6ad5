"""Texts keep losing what they share with a text whose row is in the table twice."""

import random

from factorgrid.llm.repeated_text import remove_repeats


def test_partners_of_repeated_rows(spark, tmp_path):
    draw = random.Random(4)
    words = lambda n: "".join(draw.choice("abcdefghij ") for _ in range(n))
    rows = []
    for pair in range(12):
        shared = words(700)
        copied = words(900) + shared + words(900)
        rows += [(pair, copied), (pair, copied), (100 + pair, words(500) + "X" + shared + "Y" + words(1_100))]
    for part in range(3):  # copies lie in separate files
        spark.createDataFrame(rows[part::3], "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    got = remove_repeats(spark.read.parquet(f"{tmp_path}/docs"), 400).collect()
    assert len(got) == len(rows)
    assert all(r.n_removed == (2_500 if r.doc_id < 100 else 700) for r in got)
