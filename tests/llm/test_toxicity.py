"""Toxicity scores on texts made up for the test: harmless words, and two insults that mark a text as toxic."""

import random

import numpy as np

from factorgrid.llm import toxicity

HARMLESS = "river stone morning garden letter window market winter bread train paper yellow quiet seven corner music".split()
INSULTS = ["blockhead", "nitwit"]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(HARMLESS, k=rng.randint(20, 120))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_insults_are_found_in_unseen_texts_and_repeated_words_are_not(spark):
    known = made_up_texts(240, 1)
    unseen = [(1000 + i, text, toxic) for i, text, toxic in made_up_texts(80, 2)]
    repeated = [(2000 + i, " ".join([word] * 200), 0) for i, word in enumerate([*HARMLESS, "unheard", "zzz"])]
    rows = known + unseen + repeated
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in known], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_texts(docs, labels).collect()}
    right = [found[i] == toxic for i, _, toxic in unseen]
    assert sum(right) >= 0.9 * len(right)
    assert sum(found[i] for i, _, _ in repeated) <= 1


def test_sample_keeps_within_its_bytes_and_takes_a_repeated_key_once(spark):
    docs = spark.createDataFrame([(1, "a" * 90), (2, "b" * 20), (2, "c" * 20), (3, "d" * 30), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "doc_id long, toxic int")
    texts, marks = toxicity.labelled_sample(docs, labels, "toxic", 10, 60, "doc_id", "text")
    assert sorted(zip(texts, marks.tolist())) == [("b" * 20, 1), ("d" * 30, 0)]
    assert len(toxicity.labelled_sample(docs, labels, "toxic", 10, 1000, "doc_id", "text")[0]) == 3


def test_parts_that_chance_explains_tell_nothing():
    texts = [np.array([0, 1])] * 20 + [np.array([0, 2])] * 60 + [np.array([3])]
    labels = np.array([1] * 20 + [0] * 60 + [1])
    telling, holders = toxicity.telling_parts(texts, labels, 4)
    assert telling[1] == 1 and telling[2] < 0 and telling[0] == telling[3] == 0
    assert holders.tolist() == [80, 20, 60, 1]
