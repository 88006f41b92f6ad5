"""Codes of vectors against a search through all entries."""

import math

import numpy as np
import pytest

from factorgrid.llm.vector_codes import build_tree, compress_vectors, nearest_entries


def plain_codes(rows, parts, size, rounds, scale):
    """Key, code and error of every usable vector, with every entry compared to every part."""
    kept = sorted((key, tuple(math.floor(scale * x) for x in vector)) for key, vector, _ in rows
                  if vector and all(x is not None and math.isfinite(x) for x in vector))
    length = len(kept[0][1]) // parts
    cut = [[v[p * length:(p + 1) * length] for p in range(parts)] for _, v in kept]
    books = [[row[p] for row in cut[:size]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for row in cut:
            for p, part in enumerate(row):
                groups[p][nearest(p, part)[1]].append(part)
        books = [[tuple(sum(c) // len(group) for c in zip(*group)) if group else entry
                  for entry, group in zip(book, groups[p])] for p, book in enumerate(books)]
    found = [[nearest(p, part) for p, part in enumerate(row)] for row in cut]
    return sorted((key, "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for (key, _), f in zip(kept, found)), books


def test_codes_match_a_search_through_all_entries(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 8) / 4], i % 3) for i in range(300)]  # few values, so many ties
    rows += [(300 + i, rows[7][1], None) for i in range(40)]
    rows += [(900, None, 1), (901, [], 1), (902, [1.0, None] * 4, 1), (903, [math.nan] * 8, 1), (904, [math.inf] * 8, 1), rows[3]]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows],
                                  "vec_id long, embedding array<double>, label int, code string, vector string").repartition(5)
    codes, books = compress_vectors(table, parts=4, size=16, rounds=3, scale=10)
    want, want_books = plain_codes(rows, 4, 16, 3, 10)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == want
    assert books.tolist() == [[list(entry) for entry in book] for book in want_books]


def test_skipped_subtrees_hold_nothing_nearer():
    draw = np.random.default_rng(1)
    for spread in (2, 50, 1 << 26):
        entries = draw.integers(-spread, spread, (1, 200, 3))
        queries = draw.integers(-spread, spread, (500, 1, 3))
        codes, errors = nearest_entries(queries, entries, [build_tree(entries[0])])
        apart = ((queries - entries) ** 2).sum(axis=2)
        assert (codes[:, 0] == apart.argmin(axis=1)).all() and (errors[:, 0] == apart.min(axis=1)).all()


def test_tables_without_usable_vectors_or_with_mixed_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 2)], schema))
    assert codes.collect() == [] and books.size == 0
    few, _ = compress_vectors(spark.createDataFrame([(1, [0.5] * 8, None), (2, [9e30] * 8, None)], schema))
    assert [r.code for r in few.orderBy("vec_id").collect()] == ["00" * 8, "01" * 8]
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 8, 1), (2, [0.5] * 16, 1)], schema))
