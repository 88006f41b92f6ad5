"""Operators compared with plain versions of what they compute, over small random texts."""

import collections
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from factorgrid.llm import byte_pairs, exact_dedup, fertility, jaccard_join, mixing, repeated_text, sharding, toxicity, warc
from factorgrid.llm.components import connected_components
from factorgrid.llm.queries import BYTE_PAIR_FILE, word_count


def components(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(n)]


def test_jaccard_groups(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(120):
        words = rng.choice(texts).split() if texts and rng.random() < 0.7 else [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 30, 80]))]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"W{rng.randrange(400)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} for w in (t.lower().split() for t in texts)]
    links = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    got = jaccard_join.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), c) for i, c in enumerate(components(120, links))}


def test_dense_region_in_blocks(spark):
    rng = random.Random(5)
    sets = [set(range(40))]
    for _ in range(59):
        sets.append(set(rng.choice(sets)))
        for _ in range(rng.randrange(5)):
            sets[-1] ^= {rng.choice(sorted(sets[-1])), rng.randrange(1000, 2000)}
    rows = [(i, len(s), sorted(s)) for i, s in enumerate(sets)]
    members = spark.createDataFrame([(1, i, n, rng.random()) for i, n, _ in rows], "region long, id long, n long, heft double")
    found = jaccard_join.region_links(members, spark.createDataFrame(rows, "id long, n long, shared array<long>"), 85, block=9)
    links = [(i, j) for i in range(60) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    got = {r.node: r.component for r in connected_components(found).collect()}
    assert [got.get(i, i) for i in range(60)] == components(60, links)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    assert {r.node: r.component for r in connected_components(chain).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_strings(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(2500))) for _ in range(25)]
    for size in [380, 399, 400, 401, 450, 700, 2000] * 3:
        a, b, i = rng.choice(texts), rng.choice(texts), rng.randrange(1500)
        texts.append(b[:rng.randrange(900)] + a[i:i + size] + b[:rng.randrange(500)])
    texts += ["x" * 400, "x" * 401, "ab" * 900, "", texts[3], "é" * 300]
    raw = [t.encode() for t in texts]
    starts = collections.Counter(r[i:i + 400] for r in raw for i in range(len(r) - 399))
    want = {}
    for k, r in enumerate(raw):
        cut = np.zeros(len(r), bool)
        for i in range(len(r) - 399):
            if starts[r[i:i + 400]] > 1:
                cut[i:i + 400] = True
        kept = bytes(b for b, c in zip(r, cut) if not c)
        want[k] = len(r), int(cut.sum()), int((cut & ~np.r_[False, cut[:-1]]).sum()) if len(r) else 0, hashlib.sha256(kept).hexdigest()
    got = repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), 400)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_tokens_match_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_FILE)
    library, own = Tokenizer.from_file(path), byte_pairs.BytePairs(path)
    rng = random.Random(1)
    texts = ["", "a<|endoftext|>b", "aaaaaaa aaaa\n\n  x", "日本語 \U0001f600\U0001f600", "I'll 12345 !!!!!!!"]
    texts += ["".join(rng.choice("the and of\n\t'sx1é=") for _ in range(200)) for _ in range(50)]
    for text, (n, ids, decoded) in zip(texts, own.encode_batch(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert (n, ids, decoded) == (len(wanted), ",".join(map(str, wanted)), library.decode(wanted, skip_special_tokens=False))


def test_exact_copies(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, None), (8, ""), (7, "c")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in
           exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {5: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 9: (8, 2, False), 8: (8, 2, True), 7: (7, 1, True)}


def test_archives_round_trip(spark, tmp_path):
    page = "x" * 60 + "\r\n\r\nWARC/1.1\r\n" + "é" * 30
    rows = [(3, "http://b.example/1", page), (1, "http://a.example/1", page), (2, None, "short"), (4, "http://a.example/0", "short"), (5, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/w", "2024-01-01T00:00:00Z")
    got = warc.merge_runs(warc.read_runs(spark, f"{tmp_path}/w"), rows_per_range=2).orderBy("key_range", "place").collect()
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert {int(r.record_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len((t or "").encode()), digest(t), *(("revisit", "1") if i == 3 else ("response", None))) for i, _, t in rows}


def test_archives_of_pages_large_and_small(spark, tmp_path):
    pages = spark.range(60).selectExpr("id page_id", "concat('http://a.example/', id) url", "repeat(char(65 + id % 26), int(pow(2, id % 14))) html",
                                       "'x' original", "'x' payload", "'x' digest")
    pages = pages.unionByName(pages.filter("page_id = 5")).coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/w", "2024-01-01T00:00:00Z", archive_bytes=20_000, small_page=64)
    files = [f for f in (tmp_path / "w").iterdir() if f.name.startswith("part-")]
    assert len(files) > 5 and max(f.stat().st_size for f in files) < 150_000
    got = warc.read_runs(spark, f"{tmp_path}/w").collect()
    assert sorted((int(r.record_id), r.payload_bytes) for r in got) == sorted((i, 2 ** (i % 14)) for i in [*range(60), 5])
    warc.write_archives(pages.limit(0), f"{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert warc.merge_runs(warc.read_runs(spark, f"{tmp_path}/none")).count() == 0


def test_windows_hold_every_word():
    for n in (1, 31, 32, 33, 48, 49, 100):
        ids = np.repeat(np.arange(1, n + 1), 2)[:n]
        windows = toxicity.windows_of(ids)
        seen = np.zeros(len(windows) * toxicity.STRIDE + toxicity.WINDOW, np.int64)
        for i, w in enumerate(windows):
            seen[i * toxicity.STRIDE:][:toxicity.WINDOW] = w
        assert seen[:n].tolist() == ids.tolist() and not seen[n:].any()


def test_shards_and_mix(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 50), "abc"[i % 7 % 3]) for i in range(1003)], "doc_id long, text string, source string")
    shards = collections.defaultdict(list)
    for r in sharding.assign_shards(docs, "doc_id", 16).collect():
        shards[r.shard].append(r.slot)
    assert {len(s) for s in shards.values()} == {62, 63} and all(sorted(s) == list(range(len(s))) for s in shards.values())
    by_source = collections.defaultdict(list)
    for r in mixing.mix_sources(docs, word_count(), (3.0, 1.0, 2.0), 1.5).collect():
        by_source[r.source].append(r)
    assert abs(sum(rows[0].target for rows in by_source.values()) / sum(rows[0].source_size for rows in by_source.values()) - 1.5) < 1e-9
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 50 and max(r.copies for r in rows) <= 2


def test_quality_measures():
    ids = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5, 6])
    assert fertility.repeated_words(ids) == 10 and fertility.repeated_words(ids[:5]) == 0
    assert fertility.repeated_lines("a\n\n\na\nb\na") == 2
    assert fertility.window_entropy(np.repeat(np.arange(4), 16)) == (2.0, 1)


def test_toxicity_learns_unseen_forms():
    # Invented texts: the toxic ones hold a word with the stem "grub".
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["la", "to", "mi", "ne", "su"]) for _ in range(3))
    texts, labels = [], []
    for i in range(700):
        words = [word() for _ in range(60)]
        if i % 2:
            for _ in range(3):
                words[rng.randrange(60)] = "grub" + word()
        texts.append(" ".join(words))
        labels.append(i % 2)
    scores = np.array(toxicity.Scorer(toxicity.train(texts[:500], np.array(labels[:500]))).scores(texts[500:]))
    assert ((scores >= 0.7) == np.array(labels[500:])).mean() > 0.95
