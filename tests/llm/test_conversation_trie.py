"""The conversation trie against one built in plain dictionaries."""

import collections
import hashlib
import random

import pytest

from factorgrid.llm import conversation_trie
from factorgrid.llm.conversation_trie import SpillingQueue, build_trie


def plain_trie(turns, turnless):
    """The expected rows; every conversation's turns have different numbers."""
    said = collections.defaultdict(list, {c: [] for c in turnless})
    for conversation, turn, role, text in turns:
        said[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(v)] for c, v in said.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, path in said.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(said[c]) == len(n)).encode()).hexdigest()) for n, m in members.items())


# Made-up chats: two common openings, many copies of one chat, a long one, nulls and texts beyond ASCII.
def chats():
    draw = random.Random(3)
    turns = []
    for c in range(0, 900, 3):
        opening = ("user", "hello") if c % 2 else ("user", "héllo ✓")
        path = [opening] + [(draw.choice(["user", None]), draw.choice(["a", "bb", None, ""])) for _ in range(draw.randrange(4))]
        turns += [(c, i or None, *turn) for i, turn in enumerate(path)]
    turns += [(c, i, "user", str(i)) for c in range(1000, 1200) for i in range(3)]
    return turns + [(5000, i, "system", "x") for i in range(400)]


@pytest.mark.parametrize("most_shared, queue", [(1_000, 200_000), (20, 7)])
def test_trie_matches_a_plain_one(spark, monkeypatch, most_shared, queue):
    monkeypatch.setattr(conversation_trie, "LEAST_SHARED", most_shared)
    monkeypatch.setattr(conversation_trie.SpillingQueue.__init__, "__defaults__", (queue,))
    turns, turnless = chats(), [7, 8, 1000, 70_000]
    table = spark.createDataFrame([(*t, "clash") for t in turns + [(None, 1, "user", "x")]],
                                  "conv_id long, turn int, role string, text string, depth string").repartition(5)
    got = build_trie(table, spark.createDataFrame([(c,) for c in turnless], "conv_id long"))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == plain_trie(turns, turnless)


def test_repeated_rows_are_turns_and_empty_tables_give_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    twice = build_trie(spark.createDataFrame([(1, 0, "user", "x")] * 2, schema)).collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in twice) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert build_trie(spark.createDataFrame([], schema)).collect() == []


def test_queue_gives_items_in_order_while_it_spills():
    draw, queue, waiting = random.Random(1), SpillingQueue(10), []
    for step in range(2_000):
        item = (draw.randrange(step, step + 300), draw.randrange(3), 0, step, -step)
        queue.push(item)
        waiting.append(item)
        if step % 3 == 0:
            least = min(waiting)
            assert queue.pop_if((-1, 0, 0)) is None
            assert queue.pop_if(least[:3]) == least
            waiting.remove(least)
    assert [queue.pop_if(item[:3]) for item in sorted(waiting)] == sorted(waiting)
