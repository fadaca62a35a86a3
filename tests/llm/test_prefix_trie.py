"""Prefix trie against counting every prefix of every conversation."""

from __future__ import annotations

import hashlib
import random

import pytest

from countyrisk.llm import prefix_trie
from countyrisk.llm.prefix_trie import TernarySearchTree, medians_first

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _count(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = {}, {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        below = children.get(p, [])
        leaves[p] = sum(leaves[c] for c in below) or 1
        saved[p] = sum(saved[c] for c in below) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(i) for i in sorted(members[p]) if conversations[i] == p)
        above = min(members[p[:-1]]) if p else None
        rows.append((min(members[p]), len(p), above, len(members[p]), len(below), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns_per_shard", [2_000_000, 40])
def test_trie_equals_counted_prefixes(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    draw = random.Random(3)
    # Made-up turns; a third of the conversations are copies of one.
    turns = [("user", "hé"), ("user", ""), ("assistant", "hello"), ("assistant", "hé")]
    conversations = {i - 50: tuple(draw.choices(turns, k=draw.randrange(6))) if i % 3 else tuple(turns) for i in range(700)}
    rows = [(i, None if not t else t, *turn, 0) for i, own in conversations.items() for t, turn in enumerate(own)]
    rows += [(None, 0, "user", "nobody's", 0)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i, "x") for i in [*conversations, None]], "conv_id long, turns string")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect()), key=str) == _count(conversations)


def test_odd_conversations(spark):
    # Made-up turns: null and empty are the same, and repeated rows count.
    rows = [(1, 0, None, None, 0), (2, None, "", "", 0), (3, 5, "", "", 0), (3, 5, "", "", 0)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == _count({1: (("", ""),), 2: (("", ""),), 3: (("", ""),) * 2})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_median_insertion_balances_the_tree():
    tree = TernarySearchTree()
    for i in medians_first(1023):
        tree.insert([i], [1])
    heights = {0: 0}
    for at in range(1, 1024):
        for child in (tree.less[at], tree.more[at]):
            if child:
                heights[child] = heights.get(at, 1) + 1
    assert max(heights.values()) == 10 and sorted(medians_first(7)) == list(range(7))
