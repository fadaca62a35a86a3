"""Near duplicates: MinHash estimates, odd sketches, and families whose comparisons must not grow with their square."""

from __future__ import annotations

import random

import numpy as np
import pytest

from countyrisk.llm import families, odd_sketches, shingle_join
from countyrisk.llm.shingles import shingle_set


def _edited(draw: random.Random, words: list[str], edits: int) -> str:
    """A made-up near copy: some words replaced."""
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


def _components(texts: dict[int, str | None], width: int, percent: int) -> list[tuple]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= percent * len(a | b) and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return sorted((i, len(sets[i]), smallest[i], smallest[i] == i) for i in sets)


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(families, "GROUP_SIZE", 8)
    monkeypatch.setattr(families, "BLOCK_SIZE", 16)
    draw = random.Random(8)
    bases = [[f"w{draw.randrange(900)}" for _ in range(n)] for n in (9, 40, 120, 120)]
    texts = {i: _edited(draw, bases[i % 4], draw.randrange(12)) for i in range(160)}
    texts |= {200: None, 201: " \n", 202: "One", 203: "one", 204: "one two", 205: texts[3], 206: texts[3].upper()}
    documents = spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], "doc_id long, text string, key string, label int")
    found = odd_sketches.near_duplicates(documents, width=2)
    assert sorted(map(tuple, found.collect())) == _components(texts, 2, 80)
    assert odd_sketches.near_duplicates(documents.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, odd_sketches.near_duplicates(odd).collect()), key=str) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, None, None),
    ]


def test_sketches_estimate_high_similarities():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    sketch = lambda t: np.frombuffer(odd_sketches.odd_sketch(odd_sketches.samples(shingle_set(t, 1))), np.uint64)
    differing = {}
    for shared in (2900, 2667, 1500):
        # 3000 words on each side, of which so many are the same.
        other = words[:shared] + [f"y{draw.random()}" for _ in range(3000 - shared)]
        differing[shared] = int(np.bitwise_count(sketch(" ".join(words)) ^ sketch(" ".join(other))).sum())
    most = odd_sketches.most_differing_bits(80)
    assert differing[2900] < differing[2667] <= most < differing[1500]


@pytest.mark.parametrize("find, width", [(shingle_join.similar_documents, 4), (odd_sketches.near_duplicates, 2)])
def test_one_family_needs_one_comparison_a_copy(spark, monkeypatch, find, width):
    seen = {}

    def counted(df, name, store=families.stored):
        found = store(df, name)
        seen[name] = found.count()
        return found

    monkeypatch.setattr(families, "stored", counted)
    monkeypatch.setattr(families, "GROUP_SIZE", 16)
    draw = random.Random(1)
    base = [f"w{draw.randrange(5000)}" for _ in range(400)]
    rows = [(i, _edited(draw, base, 2)) for i in range(600)]
    found = find(spark.createDataFrame(rows, "doc_id long, text string"), width=width)
    assert found.select("component_id").distinct().count() == 1
    assert seen["leader-links"] < 600 and seen.get("visits", 0) < 60
