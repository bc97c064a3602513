"""Linked documents against a comparison of all pairs. All texts are made up for the test."""

import random

import pytest

from wagepulse.llm import overlap_join
from wagepulse.llm.overlap_join import overlap_groups

SCHEMA = "doc_id long, text string, size string, run long"


def expected(rows, run=5, percent=80):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + run]) for i in range(len(words) - run + 1)} or ({tuple(words)} if words else set())
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((doc, len(sets[doc]), find(doc)) for doc in sets)


def copies_of_copies(rng, vocabulary):
    """Groups that hold together by direct copies or only through chains, some with passages all texts share."""
    passages = [rng.choices(vocabulary, k=30) for _ in range(4)]
    rows, doc = [], 10
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([6, 30, 120, 400])) + rng.choice(passages) * rng.randint(0, 1) + rng.choice(passages)
        original = text
        for _ in range(rng.choice([1, 2, 25])):
            text = list(original if rng.random() < 0.5 else text)
            for _ in range(rng.randint(0, 1 + len(text) // 50)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((doc, " ".join(text).upper() if rng.random() < 0.2 else " ".join(text), "x", 1))
            doc += rng.randint(1, 3)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, block, short", [(1, 1 << 20, 16), (2, 900, 3), (3, 1 << 20, 0)])
def test_matches_all_pairs(spark, monkeypatch, seed, block, short):
    monkeypatch.setattr(overlap_join, "BLOCK_RUNS", block)
    monkeypatch.setattr(overlap_join, "SHORT", short)
    rng = random.Random(seed)
    odd = [(1, None, "a", 1), (2, "", None, 1), (3, "Word", "x", 1), (4, " word\n", "x", 1), (5, "\t \n", "x", None), (6, "long " * 30_000, "x", 1), (7, "LONG " * 40_000, "x", 1)]
    rows = odd + copies_of_copies(rng, [f"w{i}" for i in range(400)] + ["Über"])
    got = overlap_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_rows_without_or_with_repeated_id_and_empty_table(spark):
    one, two = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(None, one, "x", 1), (5, one, "x", 1), (5, two, "x", 1), (5, two, "x", 1), (7, two, "y", 1), (3, one.upper(), "y", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, overlap_groups(docs).collect()), key=repr)
    assert got == [(3, 3, 3), (5, 2, 5), (5, 2, 5), (5, 3, 3), (7, 2, 5), (None, 3, None)]
    assert overlap_groups(docs.limit(0)).count() == 0
