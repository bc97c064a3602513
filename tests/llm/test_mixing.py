"""Source mixing: targets against step-by-step resharing, and the mix against its targets."""

import random

from wagepulse.llm.mixing import balance, mix_sources, take_mix

SCHEMA = "doc_id long, source string, text string, target string"


def reshared(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and free:
        share = sum(weight[n] for n in free)
        for n in free:
            target[n] += left * weight[n] / share
        left = sum(max(0.0, target[n] - 3 * sizes[n]) for n in free)
        for n in list(free):
            if target[n] >= 3 * sizes[n]:
                target[n] = 3.0 * sizes[n]
                free.remove(n)
    return target


def test_targets_and_mix(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "B", "é", "tiny", None]), "w " * rng.choice([0, 1, 5, 30, 200]), "x") for i in range(6000)]
    rows = [r for r in rows if r[1] != "tiny" or r[0] % 50 == 0] + [(9000, "empty", None, None), (9001, "empty", "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert len(got) == len(rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = reshared(sizes)
    for source in sizes:
        own = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert all(abs(r["target"] - targets[source]) < 1e-6 * (1 + targets[source]) for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= 200
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in got)


def test_balance_keeps_words_and_expectation():
    sizes, total = [rng for rng in range(1, 60)], [0.0] * 59
    for seed in range(3000):
        picks = balance([0.3] * 59, sizes, seed, land=True)
        assert set(picks) <= {0.0, 1.0}
        total = [t + p for t, p in zip(total, picks)]
    assert all(0.25 < t / 3000 < 0.35 for t in total)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
