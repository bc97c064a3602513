"""Near-copy groups against a comparison of all pairs. All texts are made up for the test."""

import random

from wagepulse.llm.near_copies import drop_near_copies, near_copy_groups

SCHEMA = "doc_id long, text string, size string"


def expected(rows, run, percent):
    sets = {}
    for doc, text, _ in rows:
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
    return sorted((doc, len(sets[doc]), find(doc), find(doc) == doc) for doc in sets)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "Über"]
    rows = [(1, None, "a"), (2, "", None), (3, "Word", "x"), (4, " word\n", "x"), (5, "\t \n", "x")]
    doc = 10
    for group in range(14):
        text = rng.choices(vocabulary, k=rng.choice([6, 30, 90, 400]))
        for _ in range(rng.choice([1, 2, 9])):
            # Each copy changes the one before, so some groups hold together only through a chain.
            if rng.random() < 0.8:
                text = text.copy()
                for _ in range(1 + len(text) // 40):
                    text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((doc, " ".join(text), "x"))
            doc += rng.randint(1, 3)
    rng.shuffle(rows)
    return rows


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for run in (2, 5):
        assert sorted(map(tuple, near_copy_groups(docs, run).collect())) == expected(rows, run, 80)


def test_keeps_one_of_each_group_and_rows_without_id(spark):
    text = "one two three four five six seven"
    rows = [(2, text, "x"), (1, text.upper(), "y"), (None, text, "z"), (3, None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([rows[1], rows[2], rows[3]], key=repr)


def test_rows_that_share_an_id_are_judged_apart(spark):
    one, two = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(1, one, "x"), (5, one, "x"), (5, two, "x"), (5, two, "x"), (7, two.upper(), "x"), (None, one, "x")]
    kept = drop_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, one, "x"), (5, two, "x"), (None, one, "x")]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
