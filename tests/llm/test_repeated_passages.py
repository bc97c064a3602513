"""Passage removal against a direct check of every word run. All texts are made up for the test."""

import random

from wagepulse.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, inner string"


def expected(rows, window):
    runs = {}
    split = [(doc, (text or "").encode().split()) for doc, text, _ in rows]
    for doc, words in split:
        for i in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[i : i + window])
                runs[key] = min(runs.get(key, doc), doc)
    result = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and runs[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc, kept, len(words), len(gone)))
    return sorted(result, key=repr)


def test_matches_direct_check(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "été", "a", "tie", "run", "x y", "Sea"] + [f"w{i}" for i in range(40)])
    passages = [[word() for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(1, None, "a"), (2, "", "b"), (None, " ".join(passages[0] * 2), "c"), (3, "one two", None)]
    for doc in range(4, 90):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        rows.append((doc, rng.choice([" ", "\n", "\t ", " \x0b"]).join(words), "x"))
    rows += [(200, "same word " * 400, "x"), (201, "same word " * 300, "x"), rows[10], (rows[11][0], "another text", "x")]
    for window in (13, 3):
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window).collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
