"""Longest-match counts against cutting the longest piece again and again. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from wagepulse.llm.token_counts import MARK, MatchCounter, token_count


def cut_longest(marked, vocabulary):
    count = 0
    while marked:
        size = next((n for n in range(len(marked), 0, -1) if marked[:n] in vocabulary), 0)
        count += 1 if size else len(marked[0].encode())
        marked = marked[size or 1 :]
    return count


def test_matches_cutting_the_longest_piece(spark):
    rng = random.Random(6)
    for trial in range(30):
        letters = "abcé"
        vocabulary = {rng.choice(["", MARK]) + "".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(rng.randint(1, 30))}
        counter = MatchCounter(vocabulary)
        for _ in range(200):
            word = MARK + "".join(rng.choices(letters + "x", k=rng.randint(1, 12)))
            assert counter.count(word) == cut_longest(word, vocabulary)
    texts = [None, "", " \n", "abc éa\tx b", "a" * 5000]
    expected = [sum(cut_longest(MARK + w.decode(), vocabulary) for w in (t or "").encode().split()) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = rows.select("id", token_count(F.col("text"), vocabulary).alias("n")).orderBy("id").collect()
    assert [r["n"] for r in got] == expected
