"""Quality scores on held-out documents. All texts are made up for the test."""

import random

import numpy as np

from wagepulse.llm.quality import FEATURES, fit, keep_quality, score_quality


def made_up(rng, good):
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 200))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 3 > 0), "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x"), (None, "a b", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), i) for i in range(600)] + [(601, None, 1)], "doc_id long, quality int, text long")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == (i % 3 > 0) for i in range(600, 900)) >= 295
    kept = keep_quality(docs, labels)
    assert kept.columns == docs.columns and 580 < kept.count() < 605


def test_each_row_is_judged_by_its_own_text(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 2 > 0)) for i in range(400)]
    good, bad = made_up(rng, True), made_up(rng, False)
    odd = [(None, good), (None, bad), (1000, good), (1000, bad)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    kept = keep_quality(spark.createDataFrame(rows + odd, "doc_id long, text string"), labels)
    assert sorted(map(tuple, kept.where("doc_id is null or doc_id = 1000").collect()), key=repr) == [(1000, good), (None, good)]


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_quality(docs, labels).count() == 2
    assert keep_quality(docs.limit(0), labels).count() == 0


def test_labels_of_absent_documents_change_nothing(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, made_up(rng, i % 2 > 0)) for i in range(300)], "doc_id long, text string")
    own = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    others = spark.range(1000, 300_000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    alone, among = (sorted(map(tuple, score_quality(docs, labels, 400).collect())) for labels in (own, own.union(others)))
    assert alone == among and sum((score > 0.5) == (i % 2 > 0) for i, score in alone) > 290


def test_scores_are_differences_of_log_densities():
    """Statistics and densities written out with inverses and determinants, for random features."""
    rng = np.random.default_rng(1)
    labels = (np.arange(500) % 3 > 0).astype(int)
    features = rng.standard_normal((500, FEATURES)) @ rng.standard_normal((FEATURES, FEATURES)) + labels[:, None] * 0.3
    x = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6)
    sides = [x[labels == c] for c in (0, 1)]
    own = [sum(np.outer(r - side.mean(axis=0), r - side.mean(axis=0)) for r in side) / len(side) for side in sides]
    pooled = sum(len(side) * cov for side, cov in zip(sides, own)) / 500
    pooled = 0.9 * pooled + 0.1 * np.diag(np.full(FEATURES, np.trace(pooled) / FEATURES))
    density = []
    for side, cov in zip(sides, own):
        cov = 0.9 * cov + 0.1 * pooled
        apart = x - side.mean(axis=0)
        density.append(np.log(len(side) / 500) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart))
    assert np.allclose(fit(features, labels).score(features), 1 / (1 + np.exp(density[0] - density[1])))
