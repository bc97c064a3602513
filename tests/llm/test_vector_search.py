"""Vector searches against all inner products. All vectors are made up for the test."""

import numpy as np

from wagepulse.llm import vector_blocks
from wagepulse.llm.exact_search import exact_top_k
from wagepulse.llm.neighbour_search import nearest_vectors


def all_products(ids, table, every, k):
    result = []
    for i in np.flatnonzero(ids % every == 0):
        scores = (table * table[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        result += [(int(ids[i]), rank + 1, int(ids[j]), scores[j]) for rank, j in enumerate(order)]
    return result


def test_exact_search_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(vector_blocks, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(1)
    table = rng.integers(-9, 9, (500, 12)) * rng.integers(0, 2, (500, 12))
    table[40:90] = table[40]
    ids = rng.permutation(500)
    rows = [(int(i), row.tolist(), 1) for i, row in zip(ids, table)]
    rows += [(1000, None, 1), (1100, [1, None], 1), (None, [1, 2], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    got = [tuple(r) for r in exact_top_k(vectors, "vec_id % 10 = 0").orderBy("query_id", "rank").collect()]
    assert got == sorted(all_products(ids, table, 10, 10))
    assert exact_top_k(vectors.limit(0), "vec_id % 10 = 0").count() == 0
    few = exact_top_k(vectors.where("vec_id < 4"), "vec_id = 0")
    assert few.count() == 3


def test_near_search_recall_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", 1500)
    rng = np.random.default_rng(2)
    table = rng.standard_normal((4000, 32)) * rng.uniform(0.5, 1.5, (4000, 1))
    ids = np.arange(4000)
    rows = [(i, row.tolist(), 1) for i, row in enumerate(table)]
    rows += [(5000, None, 1), (5020, [float("nan")] * 32, 1), (5040, [float("inf")] * 32, 1), (5060, [0.0] * 32, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank int")
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_vectors(vectors, "vec_id % 40 = 0").collect()}
    true = all_products(ids, table, 40, 20)
    assert len(got) == len(true)
    assert sum((q, v) in got for q, _, v, _ in true) >= 0.9 * len(true)
    assert all(abs(score - table[q] @ table[v]) < 1e-9 for (q, v), score in got.items())
    assert nearest_vectors(vectors.limit(0), "vec_id % 20 = 0").count() == 0
