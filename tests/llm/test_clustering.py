"""Clusters against plain k-means over all distances. All vectors are made up for the test."""

import hashlib

import numpy as np
import pytest

from wagepulse.llm.clustering import Search, cluster_vectors
from wagepulse.llm.queries import vector_clusters

SCHEMA = "vec_id long, vector array<long>, cluster string"


def plain(ids, table, k, rounds, seed):
    centroids = table[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]]

    def assign():
        distances = ((table[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        near, _ = assign()
        centroids = np.array([table[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else centroids[c] for c in range(len(centroids))])
    near, distance = assign()
    return near, distance, centroids


@pytest.mark.parametrize("n, k, spread", [(1500, 9, 300), (700, 23, 3), (5, 8, 50)])
def test_matches_plain_k_means(spark, n, k, spread):
    rng = np.random.default_rng(n)
    table = rng.integers(-spread, spread, (n, 6)) + 2 * spread * rng.integers(0, 4, (n, 1))
    table[: n // 4] = table[0]
    ids = rng.permutation(n)
    near, distance, centroids = plain(ids, table, k, 6, 4)
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, table)]
    odd = [(9000, None, "x"), (9001, [1, None, 1, 1, 1, 1], "x"), (None, [1] * 6, None)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = {r.vec_id: (r.cluster, r.distance, r.centroid) for r in cluster_vectors(vectors, k, 6, 4).collect()}
    assert got == {int(i): (c, d, centroids[c].tolist()) for i, c, d in zip(ids, near, distance)}


def test_search_from_any_two_guesses():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-4, 5, (12, 3))
    vectors = rng.integers(-5, 6, (400, 3))
    first = rng.integers(0, 12, 400)
    second = (first + rng.integers(1, 12, 400)) % 12
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    order = np.argsort(distances, axis=1, kind="stable")
    best, next_, d_best, d_next = Search(centroids).nearest_two(vectors, first, second)
    assert (best == order[:, 0]).all() and (next_ == order[:, 1]).all()
    assert (d_best == np.sort(distances, axis=1)[:, 0]).all() and (d_next == np.sort(distances, axis=1)[:, 1]).all()


def test_empty_table_repeated_rows_and_unequal_lengths(spark):
    vectors = spark.createDataFrame([(1, [1, 2], "x")] * 3, SCHEMA)
    assert [tuple(r) for r in cluster_vectors(vectors, 2, 3).collect()] == [(1, 0, 0, [1, 2])] * 3
    assert cluster_vectors(vectors.limit(0), 2, 3).count() == 0
    with pytest.raises(Exception, match="differ in length"):
        cluster_vectors(vectors.union(spark.createDataFrame([(2, [1], "x")], SCHEMA)), 2, 3).collect()


def test_query_keeps_whole_vectors_and_sums_distances(spark, tmp_path):
    rng = np.random.default_rng(6)
    table = rng.standard_normal((200, 64))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(table)]
    odd = [(300, None, 1), (301, [1.0] * 63, 1), (302, [float("nan")] * 64, 1), (303, [float("-inf")] * 64, 1), (304, [None] * 64, 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    near, distance, centroids = plain(np.arange(200), np.floor(table * 1024).astype(np.int64), 8, 10, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    got = sorted(map(tuple, vector_clusters(spark, str(tmp_path)).collect()))
    assert got == [(i, c, d, distance[near == c].sum(), distance.sum(), digests[c]) for i, (c, d) in enumerate(zip(near, distance))]
