"""Exact k-means clustering of integer vectors that skips most distances.

Between passes every vector remembers its centroid, its second-nearest one, and
bounds on its distances: at most ``upper`` to its own, at least ``lower`` to any
other. Only vectors whose bounds overlap are looked at. Their search starts from
the nearer of the two remembered centroids and goes through that one's
neighbours by distance, in a ball that shrinks with the second-best distance
found. Centroids left in the ball are compared by exact integer distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.llm.staged import discard, staged

ROWS = 4096
LARGEST = 1 << 26  # of a component, so that squared distances of a thousand components fit 64 bits
SLACK = 1e-9  # relative rounding error allowed for in bounds
_STATE = "vec_id long, vector array<long>, cluster int, second int, upper double, lower double, distance long"


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """The centroids of one pass, each with its neighbours by distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        between = np.array([squared(centroids, c) for c in centroids])
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.reach = np.sqrt(np.take_along_axis(between, self.neighbours, axis=1)) * (1 - SLACK)

    def nearest_two(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector and their squared distances, searched from two guesses.

        Equal distances go to the smaller number.
        """
        best, d_best = first.copy(), squared(vectors, self.centroids[first])
        if len(self.centroids) == 1:
            return best, best, d_best, np.full(len(best), np.iinfo(np.int64).max)
        next_, d_next = second.copy(), squared(vectors, self.centroids[second])
        _swap(best, d_best, next_, d_next)
        start, radius = best.copy(), np.sqrt(d_best)
        rows = np.arange(len(vectors))
        for place in range(len(self.centroids)):
            # A centroid nearer than the second best lies within this ball around the start.
            ball = (radius[rows] + np.sqrt(d_next[rows])) * (1 + SLACK)
            rows = rows[self.reach[start[rows], place] <= ball]
            if not len(rows):
                break
            other = self.neighbours[start[rows], place]
            new = (other != first[rows]) & (other != second[rows])
            at, other = rows[new], other[new]
            found = squared(vectors[at], self.centroids[other])
            closer = (found < d_next[at]) | ((found == d_next[at]) & (other < next_[at]))
            at = at[closer]
            next_[at], d_next[at] = other[closer], found[closer]
            _swap(best, d_best, next_, d_next)
        return best, next_, d_best, d_next


def _swap(best: np.ndarray, d_best: np.ndarray, next_: np.ndarray, d_next: np.ndarray) -> None:
    """Put the nearer centroid first, the smaller number of equally near ones."""
    turn = (d_next < d_best) | ((d_next == d_best) & (next_ < best))
    best[turn], next_[turn] = next_[turn], best[turn]
    d_best[turn], d_next[turn] = d_next[turn], d_best[turn]


def _assign(centroids: np.ndarray, before: np.ndarray | None, measure_all: bool):
    """Assign vectors to ``centroids``; bounds in the state hold for the centroids ``before``."""
    search = Search(centroids)
    if before is not None:
        moved = np.sqrt(squared(centroids, before)) * (1 + SLACK)
        others = np.array([np.delete(moved, c).max(initial=0.0) for c in range(len(moved))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, centroids.shape[1])
                cluster, second, upper, lower, distance = (
                    np.array(batch.column(c).to_numpy()) for c in ("cluster", "second", "upper", "lower", "distance")
                )
                if before is not None:
                    upper = upper + moved[cluster]
                    lower = lower - others[cluster]
                    distance = np.full(len(cluster), -1)
                    open_ = np.flatnonzero(upper * (1 + SLACK) >= lower)
                    distance[open_] = squared(vectors[open_], centroids[cluster[open_]])
                    upper[open_] = np.sqrt(distance[open_])
                    open_ = open_[upper[open_] * (1 + SLACK) >= lower[open_]]
                else:
                    open_ = np.arange(len(cluster))
                cluster[open_], second[open_], near, far = search.nearest_two(vectors[open_], cluster[open_], second[open_])
                distance[open_], upper[open_], lower[open_] = near, np.sqrt(near), np.sqrt(far)
                if measure_all:
                    rest = np.flatnonzero(distance < 0)
                    distance[rest] = squared(vectors[rest], centroids[cluster[rest]])
                state = {"cluster": cluster, "second": second, "upper": upper, "lower": lower, "distance": distance}
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": batch.column("vector")} | state)

    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every cluster's vectors; an empty cluster keeps its centroid."""
    sums = [F.sum(F.col("vector")[at].cast("decimal(38,0)")) for at in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [int(total) // n for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` rounds of k-means.

    Takes ``vec_id`` (long) and ``vector`` (array of integers below 2 ** 26 in
    size, all of one length); other columns are ignored. The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. In each round
    every vector goes to the nearest centroid, the smaller number of equally
    near ones, and each centroid moves to the floored mean of its vectors; one
    without vectors stays. Sums are exact, so reruns agree.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared)
    and ``centroid``. Rows without ID or vector, and vectors with null
    components, take no part. Rows that share an ID are vectors each. With fewer
    than ``k`` vectors each is a centroid at first; an empty table gives no rows.
    Vectors of unequal length or with larger components are an error.
    """
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    known = known.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    large = F.exists("vector", lambda x: F.abs(x) >= LARGEST)
    shortest, longest, too_large = known.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count_if(large)).first()
    if shortest != longest or too_large:
        raise ValueError("vectors differ in length or have too large components")
    starts = np.array([row.vector for row in known.orderBy(order, "vector").limit(k).collect()], dtype=np.int64)
    if not len(starts):
        return known.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("vector").alias("centroid"))

    none = {"cluster": F.lit(0), "second": F.lit(min(1, len(starts) - 1)), "upper": F.lit(0.0), "lower": F.lit(0.0), "distance": F.lit(0).cast("long")}
    state, before, centroids = known.withColumns(none), None, starts
    for turn in range(rounds + 1):
        last = turn == rounds
        assigned = staged(state.mapInArrow(_assign(centroids, before, last), _STATE), "clusters")
        if turn:
            discard(state)
        state, before = assigned, centroids
        if not last:
            centroids = _means(state, centroids)
    final = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids])
    return state.select("vec_id", "cluster", "distance", final[F.col("cluster")].alias("centroid"))
