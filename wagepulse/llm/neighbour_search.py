"""Approximate nearest neighbours by collision counting over query-centred windows (virtual rehashing)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from wagepulse.llm.vector_blocks import first_k, search_blocks

# With these, a block's true 20 nearest are found to about 95 %.
PROJECTIONS = 64
COLLISIONS = 0.6
VERIFIED_SHARE = 0.2
FIRST_WIDTH = 0.5
GROWTH = 1.15
LEVELS = 16


class CollisionIndex:
    """Sorted projections of a block's vectors.

    Vectors are lifted onto a sphere of the block's largest norm, where the
    nearest point has the largest inner product with the query.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]) / np.sqrt(norms.max())
        self.axes = np.random.default_rng(seed).standard_normal((lifted.shape[1], PROJECTIONS))
        projected = (lifted @ self.axes).T
        self.order = np.argsort(projected, axis=1, kind="stable").astype(np.int64)
        self.values = np.take_along_axis(projected, self.order, axis=1)
        self.vectors = vectors

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Widen the windows around each query until ``least`` vectors lie in enough of them."""
        n = len(self.vectors)
        centres = (self.axes[:-1].T @ (queries / np.linalg.norm(queries, axis=1, keepdims=True)).T)[:, :, None]
        widths = FIRST_WIDTH * GROWTH ** np.arange(LEVELS)
        edges = np.concatenate([centres - widths[::-1], centres, centres + widths], axis=2)
        edges[:, :, 0], edges[:, :, -1] = -np.inf, np.inf
        bounds = np.stack([np.searchsorted(row, edge) for row, edge in zip(self.values, edges)], axis=2)
        found = []
        for ends in bounds.tolist():
            counts = np.zeros(n, dtype=np.int64)
            for level in range(LEVELS):
                inner, outer = LEVELS - level, LEVELS - level - 1
                new = [row[a:b] for row, a, b in zip(self.order, ends[outer], ends[inner])]
                new += [row[a:b] for row, a, b in zip(self.order, ends[-1 - inner], ends[-1 - outer])]
                counts += np.bincount(np.concatenate(new), minlength=n)
                places = np.flatnonzero(counts >= COLLISIONS * PROJECTIONS)
                if len(places) >= least:
                    break
            found.append(places)
        return found


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """About the ``k`` rows with the largest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of float or
    double); queries are its rows that meet ``is_query``. All rows are indexed.
    Scores are exact, in double precision. Rows without an ID or vector, with
    null or non-finite components, or with zeros only, take no part. Ties go to
    the smaller ``vec_id``. Rows that share the query's ``vec_id`` are not its
    candidates.
    """

    def search(ids, rows, query_ids, queries):
        index = CollisionIndex(rows)
        least = int(10 * k + VERIFIED_SHARE * len(rows))
        found = []
        for query_id, query, places in zip(query_ids, queries, index.candidates(queries, least)):
            places = places[ids[places] != query_id]
            # einsum adds in one order, so a pair scores the same in any block.
            found.append(first_k(ids, places, np.einsum("ij,j->i", rows[places], query), k))
        return found

    usable = vectors.where(
        "vec_id is not null and vector is not null"
        " and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    return search_blocks(usable, is_query, k, search, np.float64, "double")
