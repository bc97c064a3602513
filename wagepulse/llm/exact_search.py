"""Exact top-k search by inner product of integer weights, with MaxScore pruning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from wagepulse.llm.vector_blocks import first_k, search_blocks


def maxscore(
    ids: np.ndarray, postings: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], query: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the query's ``k`` best vectors, its own left out.

    ``postings`` has a row of weights per term, the vector position, and
    ``bounds`` each row's least and greatest weight: no vector gains more from
    the term than these allow. Vectors found by the strongest
    terms set a score to beat. Terms that cannot reach it together are
    non-essential: they are only probed, strongest first, for vectors that can
    still get there.
    """
    terms = np.flatnonzero(query)
    gain = np.maximum(np.maximum(bounds[0] * query, bounds[1] * query), 0)[terms]
    order = np.argsort(-gain, kind="stable")
    terms = terms[order]
    rest = np.append(np.cumsum(gain[order][::-1])[::-1], 0)

    places = np.flatnonzero(ids != query_id)
    if len(places) <= k or not len(terms):
        return first_k(ids, places, query @ postings[:, places], k)
    done = max(1, len(terms) // 4)
    scores = query[terms[:done]] @ postings[terms[:done]]
    likely = places[np.argpartition(-scores[places], k - 1)[:k]]
    beat = (query @ postings[:, likely]).min()
    essential = max(done, int(np.count_nonzero(rest[:-1] >= beat)))
    scores = (scores + query[terms[done:essential]] @ postings[terms[done:essential]])[places]

    while True:
        open_places = scores + rest[essential] >= beat
        places, scores = places[open_places], scores[open_places]
        if essential == len(terms):
            return first_k(ids, places, scores, k)
        scores = scores + query[terms[essential]] * postings[terms[essential], places]
        essential += 1


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long, products
    within 64 bits); queries are its rows that meet ``is_query``. Missing
    trailing weights count as 0. Rows without an ID or vector, or with a null
    weight, take no part. Ties go to the smaller ``vec_id``. Rows that share
    the query's ``vec_id`` are not its candidates.
    """

    def search(ids, weights, query_ids, queries):
        postings = np.ascontiguousarray(weights.T)
        bounds = postings.min(axis=1), postings.max(axis=1)
        return [maxscore(ids, postings, bounds, query, query_id, k) for query_id, query in zip(query_ids, queries)]

    usable = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    return search_blocks(usable, is_query, k, search, np.int64, "long")
