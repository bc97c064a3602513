"""Search of a query set against all vectors, block by block, with the best results merged per query."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048

# IDs and vectors of a block, then of the queries; for each query the positions
# in the block and scores of its best vectors.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """A column of vectors as rows of a matrix; a shorter vector ends in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy().astype(kind)
    table = np.zeros((len(sizes), width), dtype=kind)
    table[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return table


def search_blocks(vectors: DataFrame, is_query: str, k: int, search: Search, kind: type, score_type: str) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``; queries are its rows that meet
    the condition ``is_query``. Every block of vectors meets every block of
    queries in a task of its own, so memory is bounded whatever their number.
    Equal scores go to the smaller ``vec_id``.
    """
    vectors = staged(vectors.select("vec_id", "vector", F.expr(is_query).alias("is_query")), "vectors")
    n, n_queries, width = vectors.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    shards, groups = max(1, ceil(n / BLOCK_VECTORS)), max(1, ceil(n_queries / BLOCK_QUERIES))

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    spread = F.xxhash64("vec_id", "vector")
    stored = vectors.select("vec_id", "vector", F.pmod(spread, F.lit(shards)).cast("int").alias("shard"), numbers(groups).alias("part"))
    asked = vectors.where("is_query").select(
        "vec_id", "vector", numbers(shards).alias("shard"), F.pmod(spread, F.lit(groups)).cast("int").alias("part")
    )

    def best(block: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        found = []
        if len(ids) and len(query_ids):
            found = search(ids, matrix(block["vector"], width, kind), query_ids, matrix(queries["vector"], width, kind))
        sizes = [len(places) for places, _ in found]
        none = np.zeros(0, dtype=kind)
        return pa.table(
            {
                "query_id": np.repeat(query_ids[: len(sizes)], sizes).astype(np.int64),
                "vec_id": ids[np.concatenate([p for p, _ in found] or [np.zeros(0, dtype=int)])].astype(np.int64),
                "score": np.concatenate([s for _, s in found] or [none]),
            }
        )

    hits = (
        stored.groupBy("shard", "part")
        .cogroup(asked.groupBy("shard", "part"))
        .applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_k(ids: np.ndarray, places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller ID."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        places, scores = places[scores >= limit], scores[scores >= limit]
    order = np.lexsort((ids[places], -scores))[:k]
    return places[order], scores[order]
