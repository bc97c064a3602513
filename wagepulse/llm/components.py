"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; links come with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.toDF("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns ``node`` and ``root``.

    ``links`` has two long columns; their direction does not matter. Roots are
    left out, as are nodes without links. Each step is written to the shared
    folder, so neither plan nor lineage grows with the number of steps.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = staged(_small_star(_large_star(links).distinct()).distinct(), "links")
        # A repeated count and digest of all links means that nothing moved.
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(links.agg(F.count("*"), digest).first())
        if now == state:
            return links.toDF("node", "root")
        state = now
