"""A hash tree over a document table: one root digest for all of it, and a proof for every document.

The documents of each group, in order, are the leaves of a tree whose parents
hash up to ``ARITY`` consecutive digests; the groups' subroots are the leaves of
one more tree. A parent keeps a copy of its hash state from before each child.
A changed child is folded in by resuming the state before it, so only the child
and its siblings to the right are hashed again.

Spark deals trees out in blocks of consecutive nodes, tier by tier: upwards each
block becomes one digest, downwards it receives the parents above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS
DIGEST = 64  # characters of a digest in hexadecimal

NODE = "tree long, rank long, width long, digest string"
PATH = "array<struct<slot: int, run: string>>"
PATHS = f"tree long, rank long, path {PATH}"


class Parent:
    """The digest of a run of children, with the hash state from before each of them."""

    def __init__(self, run: bytes):
        self.run = run
        self.states = [hashlib.sha256()]
        for at in range(0, len(run), DIGEST):
            state = self.states[-1].copy()
            state.update(run[at : at + DIGEST])
            self.states.append(state)

    def digest(self) -> bytes:
        return self.states[-1].hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in a slot."""
        state = self.states[slot].copy()
        state.update(child + self.run[(slot + 1) * DIGEST :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.run[: slot * DIGEST] + self.run[(slot + 1) * DIGEST :]


def levels_above(digests: list[bytes], width: int) -> list[list[Parent]]:
    """The parents over a block of nodes, level by level, in a tree that is ``width`` nodes wide here."""
    levels: list[list[Parent]] = []
    while width > 1 and len(levels) < BLOCK_LEVELS:
        levels.append([Parent(b"".join(digests[at : at + ARITY])) for at in range(0, len(digests), ARITY)])
        digests = [parent.digest() for parent in levels[-1]]
        width = -(-width // ARITY)
    return levels


def _in_order(nodes: pa.Table) -> tuple[pa.Table, list[list[Parent]]]:
    """The nodes of a block by rank, and the parents above them."""
    nodes = nodes.take(pa.array(np.argsort(nodes["rank"].to_numpy())))
    digests = [digest.encode() for digest in nodes["digest"].to_pylist()]
    return nodes, levels_above(digests, nodes["width"][0].as_py())


def _top(nodes: pa.Table) -> pa.Table:
    nodes, levels = _in_order(nodes)
    width = nodes["width"][0].as_py()
    return pa.table(
        {
            "tree": nodes["tree"][:1],
            "rank": [nodes["rank"][0].as_py() // BLOCK],
            "width": [-(-width // BLOCK)],
            "digest": [levels[-1][0].digest().decode()] if levels else nodes["digest"][:1],
        }
    )


def _spread_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's way to the root: its slot in every parent above it, and that parent's children."""
    nodes, levels = _in_order(nodes)
    rest = above["path"][0].as_py()
    paths = []
    for at in range(len(nodes)):
        path = []
        for parents in levels:
            at, slot = divmod(at, ARITY)
            path.append({"slot": slot, "run": parents[at].run.decode()})
        paths.append(path + rest)
    return pa.table({"tree": nodes["tree"], "rank": nodes["rank"], "path": pa.array(paths, above.schema.field("path").type)})


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Every leaf's proof, and the root that its candidate would give."""
    leaves, levels = _in_order(leaves)
    rest = [(step["slot"], Parent(step["run"].encode())) for step in above["path"][0].as_py()]
    proofs, roots = [], []
    for at, candidate in enumerate(leaves["candidate"].to_pylist()):
        way = []
        for parents in levels:
            at, slot = divmod(at, ARITY)
            way.append((slot, parents[at]))
        digest, proof = candidate.encode(), hashlib.sha256()
        for slot, parent in way + rest:
            proof.update(parent.siblings(slot))
            digest = parent.folded(slot, digest)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    return pa.table(
        {"tree": leaves["tree"], "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "proof": proofs, "folded_root": roots}
    )


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the digests of their blocks, and so on until every tree is one digest."""
    tiers = [nodes]
    while tiers[-1].where("width > 1").limit(1).count():
        tiers.append(staged(_by_block(tiers[-1].select("tree", "rank", "width", "digest")).applyInArrow(_top, NODE), "tree-tier"))
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame, give: Callable, schema: str) -> DataFrame:
    """Hand the paths of the last tier down, tier by tier; ``give`` makes the result for the first one."""
    for tier in reversed(tiers[1:-1]):
        paths = _by_block(tier).cogroup(paths.groupBy("tree", "rank")).applyInArrow(_spread_paths, PATHS)
    return _by_block(tiers[0]).cogroup(paths.groupBy("tree", "rank")).applyInArrow(give, schema)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``row``, counting from 0 in the given order. Rows stay in their partitions; only these are counted."""
    # The last key deals out rows that are equal in all others.
    keyed = rows.withColumn("_tie", F.monotonically_increasing_id())
    dealt = keyed.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    dealt = staged(dealt.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ordered-rows")
    parts = dealt.groupBy("_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    shifts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    return dealt.join(F.broadcast(shifts), "_part").withColumn("row", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def field_digest(*fields: Column) -> Column:
    """SHA-256 of some fields, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, group: Column, leaf: Column, candidate: Column) -> DataFrame:
    """Build the hash tree over ``docs`` and check a candidate for every leaf against it.

    ``docs`` has ``doc_id`` (long); ``group``, ``leaf`` and ``candidate`` are
    expressions over its columns: the tree a document belongs to, its digest,
    and the digest to try in its place. Groups follow each other in byte order,
    null first, and documents by ``doc_id``.

    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its
    group), ``root`` (of all), ``proof`` (digest of all siblings from the leaf
    to the root) and ``folded_root``, which equals ``root`` if the candidate is
    the leaf; a null candidate stands for the leaf itself. A single document is its own subroot, a single group's subroot is
    the root. Rows without ``doc_id`` come first in their group; rows that share
    one follow the order of their digests, and equal rows are leaves each. An
    empty table has no root and gives no rows.
    """
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), group.cast("string").alias("group"), leaf.alias("digest"), candidate.alias("candidate")
    )
    rows = numbered(staged(named, "leaves"), "group", "doc_id", "digest")
    groups = numbered(rows.groupBy("group").agg(F.min("row").alias("start"), F.count("*").alias("width")), "group")
    groups = groups.select(F.col("group").alias("owner"), "start", "width", F.col("row").alias("tree"))
    leaves = rows.join(groups, F.col("group").eqNullSafe(F.col("owner"))).select(
        "tree", (F.col("row") - F.col("start")).alias("rank"), "width", "digest", "doc_id", F.coalesce("candidate", "digest").alias("candidate")
    )
    trees = _climb(staged(leaves, "tree-leaves"))
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    width = F.lit(subroots.count())
    whole = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), width.cast("long").alias("width"), F.col("subroot").alias("digest")))
    top = whole[-1].first()

    start = whole[-1].select("tree", "rank", F.array().cast(PATH).alias("path"))
    paths = _descend(whole, start, _spread_paths, PATHS)
    paths = paths.select(F.col("rank").alias("tree"), F.col("tree").alias("rank"), "path")
    proved = _descend(trees, paths, _prove, "tree long, doc_id long, leaf string, proof string, folded_root string")
    root = F.lit(top["digest"] if top else None).cast("string").alias("root")
    return proved.join(subroots, "tree").select("doc_id", "leaf", "subroot", root, "proof", "folded_root")
