"""Mixing sources to target weights by balanced sampling (the cube method).

A document's expected number of copies is its source's target over the source's
size. Whole copies are certain. The fractions are decided together: three
undecided documents at a time move along the one direction that changes neither
the number of words nor the number of documents taken, until each is in or out.
Cells of a bounded number of documents do this side by side; the two documents
at most that a cell leaves open meet in larger cells, and in the end one or two
per source remain, which land on their own.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged

WEIGHTS = (1, 2, 3)
CELL_DOCUMENTS = 4096
CELLS_JOINED = 2048
_NEAR = 1e-9
_ROW = "doc_id long, source string, size long, source_size long, target double, whole long, part double, seed long, cell long"


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than space and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: by weight, at most ``max_repeats`` times its size, the excess reshared.

    Takes ``source`` and ``size``. Raising one level until the shares fill the
    total gives the same targets as resharing step by step.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "documents", "target")
    )


def _move(units: list[list], direction: list[float], rng: random.Random) -> None:
    """Move the units' fractions along the direction or against it, as far as 0 and 1 allow, keeping their expectation."""
    ahead = min(((1 - u[0]) if d > 0 else u[0]) / abs(d) for u, d in zip(units, direction) if d)
    back = min((u[0] if d > 0 else (1 - u[0])) / abs(d) for u, d in zip(units, direction) if d)
    step = ahead if rng.random() * (ahead + back) < back else -back
    for unit, d in zip(units, direction):
        unit[0] += step * d
        if unit[0] < _NEAR or unit[0] > 1 - _NEAR:
            unit[0] = float(round(unit[0]))


def balance(parts: list[float], sizes: list[int], seed: int, land: bool) -> list[float]:
    """Decide inclusion fractions in order while their sum and the words they stand for stay as they are.

    At most two stay undecided, unless ``land``: then one balances the words
    with the other, and the last is drawn by its fraction.
    """
    rng = random.Random(seed)
    parts = list(parts)
    open_units: list[list] = []
    for index, (part, size) in enumerate(zip(parts, sizes)):
        if not _NEAR < part < 1 - _NEAR:
            parts[index] = float(round(part))
            continue
        open_units.append([part, size, index])
        if len(open_units) == 3:
            a, b, c = (u[1] for u in open_units)
            _move(open_units, [c - b, a - c, b - a] if not a == b == c else [1, -1, 0], rng)
            for unit in open_units:
                parts[unit[2]] = unit[0]
            open_units = [u for u in open_units if 0 < u[0] < 1]
    while land and open_units:
        if len(open_units) > 1 and (open_units[0][1] or open_units[1][1]):
            _move(open_units, [open_units[1][1], -open_units[0][1]], rng)
        else:
            open_units[0][0] = float(rng.random() < open_units[0][0])
        for unit in open_units:
            parts[unit[2]] = unit[0]
        open_units = [u for u in open_units if 0 < u[0] < 1]
    return parts


def _decide(land: bool):
    def decide(cell: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: what stays open to the end is small.
        cell = cell.sort_values(["size", "seed"], ascending=[False, True], kind="stable")
        seed = int(cell["seed"].iloc[0]) ^ len(cell)
        return cell.assign(part=balance(cell["part"].tolist(), cell["size"].tolist(), seed, land))

    return decide


def mix_sources(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Choose how often the mix takes each document, so that every source comes near its target.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Sources in code point order, null last as a source of its own, weigh 1, 2,
    3, repeating. Returns one row per input row: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words to take from the
    source), ``copies`` and ``taken`` (size times copies). The same input gives
    the same mix. Documents without words take part in the document balance
    only. Repeated rows are decided each on its own.
    """
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
    )
    sizes = staged(sizes, "sizes")
    targets = source_targets(sizes, max_repeats)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = F.ceil(F.col("documents") / CELL_DOCUMENTS)
    units = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("whole", F.floor(copies + _NEAR).cast("long"))
        .withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("seed", F.xxhash64("doc_id", "size"))
        .withColumn("cell", F.pmod(F.col("seed"), cells).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "part", "seed", "cell")
    )
    first = staged(units.groupBy("source", "cell").applyInPandas(_decide(False), _ROW), "cells")
    is_open = "part > 0 and part < 1"
    wider = first.where(is_open).withColumn("cell", F.floor(F.col("cell") / CELLS_JOINED))
    wider = wider.groupBy("source", "cell").applyInPandas(_decide(False), _ROW)
    landed = wider.groupBy("source").applyInPandas(_decide(True), _ROW)
    taken = F.col("whole") + F.col("part").cast("long")
    return (
        first.where(f"not ({is_open})")
        .unionByName(landed)
        .select(
            "doc_id", "source", "size", "source_size", "target", taken.alias("copies"), (F.col("size") * taken).alias("taken")
        )
    )


def take_mix(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_sources`` takes it, with all its columns.

    Rows that share a ``doc_id`` are taken equally often, as often as the most taken of them.
    """
    chosen = mix_sources(docs, max_repeats).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    chosen = chosen.select(F.col("doc_id").alias("_taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_taken_id"])).select(*(docs[c] for c in docs.columns))
