"""Near copies among documents: fast similarity sketches, banding, and exact comparison of whole word-run sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.llm.components import components
from wagepulse.llm.staged import staged
from wagepulse.llm.words import blocks, mix64, shingles, utf8, words

# 40 bands of 5 bins miss a pair of similarity 0.8 once in ten million.
BANDS = 40
BAND_BINS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = np.uint64(48)


def word_sets(data: np.ndarray, offsets: np.ndarray, run: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``run`` words; of all its words at once if it has fewer."""
    found = words(data, offsets, lower=True)
    value, at = shingles(found, run)
    bounds = np.searchsorted(at, found.first)
    sets = [np.unique(value[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for row in np.flatnonzero((found.counts > 0) & (found.counts < run)):
        few = found.hashes[found.first[row] : found.first[row + 1]]
        sets[row] = mix64(np.array([hash_of_few(few)], dtype=np.uint64))
    return sets


def hash_of_few(few: np.ndarray) -> int:
    """One hash for a text shorter than a run; its length keeps it apart from runs."""
    value = len(few)
    for word in few.tolist():
        value = (value + word) * 0xD6E8FEB86659FD93 % (1 << 64)
    return value


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketches, one row per non-empty set.

    In each round every element falls into one bin of its set with a hashed
    value, and a bin keeps the least value of the first round that reaches it.
    After ``bins`` rounds, a round serves one bin with all elements, so every
    bin fills. Two sets agree in a bin with the probability of their similarity.
    """
    table = np.full((len(sets), bins), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = table.reshape(-1)
    values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        drawn = mix64(values + np.uint64((turn + 1) * int(_STEP) % (1 << 64)))
        place = (drawn >> _VALUE_BITS) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << _VALUE_BITS) | (drawn & np.uint64((1 << 48) - 1))
        np.minimum.at(flat, row * bins + place.astype(np.int64), value)
        unfilled = (table == np.iinfo(np.uint64).max).any(axis=1)[row]
        values, row = values[unfilled], row[unfilled]
    return table


def _sketches(run: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = word_sets(*utf8(batch.column("text")), run)
            table = sketch(sets, BANDS * BAND_BINS).reshape(len(sets), BANDS, BAND_BINS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_BINS):
                band = mix64(band * _STEP + table[:, :, k])
            one = [int(mix64(s).sum(dtype=np.uint64)) for s in sets]
            two = [int(mix64(s ^ _STEP).sum(dtype=np.uint64)) for s in sets]
            offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "one": np.array(one, dtype=np.uint64).view(np.int64),
                    "two": np.array(two, dtype=np.uint64).view(np.int64),
                    "bands": pa.ListArray.from_arrays(offsets, pa.array(band.reshape(-1).view(np.int64))),
                }
            )

    return measure


def _sets(run: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = word_sets(*utf8(batch.column("text")), run)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))}
            )

    return read


def sharing_changes(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups around one centre that can still be similar enough.

    ``docs`` has ``centre``, ``doc_id`` and ``root``, its group; documents that
    are similar enough to their centre are in the centre's group. ``sets`` has
    every document's ``runs``, in one order.

    Copies of one text that were changed apart have most runs in common, but few
    changes: runs added to the centre's or missing from them. Two sets differ by
    the changes that only one of them has, so a similar pair shares at least
    ``needed`` changes. Pairs are therefore joined on a change, and only where
    both have enough changes left, from that one on, to share so many.
    """
    few, many = 100 - percent, 100 + percent
    own = sets.select("doc_id", "runs")
    centres = sets.select(F.col("doc_id").alias("centre"), F.col("runs").alias("base"))
    changed = (
        docs.join(own, "doc_id")
        .join(centres, "centre")
        .select(
            "doc_id",
            "root",
            F.xxhash64("base").alias("base"),
            F.size("runs").alias("size"),
            F.size("base").alias("base_size"),
            # Added runs come first: they are rarely shared by chance.
            F.concat(F.array_except("runs", "base"), F.array_except("base", "runs")).alias("changes"),
        )
        .withColumn("n", F.size("changes"))
        .withColumn("far", F.col("n") * many > (F.col("size") + F.col("base_size")) * few)
    )
    # The fewest changes shared with any similar partner; one of a pair is far from the centre.
    fewest = F.greatest(
        (F.col("n") * percent - F.col("size") * few) / percent,
        F.when(~F.col("far"), (F.col("n") * many + (F.col("base_size") - F.col("size")) * few) / (2 * many)),
    )
    rest = F.col("n") - F.col("at")
    each = changed.select("*", F.posexplode("changes").alias("at", "change")).where(rest + 0.001 >= fewest)
    each = staged(each.select("base", "change", "doc_id", "root", "size", "n", "far", rest.alias("rest")), "changes")
    a, b = each.where("far").alias("a"), each.alias("b")
    needed = (F.col("a.n") + F.col("b.n")) * many - (F.col("a.size") + F.col("b.size")) * few
    return a.join(
        b,
        (F.col("a.base") == F.col("b.base"))
        & (F.col("a.change") == F.col("b.change"))
        & (F.col("a.root") != F.col("b.root"))
        & (~F.col("b.far") | (F.col("a.doc_id") < F.col("b.doc_id")))
        & (F.least("a.rest", "b.rest") * 2 * many >= needed),
    ).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))


def near_copy_groups(docs: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``run``-word runs overlap by ``percent`` of their union, directly or through others.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    compared with A-Z as a-z. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct runs), ``component_id`` (the smallest ``doc_id`` of
    the group) and ``kept`` (true for that document).

    A text with fewer words than a run counts as one run. Null texts and texts
    without words stand alone. Rows without ``doc_id`` stand alone and are
    kept. Rows that share a ``doc_id`` count as one document. ``percent`` below
    80 lowers the share of pairs that banding finds.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = staged(
        docs.mapInArrow(_sketches(run), "doc_id long, size long, one long, two long, bands array<long>"), "sketches"
    )

    # Equal sets form a class, which its smallest document stands for.
    linkable = measured.where("size > 0 and doc_id is not null")
    classes = linkable.groupBy("one", "two").agg(F.min("doc_id").alias("first_doc"))
    members = staged(linkable.select("doc_id", "one", "two").join(classes, ["one", "two"]).select("doc_id", "first_doc"), "classes")
    copies = members.where("doc_id <> first_doc")
    heads = members.where("doc_id = first_doc").select("doc_id").distinct()
    buckets = linkable.join(heads, "doc_id").select("doc_id", F.explode("bands").alias("band"))

    # A bucket's centre is compared with all others of the bucket. It is the
    # document with the most company in all its buckets: of a group of near
    # copies, one that was changed little, and the same one in most buckets.
    crowded = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = staged(buckets.join(crowded, "band"), "buckets")
    company = crowded.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = (
        crowded.join(company, "doc_id")
        .groupBy("band")
        .agg(F.min(F.struct(-F.col("company"), "doc_id")).alias("centre"))
        .select("band", F.col("centre.doc_id").alias("centre"))
    )
    shared = staged(crowded.drop("n").join(centres, "band"), "centred-buckets")
    wanted = shared.select("doc_id").distinct()
    sets = staged(docs.join(wanted, "doc_id").mapInArrow(_sets(run), "doc_id long, runs array<long>"), "runs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("a_runs"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("b_runs"))
        common = F.size(F.array_intersect("a_runs", "b_runs"))
        return (
            pairs.distinct()
            .join(left, "a")
            .join(right, "b")
            .where(common * 100 >= (F.size("a_runs") + F.size("b_runs") - common) * percent)
            .select("a", "b")
        )

    near = confirmed(shared.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))
    roots = components(near.union(copies.select("first_doc", "doc_id")))

    # Members of a bucket that are still in different groups could be linked too.
    placed = shared.join(roots, shared["doc_id"] == roots["node"], "left").select(
        "band", "doc_id", "centre", F.coalesce("root", "doc_id").alias("root")
    )
    mixed = (
        placed.groupBy("band")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("docs"))
        .where("low <> high and docs > 2")
        .select("band")
    )
    unsettled = placed.join(mixed, "band").select("centre", "doc_id", "root").distinct()
    late = staged(confirmed(sharing_changes(unsettled, sets, percent)), "late-links")
    if not late.isEmpty():
        roots = components(roots.union(late))

    found = measured.select("doc_id", F.col("size").alias("n_shingles"))
    component = F.coalesce("root", "doc_id")
    return found.join(roots, found["doc_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, run: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``, with all its columns.

    Rows that share a ``doc_id`` are documents of their own. Rows without
    ``doc_id`` are kept.
    """
    doc_id = F.col("doc_id").cast("long")
    shared = docs.where(doc_id.isNotNull()).groupBy(doc_id).count().where("count > 1")
    if shared.isEmpty():
        return _drop_by(docs, "doc_id", run, percent)
    # Row numbers in the order of doc_id stand in for it; written down, they stay the same in every later step.
    order = docs.withColumn("_tie", F.monotonically_increasing_id()).orderBy(doc_id, F.xxhash64(F.col("text").cast("string")), "_tie")
    numbered = order.drop("_tie").withColumn("_row", F.when(doc_id.isNotNull(), F.monotonically_increasing_id()))
    return _drop_by(staged(numbered, "numbered-rows"), "_row", run, percent).drop("_row")


def _drop_by(docs: DataFrame, key: str, run: int, percent: int) -> DataFrame:
    """Keep the row with the smallest ``key`` of each group of near copies."""
    groups = near_copy_groups(docs.select(F.col(key).alias("doc_id"), "text"), run, percent)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(gone, docs[key] == gone["_copy_id"], "left_anti")
