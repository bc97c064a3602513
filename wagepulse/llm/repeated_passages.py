"""Removal of passages that an earlier document already holds.

Every run of ``window`` words is an edge of a De Bruijn graph whose nodes are
the runs one word shorter. Consecutive edges with the same smallest inner word
group form a path, and Spark joins compare whole paths: a path that reads alike
wherever its group occurs has no branch and is settled at once. Only branching
paths are opened into their edges, read from the source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged
from wagepulse.llm.words import blocks, mix64, powers, shingles, spread, utf8, words

GROUP_WORDS = 4
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _paths(window: int):
    group = min(GROUP_WORDS, window)
    groups = window - group + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = words(*utf8(batch.column("text")))
            value, at = shingles(found, group)
            if len(value) < groups:
                continue
            least = np.lib.stride_tricks.sliding_window_view(value, groups).min(axis=1)
            whole = at[groups - 1 :] - at[: len(least)] == groups - 1
            least, at = least[whole], at[: len(whole)][whole]
            row = found.rows()[at]
            opens = np.ones(len(least), dtype=bool)
            opens[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(opens)
            edges = np.diff(np.append(first, len(least)))
            start = at[first]
            sums = np.zeros(len(found.hashes) + 1, dtype=np.uint64)
            np.cumsum(found.hashes * powers(_BASE, len(found.hashes)), out=sums[1:])
            content = mix64((sums[start + edges + window - 1] - sums[start]) * powers(_INVERSE, len(sums))[start])
            row = row[first]
            yield pa.RecordBatch.from_pydict(
                {
                    "inner": least[first].view(np.int64),
                    "content": content.view(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "copy": batch.column("copy").take(pa.array(row)),
                    "start": (start - found.first[row]).astype(np.int32),
                    "edges": edges.astype(np.int32),
                }
            )

    return run


def _edges(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = words(*utf8(batch.column("text")))
            starts, counts = batch.column("starts"), batch.column("edges")
            row = np.repeat(np.arange(batch.num_rows), starts.value_lengths().to_numpy())
            counts = counts.flatten().to_numpy()
            at = spread(found.first[row] + starts.flatten().to_numpy(), counts)
            row = np.repeat(row, counts)
            one, index = shingles(found, window)
            two, _ = shingles(found, window, _BASE)
            place = np.searchsorted(index, at)
            yield pa.RecordBatch.from_pydict(
                {
                    "one": one[place].view(np.int64),
                    "two": two[place].view(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "copy": batch.column("copy").take(pa.array(row)),
                    "start": (at - found.first[row]).astype(np.int32),
                }
            )

    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts, n_words, n_removed = [], [], []
            for text, starts, edges in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "edges"))):
                tokens = (text or "").encode().split()
                kept = tokens
                if starts:
                    change = np.zeros(len(tokens) + 1, dtype=np.int64)
                    first = np.array(starts)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + np.array(edges) + window - 1, -1)
                    kept = [tokens[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                texts.append(b" ".join(kept))
                n_words.append(len(tokens))
                n_removed.append(len(tokens) - len(kept))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                }
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts in a document with a smaller ID.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``kept_text`` (the kept words, one space
    between them), ``n_words`` and ``n_removed``. Runs are judged on the input,
    so the first document that holds a passage keeps it.

    A null text has no words. A row without ``doc_id`` keeps all its words and
    removes none elsewhere. Rows that share a ``doc_id`` do not affect each
    other. Repeats inside one document stay. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("copy", F.hash("text"))
    known = docs.where("doc_id is not null and text is not null")

    paths = known.mapInArrow(
        _paths(window), "inner long, content long, doc_id long, copy int, start int, edges int"
    )
    shared = (
        paths.groupBy("inner")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            (F.min("content") != F.max("content")).alias("branches"),
        )
        .where("first_doc < last_doc")
    )
    found = staged(
        paths.drop("content")
        .join(shared, "inner")
        .where("branches or doc_id > first_doc")
        .select("doc_id", "copy", "start", "edges", "branches"),
        "repeated-paths",
    )

    def per_document(spans: DataFrame) -> DataFrame:
        grouped = spans.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
        return grouped.select("doc_id", "copy", F.col("spans.start").alias("starts"), F.col("spans.edges").alias("edges"))

    edges = known.join(per_document(found.where("branches")), ["doc_id", "copy"]).mapInArrow(
        _edges(window), "one long, two long, doc_id long, copy int, start int"
    )
    earliest = (
        edges.groupBy("one", "two")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
    )
    repeated = staged(
        edges.join(earliest, ["one", "two"])
        .where("doc_id > first_doc")
        .select("doc_id", "copy", "start", F.lit(1).alias("edges")),
        "repeated-edges",
    )

    removed = per_document(found.where("not branches").drop("branches").unionByName(repeated))
    return docs.join(removed, ["doc_id", "copy"], "left").mapInArrow(
        _kept(window), "doc_id long, kept_text string, n_words long, n_removed long"
    )
