"""Document quality by regularised quadratic discriminant analysis over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.llm.staged import staged
from wagepulse.llm.words import blocks, mix64, utf8, words

FEATURES = 12


def _class(characters: bytes) -> np.ndarray:
    mask = np.zeros(256, dtype=np.float32)
    mask[list(characters)] = 1
    return mask


_UPPER = _class(bytes(range(65, 91)))
_DIGIT = _class(b"0123456789")
_STOP = _class(b".,;:")
_LOUD = _class(b"!?")
_BAR = _class(b"|<>{}[]\\/_=")
_MARK = _class(b"#$%&*@^~+")
_LINE = _class(b"\n")


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Transformed statistics of each text of a block, one row per text; zeros for an empty text."""
    n = len(offsets) - 1
    found = words(data, offsets, lower=True)
    size = np.diff(offsets)
    count = found.counts

    def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    length = found.ends - found.starts
    row = found.rows()
    keys = mix64(found.hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.sort(keys)
    repeats = np.searchsorted(order, keys, side="right") - np.searchsorted(order, keys)
    distinct = total(1 / np.maximum(repeats, 1), found.first)
    per_word = lambda mask: np.log1p(20 * total(mask[data], offsets) / np.maximum(count, 1))
    mean = total(length, found.first) / np.maximum(count, 1)
    spread = total(length.astype(float) ** 2, found.first) / np.maximum(count, 1) - mean**2
    table = np.stack(
        [
            np.log1p(count),
            mean,
            np.sqrt(np.maximum(spread, 0)),
            np.log((distinct + 1) / (count + 1)),
            np.log((total(np.log1p(repeats), found.first) + 1) / (count + 1)),
            *(per_word(mask) for mask in (_UPPER, _DIGIT, _STOP, _LOUD, _BAR, _MARK, _LINE)),
        ],
        axis=1,
    )
    table[size == 0] = 0
    return table.reshape(n, FEATURES)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        table = statistics(*utf8(batch.column("text")))
        values = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), values], ["doc_id", "text_hash", "features"])


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``features`` (array of double) of every text; null reads as empty."""
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return docs.mapInArrow(_measure, "doc_id long, text_hash long, features array<double>")


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the class covariances, and what else the log densities need."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    share: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if not len(self.means):
            return np.full(len(features), self.share)
        x = (features - self.centre) / self.scale
        density = [
            offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(features: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
    """Fit both classes; each covariance is drawn to the pooled one, and that to its diagonal mean, by ``shrinkage``.

    With fewer than two rows of a class there is nothing to tell apart: every
    document scores the share of class 1, or 1 without any label.
    """
    share = float(labels.mean()) if len(labels) else 1.0
    sides = [features[labels == c] for c in (0, 1)]
    none = np.zeros(0)
    if min(map(len, sides)) < 2:
        return Discriminant(none, none, none, none, none, share)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    sides = [(side - centre) / scale for side in sides]
    own = [np.cov(side.T, bias=True) for side in sides]
    pooled = sum(len(side) * cov for side, cov in zip(sides, own)) / len(features)
    pooled = (1 - shrinkage) * pooled + shrinkage * np.trace(pooled) / FEATURES * np.eye(FEATURES)
    factors = [np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * pooled) for cov in own]
    offsets = [
        np.log(len(side) / len(features)) - np.log(np.diag(factor)).sum() for side, factor in zip(sides, factors)
    ]
    return Discriminant(
        centre,
        scale,
        np.array([side.mean(axis=0) for side in sides]),
        np.array([np.linalg.inv(factor) for factor in factors]),
        np.array(offsets),
        share,
    )


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """Score every text by how likely its label is 1: ``doc_id`` and ``score`` from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; other rows are left out). Only the text counts. At
    most ``max_labelled`` labelled documents, chosen by a hash of their ID,
    are fitted; labels of other documents change nothing. Null and empty texts
    get a score like any other. Repeated rows are scored alike. An empty table
    gives no rows.
    """
    return _scores(docs, labels, max_labelled).select("doc_id", "score")


def _scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """``score_quality`` with the ``text_hash`` of each row."""
    features = staged(document_features(docs), "features")
    marked = labels.where("quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")
    )
    # Leaving out by the same hash first keeps what is sorted near the bound, however many of the documents have labels.
    labelled = features.select("doc_id").join(marked, "doc_id").count()
    share = min(1.0, 1.5 * max_labelled / max(1, labelled))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= int(share * 1_000_003))
    sample = (
        features.join(drawn, "doc_id")
        .orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)), "doc_id", "quality", "features")
        .limit(max_labelled)
        .select("features", "quality")
        .toPandas()
    )
    table = np.array(sample["features"].tolist(), dtype=float).reshape(-1, FEATURES)
    model = fit(table, sample["quality"].to_numpy(dtype=int))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())))

    return features.select("doc_id", "text_hash", score("features").alias("score"))


def keep_quality(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents that score at least ``least``, with all their columns. Each row is judged by its own text."""
    good = _scores(docs, labels).where(F.col("score") >= least)
    good = good.select(F.col("doc_id").alias("_good_id"), F.col("text_hash").alias("_good_text"))
    same_text = F.xxhash64(docs["text"].cast("string")) == good["_good_text"]
    return docs.join(good, docs["doc_id"].cast("long").eqNullSafe(good["_good_id"]) & same_text, "left_semi")
