"""From raw documents to training input: five stages, each written before the next reads it.

``run(spark, folder)`` applies them to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagepulse.llm.mixing import take_mix
from wagepulse.llm.near_copies import drop_near_copies
from wagepulse.llm.pieces import add_pieces, load_pieces
from wagepulse.llm.quality import keep_quality
from wagepulse.llm.secrets import mask_secrets
from wagepulse.llm.staged import staged


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the folder's labels, rejects."""
    return keep_quality(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece IDs that a model trains on."""
    return add_pieces(docs, load_pieces())


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
