"""Current retrieval of every series, maintained as envelopes land.

Envelopes stream in as they land, possibly months late, possibly twice. Each
micro-batch keeps its readable envelopes in a folder named by the batch ID, so
a replayed batch overwrites itself. Their rows are looked up when the result is
read, so rows may land after their envelope. The current retrieval of a series
is the envelope with the latest retrieval instant (ties to the larger snapshot
ID), whatever the landing order.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepulse.session import exists
from wagepulse.sources.envelopes import OBSERVATIONS, envelopes
from wagepulse.sources.landing import read_table
from wagepulse.spec import SERIES
from wagepulse.streaming.landed import stream_landed

KEPT = "snapshot_id bigint, table_id string, retrieved_at timestamp, landed_at timestamp"


def track_current_snapshots(
    spark: SparkSession,
    landing_folder: str,
    state_folder: str,
    max_files_per_trigger: int = 1000,
) -> None:
    """Process every envelope landed so far, then stop; resumable from its checkpoint.

    Envelopes are read from the landed ``snapshots`` table, a file or a folder
    of files. ``state_folder`` holds the stream checkpoint and the envelopes
    seen. Run it again after new files land, or after a stop: finished batches
    are skipped and an unfinished one is redone in place.
    """
    kept_dir = os.path.join(state_folder, "envelopes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = envelopes(batch).where(
            F.col("readable")
            & (F.col("resource") == OBSERVATIONS)
            & F.col("table_id").isin(*[s.table_id for s in SERIES])
        )
        kept.select("snapshot_id", "table_id", "retrieved_at", "landed_at").write.mode("overwrite").parquet(
            os.path.join(kept_dir, f"batch={batch_id}")
        )

    stream_landed(spark, landing_folder, "snapshots", state_folder, write_batch, max_files_per_trigger=max_files_per_trigger)


def current_snapshots(spark: SparkSession, landing_folder: str, state_folder: str) -> DataFrame:
    """Per (table_id, region_code): current envelope, its instant, envelope count, last landing."""
    kept_dir = os.path.join(state_folder, "envelopes")
    if exists(spark, kept_dir):
        kept = spark.read.schema(KEPT + ", batch int").parquet(kept_dir).drop("batch")
    else:
        kept = spark.createDataFrame([], KEPT)
    series = [
        read_table(spark, landing_folder, spec.row_table)
        .select("snapshot_id", "region_code")
        .distinct()
        .join(kept.where(F.col("table_id") == spec.table_id), "snapshot_id")
        for spec in SERIES
    ]
    return reduce(DataFrame.unionByName, series).groupBy("table_id", "region_code").agg(
        F.max_by(F.struct("snapshot_id", "retrieved_at"), F.struct("retrieved_at", "snapshot_id")).alias("cur"),
        F.count_distinct("snapshot_id").alias("envelopes"),
        F.max("landed_at").alias("last_landed_at"),
    ).select(
        "table_id",
        "region_code",
        F.col("cur.snapshot_id").alias("current_snapshot_id"),
        F.col("cur.retrieved_at").alias("retrieved_at_utc"),
        "envelopes",
        "last_landed_at",
    )
