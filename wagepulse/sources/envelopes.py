"""Landed envelopes: readability, observation rows and the envelope audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.functions.timestamps import parse_instant
from wagepulse.sources.landing import ROW_TABLES, Landing

OBSERVATIONS = "TypedDataSet"
PERIOD_METADATA = "Periods"


def envelopes(snapshots: DataFrame) -> DataFrame:
    """Every envelope with its parsed retrieval instant and readability.

    An envelope is readable when its table ID is a non-empty text and its
    retrieval time parses as an ISO-8601 instant with a zone.
    """
    retrieved = parse_instant(F.col("retrieved_at_utc"))
    return snapshots.select(
        "snapshot_id",
        "run_id",
        "source",
        "table_id",
        "resource",
        "row_count",
        "landed_at",
        retrieved.alias("retrieved_at"),
    ).withColumn(
        "readable",
        F.col("table_id").isNotNull()
        & (F.col("table_id") != "")
        & F.col("retrieved_at").isNotNull(),
    )


def readable_observation_envelopes(snapshots: DataFrame) -> DataFrame:
    """Readable observation envelopes: snapshot_id, run_id, table_id, retrieved_at."""
    return (
        envelopes(snapshots)
        .where(F.col("readable") & (F.col("resource") == OBSERVATIONS))
        .select("snapshot_id", "run_id", "table_id", "retrieved_at", "landed_at")
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop landing copies: rows equal in (snapshot_id, position) are one row.

    Copies of a landed row are identical in every column, so a plain
    ``distinct`` over the selected columns removes them; it runs as a hash
    aggregate that collapses copies map-side, before any shuffle.
    """
    return rows.distinct()


def read_snapshot(landing: Landing) -> DataFrame:
    """Observation rows of readable envelopes, with table ID and instant copied on.

    Rows whose envelope is missing or unreadable are absent; copies appear once.
    """
    parts = [
        landing.rows(name).select(
            "snapshot_id", "position", F.lit(name).alias("source_table"), "region_code", "periods"
        )
        for name in ROW_TABLES
    ]
    # Envelopes are dealt out once; copies are removed and envelopes joined where their rows then are.
    rows = distinct_rows(reduce(DataFrame.unionByName, parts).repartition("snapshot_id"))
    env = readable_observation_envelopes(landing.snapshots).select(
        "snapshot_id", "table_id", F.col("retrieved_at").alias("retrieved_at_utc")
    )
    return rows.join(env, "snapshot_id").select(
        "snapshot_id",
        "position",
        "source_table",
        "table_id",
        "retrieved_at_utc",
        "region_code",
        "periods",
    )


def envelope_audit(landing: Landing) -> DataFrame:
    """Per envelope: readability, declared versus actual rows and landing delay.

    Actual rows count distinct positions over the observation and period
    metadata tables, so a row landed twice counts once.
    """
    keys = [
        landing.table(name).select("snapshot_id", "position")
        for name in (*ROW_TABLES, "period_status")
    ]
    actual = (
        reduce(DataFrame.unionByName, keys)
        .distinct()
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("actual_rows"))
    )
    env = envelopes(landing.snapshots)
    delay = F.expr("(unix_micros(landed_at) - unix_micros(retrieved_at)) div 1000000")
    return env.join(actual, "snapshot_id", "left").select(
        "snapshot_id",
        "table_id",
        "resource",
        "readable",
        F.col("row_count").alias("declared_rows"),
        F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
        (F.col("row_count") == F.coalesce("actual_rows", F.lit(0))).alias("count_matches"),
        F.when(F.col("readable"), delay).cast("bigint").alias("landing_delay_seconds"),
    )
