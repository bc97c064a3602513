"""Validated staging tables, one per series, keyed by region.

Per region the newest envelope (latest retrieval instant, then larger
snapshot ID) whose rows of that region all pass and keep at least one row
supplies the staging rows. A region whose newest envelope fails keeps the
rows of its previous good envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.operators.validate import (
    PeriodMetadata,
    judged_envelopes,
    observation_envelopes,
    period_metadata,
    status_blocks,
    supplied_rows,
)
from wagepulse.sources.landing import Landing
from wagepulse.spec import CPI, STATUS_PROVISIONAL, UNEMPLOYMENT, VACANCIES, WAGES, SeriesSpec

STATUS_COLUMNS = ["status", "source_status", "is_provisional"]
PROVENANCE_COLUMNS = ["source_table_id", "retrieved_at_utc"]


def staging_columns(spec: SeriesSpec) -> list[str]:
    """Staging column order, region first."""
    cols = ["region_code", spec.date_column, "source_period", *[m.column for m in spec.measures]]
    if spec.uses_status:
        cols += STATUS_COLUMNS
    return cols + PROVENANCE_COLUMNS


def passing_envelopes(evaluated: DataFrame) -> DataFrame:
    """Envelopes that could supply a region: all its rows pass and at least one is kept.

    Takes evaluated rows or judged envelopes. Output: region_code, snapshot_id, retrieved_at.
    """
    return (
        evaluated.groupBy("snapshot_id", "region_code")
        .agg(
            F.bool_and(F.col("rule").isNull()).alias("all_pass"),
            F.count_if(F.col("kept")).alias("kept_rows"),
            F.max("retrieved_at").alias("retrieved_at"),
        )
        .where(F.col("all_pass") & (F.col("kept_rows") > 0))
        .select("region_code", "snapshot_id", "retrieved_at")
    )


def chosen_envelopes(evaluated: DataFrame) -> DataFrame:
    """Per region, the newest envelope whose rows of the region all pass.

    Two aggregations, both combined map-side: per (envelope, region), then per
    region. Output: region_code, snapshot_id.
    """
    return passing_envelopes(evaluated).groupBy("region_code").agg(
        F.max_by("snapshot_id", F.struct("retrieved_at", "snapshot_id")).alias("snapshot_id")
    )


def staging_rows(spec: SeriesSpec, kept: DataFrame, *extra: str) -> DataFrame:
    """Kept rows in the staging shape, followed by ``extra`` columns."""
    cols = [
        F.col("region_code"),
        F.col("date").alias(spec.date_column),
        F.col("periods").alias("source_period"),
        *[F.col(m.raw).alias(m.column) for m in spec.measures],
    ]
    if spec.uses_status:
        provisional = F.col("source_status") == STATUS_PROVISIONAL
        cols += [
            F.when(provisional, "provisional").otherwise("final").alias("status"),
            F.col("source_status"),
            provisional.alias("is_provisional"),
        ]
    cols += [F.col("table_id").alias("source_table_id"), F.col("retrieved_at").alias("retrieved_at_utc")]
    return kept.select(*cols, *extra)


def suppliers(landing: Landing, spec: SeriesSpec, metadata: PeriodMetadata | None = None) -> DataFrame:
    """The envelope that supplies each region, with what its staging rows take from it."""
    if spec.uses_status:
        metadata = metadata or period_metadata(landing)
    env = observation_envelopes(landing, spec, metadata).select("snapshot_id", "table_id", "retrieved_at", "meta_snapshot_id")
    chosen = chosen_envelopes(judged_envelopes(landing, spec, metadata)).join(env, "snapshot_id")
    if spec.uses_status:
        chosen = chosen.join(status_blocks(spec, metadata).drop("listed", "known"), "meta_snapshot_id")
    return chosen.drop("meta_snapshot_id")


def normalize(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """The staging table of one series."""
    return staging_rows(spec, supplied_rows(landing, spec, suppliers(landing, spec)))


def normalize_unemployment(landing: Landing) -> DataFrame:
    """Monthly unemployment per region: count (thousands) and rate (%)."""
    return normalize(landing, UNEMPLOYMENT)


def normalize_vacancies(landing: Landing) -> DataFrame:
    """Quarterly unfilled vacancies per region, with final or provisional status."""
    return normalize(landing, VACANCIES)


def normalize_wages(landing: Landing) -> DataFrame:
    """Monthly negotiated hourly wage index and growth per region; null growth kept."""
    return normalize(landing, WAGES)


def normalize_cpi(landing: Landing) -> DataFrame:
    """Monthly consumer price index and inflation per region, from January 2020."""
    return normalize(landing, CPI)
