"""From raw result pages to staged observations.

Accepted retrievals become envelopes, which are validated like any other. Pages
carry no period metadata, so each retrieval takes the first metadata of its
table that was retrieved at the same time or later.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.operators.normalize import chosen_envelopes, staging_rows
from wagepulse.operators.validate import PeriodMetadata, evaluate_rows, metadata_envelopes, metadata_statuses, rejected_rows_for
from wagepulse.session import remove, written
from wagepulse.sources.landing import Landing
from wagepulse.sources.odata import write_envelopes
from wagepulse.sources.warehouse import Warehouse
from wagepulse.spec import SERIES, SeriesSpec


def following_metadata(envelopes: DataFrame, metadata: DataFrame) -> DataFrame:
    """For each envelope the first metadata of its table at or after it, the smaller ID of equals.

    Both have snapshot_id, table_id and retrieved_at; returns ``run_id`` (the
    envelope's snapshot_id) and ``meta_snapshot_id``. Rows are compared within
    an hour; where that has no later metadata, the next hour with any gives its
    first. Thus no task sorts more than an hour of retrievals.
    """

    def timed(df: DataFrame, is_metadata: bool) -> DataFrame:
        hour = F.date_trunc("hour", "retrieved_at").alias("hour")
        return df.select("table_id", hour, "retrieved_at", "snapshot_id", F.lit(is_metadata).alias("is_metadata"))

    both = timed(envelopes, False).union(timed(metadata, True))
    # Backwards in time; of one instant, metadata comes first and its smallest ID last.
    backwards = Window.partitionBy("table_id", "hour").orderBy(F.desc("retrieved_at"), F.desc("is_metadata"), F.desc("snapshot_id"))
    seen = F.last(F.when(F.col("is_metadata"), F.col("snapshot_id")), ignorenulls=True)
    placed = both.withColumn("same_hour", seen.over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    first = F.min(F.when(F.col("is_metadata"), F.struct("retrieved_at", "snapshot_id")))
    hours = both.groupBy("table_id", "hour").agg(first["snapshot_id"].alias("first"))
    later = Window.partitionBy("table_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("table_id", "hour", F.last("first", ignorenulls=True).over(later).alias("next_hours"))
    found = F.coalesce("same_hour", "next_hours").alias("meta_snapshot_id")
    return placed.where("not is_metadata").join(hours, ["table_id", "hour"]).select(F.col("snapshot_id").alias("run_id"), found)


def _measures(spec: SeriesSpec, staged: DataFrame) -> DataFrame:
    """One row per staged observation and measure."""
    each = F.explode(F.array(*[F.struct(F.lit(m.column).alias("measure"), F.col(m.column).alias("value")) for m in spec.measures]))
    provisional = F.col("is_provisional") if spec.uses_status else F.lit(False)
    return staged.select("*", each.alias("m"), provisional.alias("provisional")).select(
        F.col("source_table_id").alias("table_id"),
        "region_code",
        "source_period",
        "m.measure",
        F.col(spec.date_column).alias("period"),
        "m.value",
        F.col("provisional").alias("is_provisional"),
        F.col("snapshot_id").alias("fetch_id"),
        "retrieved_at_utc",
    )


def stage_landed_pages(landing: Landing, folder: str) -> DataFrame:
    """Stage the observations of all accepted pages, one row per region, period and measure.

    Envelopes are written under ``folder`` once per retrieval. A row without
    region fails its whole retrieval. The staged measures and the rejected rows,
    each with the first rule it breaks, are published together as
    ``page_measures`` and ``page_rejected_rows`` in the store ``folder``/store.
    """
    spark = landing.spark
    write_envelopes(landing.odata_pages, f"{folder}/landed")
    zone = Landing(spark, f"{folder}/landed")
    nowhere = reduce(DataFrame.union, [zone.rows(s.row_table).where("region_code = ''").select("snapshot_id") for s in SERIES])
    zone = zone.replaced(snapshots=zone.snapshots.join(nowhere.distinct(), "snapshot_id", "left_anti"))

    metadata = metadata_envelopes(landing)
    usable = metadata.where("keys_unique").select(F.col("snapshot_id").alias("meta_snapshot_id"), F.col("table_id").alias("meta_table_id"))
    runs = following_metadata(zone.envelopes, metadata).join(usable, "meta_snapshot_id")
    metadata = PeriodMetadata(runs, metadata_statuses(landing, usable))

    store = Warehouse(spark, f"{folder}/store")
    work = f"{folder}/_work-{uuid.uuid4().hex}"
    staged, rejected = [], []
    for spec in SERIES:
        evaluated = written(evaluate_rows(zone, spec, metadata if spec.uses_status else None), f"{work}/{spec.name}")
        chosen = evaluated.where("kept").join(chosen_envelopes(evaluated), ["region_code", "snapshot_id"], "left_semi")
        staged.append(_measures(spec, staging_rows(spec, chosen, "snapshot_id")))
        rejected.append(rejected_rows_for(zone, spec, evaluated))
    store.publish({"page_measures": reduce(DataFrame.unionByName, staged), "page_rejected_rows": reduce(DataFrame.unionByName, rejected)})
    remove(spark, work)
    return store.read("page_measures")
