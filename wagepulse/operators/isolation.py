"""Check that regions do not influence each other: marts of all regions at once against marts of each region alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.sources.landing import ROW_TABLES, Landing

def envelope_copies(landing: Landing) -> DataFrame:
    """A new ID for every envelope and region that it holds rows of; the new IDs keep the order of the old ones.

    Envelopes without observations, such as those of period metadata, have one copy without region.
    """
    keys = reduce(DataFrame.union, [landing.rows(name).select("snapshot_id", "region_code") for name in ROW_TABLES])
    pairs = landing.snapshots.select("snapshot_id").join(keys.distinct(), "snapshot_id", "left")
    return pairs.orderBy("snapshot_id", "region_code").withColumn("copy", F.monotonically_increasing_id())


def landing_by_region(landing: Landing, copies: DataFrame) -> Landing:
    """The same landing, in which every region has envelopes of its own.

    One plan over this landing builds each region from its own rows. ``copies``
    is a stored result of ``envelope_copies``.
    """

    def renamed(table: DataFrame, copies: DataFrame, *keys: str) -> DataFrame:
        return table.join(copies, ["snapshot_id", *keys]).withColumn("snapshot_id", F.col("copy")).select(*table.columns)

    whole = copies.where("region_code is null").drop("region_code")
    rows = {name: renamed(landing.rows(name), copies, "region_code") for name in ROW_TABLES}
    snapshots = renamed(landing.snapshots, copies.drop("region_code"))
    return landing.replaced(snapshots=snapshots, period_status=renamed(landing.period_status, whole), **rows)


def _differences(mart: str, joint: DataFrame, single: DataFrame, key: str) -> DataFrame:
    values = F.struct(*[c for c in joint.columns if c not in ("region_code", key)])

    def side(df: DataFrame, is_joint: bool) -> DataFrame:
        return df.select("region_code", F.col(key).alias("key"), values.alias("values"), F.lit(is_joint).alias("is_joint"))

    joint_values, single_values = (F.max(F.when(F.col("is_joint") == is_joint, F.col("values"))) for is_joint in (True, False))
    rows = side(joint, True).union(side(single, False)).groupBy("region_code", "key").agg(
        joint_values.alias("joint"), single_values.alias("single"), F.count_if("is_joint").alias("n_joint"), F.count_if(~F.col("is_joint")).alias("n_single")
    )
    differs = (F.col("n_joint") != F.col("n_single")) | ~F.col("joint").eqNullSafe(F.col("single"))
    return rows.groupBy(F.lit(mart).alias("mart"), "region_code").agg(
        F.sum("n_joint").alias("joint_rows"), F.sum("n_single").alias("single_rows"), F.count_if(differs).alias("differing_rows")
    )


def region_differences(marts: dict[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Rows in which each region's part of a mart differs from the mart built for it alone; null equals null.

    ``marts``: per name the mart of all regions, the mart of separate regions, and the key within a region.
    """
    parts = [_differences(name, *mart) for name, mart in marts.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("isolated", F.col("differing_rows") == 0)
