"""Editions: what staging held at the end of each month.

Rows land with their envelope. An envelope counts from the month in which it
and its run's period metadata have both landed, so late metadata can make
earlier rows valid; a second metadata envelope for the run ends that. Per region
and month the newest envelope that counts is chosen, and months with the same
choice are one interval. All editions thus come from one validation of the
landed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.formulas import real_wage_growth
from wagepulse.functions.numeric import round_half_away
from wagepulse.operators.normalize import passing_envelopes, staging_rows
from wagepulse.operators.validate import PeriodMetadata, evaluate_rows, metadata_envelopes, metadata_statuses
from wagepulse.sources.landing import Landing
from wagepulse.spec import CPI, SERIES, WAGES, SeriesSpec


def months_between(first: Column | str, last: Column | str) -> Column:
    """One row per month from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def landing_month(landed_at: str = "landed_at") -> Column:
    """The first day of the month in which something landed."""
    return F.trunc(landed_at, "month")


def edition_bounds(landing: Landing) -> tuple:
    """The first and the last month in which envelopes landed."""
    return tuple(landing.snapshots.agg(F.min(landing_month()), F.max(landing_month())).first())


def landed_metadata(landing: Landing) -> DataFrame:
    """Runs with usable period metadata, the month it landed, and the month a second envelope ends its use."""
    landed = F.struct(landing_month().alias("month"), "snapshot_id", "table_id", "keys_unique")
    runs = metadata_envelopes(landing).groupBy("run_id").agg(F.array_sort(F.collect_list(landed)).alias("landed"))
    first = F.col("landed")[0]
    return runs.select(
        "run_id",
        first["snapshot_id"].alias("meta_snapshot_id"),
        first["table_id"].alias("meta_table_id"),
        first["keys_unique"].alias("keys_unique"),
        first["month"].alias("metadata_month"),
        F.get("landed", F.lit(1))["month"].alias("until_month"),
    ).where("keys_unique and (until_month is null or until_month > metadata_month)")


def metadata_of(landing: Landing, runs: DataFrame) -> PeriodMetadata:
    return PeriodMetadata(runs.select("run_id", "meta_snapshot_id", "meta_table_id"), metadata_statuses(landing, runs))


def envelope_months(landing: Landing, spec: SeriesSpec, runs: DataFrame) -> DataFrame:
    """The months in which each envelope counts: snapshot_id, from_month and until_month (exclusive, null if open)."""
    env = landing.envelopes_in(spec.envelope_table).select("snapshot_id", "run_id", landing_month().alias("month"))
    if not spec.uses_status:
        return env.select("snapshot_id", F.col("month").alias("from_month"), F.lit(None).cast("date").alias("until_month"))
    env = env.join(runs.where(F.col("meta_table_id") == spec.table_id), "run_id")
    months = env.select("snapshot_id", F.greatest("month", "metadata_month").alias("from_month"), "until_month")
    return months.where("until_month is null or until_month > from_month")


def choices(candidates: DataFrame, last_month) -> DataFrame:
    """Which envelope supplies a region when: region_code, snapshot_id, first_month, last_month.

    ``candidates``: region_code, snapshot_id, retrieved_at, from_month and
    until_month. They are reduced per span of months before these are counted
    out, so a region's share is bounded by the square of the number of months.
    """
    newest = F.max(F.struct("retrieved_at", "snapshot_id"))
    spans = candidates.groupBy("region_code", "from_month", "until_month").agg(newest.alias("newest"))
    end = F.least(F.coalesce(F.add_months("until_month", -1), F.lit(last_month)), F.lit(last_month))
    months = spans.where(F.col("from_month") <= end).select("region_code", "newest", months_between("from_month", end).alias("month"))
    months = months.groupBy("region_code", "month").agg(F.max("newest").alias("newest"))
    month = F.col("month")
    return unbroken(months.select("region_code", month.alias("first_month"), month.alias("last_month"), F.col("newest.snapshot_id").alias("snapshot_id")), "snapshot_id")


def unbroken(spans: DataFrame, *values: str) -> DataFrame:
    """Spans of a region that follow each other without a gap and agree in ``values`` (null equals null), as one.

    Takes and returns region_code, ``values``, first_month and last_month.
    """
    order = Window.partitionBy("region_code").orderBy("first_month")
    value = F.struct(*values)
    continues = F.lag(value).over(order).eqNullSafe(value) & (F.lag("last_month").over(order) == F.add_months("first_month", -1))
    marked = spans.withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int"))
    return (
        marked.withColumn("interval", F.sum("starts").over(order))
        .groupBy("region_code", "interval", *values)
        .agg(F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"))
        .drop("interval")
    )


def staging_by_span(landing: Landing) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What staging held of each region over time: spans of editions, and a staging table per series.

    A span is a run of months in which all four series have a choice and none
    changes: region_code, first_month, last_month and ``span``. In the staging
    tables ``span`` stands in place of the region code, so every mart that keeps
    regions apart gives one result per span.
    """
    _, last = edition_bounds(landing)
    runs = landed_metadata(landing)
    metadata = metadata_of(landing, runs)
    rows, months = {}, []
    for spec in SERIES:
        evaluated = evaluate_rows(landing, spec, metadata if spec.uses_status else None)
        candidates = passing_envelopes(evaluated).join(envelope_months(landing, spec, runs), "snapshot_id")
        month = months_between("first_month", "last_month").alias("month")
        months.append(choices(candidates, last).select("region_code", month, F.lit(spec.name).alias("series"), "snapshot_id"))
        rows[spec.name] = staging_rows(spec, evaluated.where("kept"), "snapshot_id")
    names = [spec.name for spec in SERIES]
    of_series = [F.max(F.when(F.col("series") == name, F.col("snapshot_id"))).alias(name) for name in names]
    editions = reduce(DataFrame.union, months).groupBy("region_code", "month").agg(*of_series).dropna(subset=names)
    spans = unbroken(editions.withColumns({"first_month": F.col("month"), "last_month": F.col("month")}), *names)
    spans = spans.withColumn("span", F.concat_ws("@", "region_code", "first_month"))

    def by_span(name: str) -> DataFrame:
        choice = spans.select("region_code", F.col(name).alias("snapshot_id"), "span")
        staged = rows[name].join(choice, ["region_code", "snapshot_id"])
        return staged.drop("region_code", "snapshot_id").withColumnRenamed("span", "region_code")

    return spans.select("region_code", "first_month", "last_month", "span"), {name: by_span(name) for name in names}


def headline_history(spans: DataFrame, kpis: DataFrame, last_edition: Column) -> DataFrame:
    """Every version of each region's headline row, with the months in which it was valid.

    ``kpis`` holds the headline row of each span. Spans that follow each other
    with equal rows are one version. ``valid_to`` is exclusive, and null for the
    version that stands in ``last_edition``.
    """
    values = [c for c in kpis.columns if c != "region_code"]
    versions = unbroken(spans.join(kpis.withColumnRenamed("region_code", "span"), "span"), *values)
    ends = F.when(F.col("last_month") != last_edition, F.add_months("last_month", 1))
    return versions.select("region_code", F.col("first_month").alias("valid_from"), ends.alias("valid_to"), *values)


def real_wage_verdict_revisions(landing: Landing) -> DataFrame:
    """First and latest published real wage growth per region and month, and whether revisions reversed its sign.

    Wage and price choices are cut into spans in which neither changes; each
    span is one version of the region's rows.
    """
    _, last = edition_bounds(landing)
    runs = landed_metadata(landing)
    metadata = metadata_of(landing, runs)
    chosen, rows = {}, {}
    for spec in (WAGES, CPI):
        evaluated = evaluate_rows(landing, spec, metadata)
        candidates = passing_envelopes(evaluated).join(envelope_months(landing, spec, runs), "snapshot_id")
        names = [f"{spec.name}_{c}" for c in ("snapshot_id", "first", "last")]
        chosen[spec.name] = choices(candidates, last).toDF("region_code", *names)
        rows[spec.name] = staging_rows(spec, evaluated.where("kept"), "snapshot_id").withColumnRenamed("snapshot_id", names[0])

    spans = (
        chosen["wages"]
        .join(chosen["cpi"], "region_code")
        .withColumns({"first": F.greatest("wages_first", "cpi_first"), "last": F.least("wages_last", "cpi_last")})
        .where("first <= last")
        .select("region_code", "wages_snapshot_id", "cpi_snapshot_id", "first", "last")
    )
    wages = rows["wages"].select(
        "region_code", "wages_snapshot_id", "period", "hourly_cao_wage_yoy_pct", F.col("is_provisional").alias("wage_provisional")
    )
    prices = rows["cpi"].select("region_code", "cpi_snapshot_id", "period", "cpi_inflation_yoy_pct", F.col("is_provisional").alias("cpi_provisional"))
    growth = round_half_away(real_wage_growth(F.col("hourly_cao_wage_yoy_pct"), F.col("cpi_inflation_yoy_pct")), 4)
    versions = (
        spans.join(wages, ["region_code", "wages_snapshot_id"])
        .join(prices, ["region_code", "cpi_snapshot_id", "period"])
        .select("region_code", "period", "first", "last", growth.alias("growth"), (F.col("wage_provisional") | F.col("cpi_provisional")).alias("provisional"))
        .where("growth is not null")
    )
    before = F.lag("growth").over(Window.partitionBy("region_code", "period").orderBy("first"))
    version = F.struct("first", "last", "growth", "provisional")
    summary = (
        versions.withColumn("changed", before != F.col("growth"))
        .groupBy("region_code", "period")
        .agg(F.min_by(version, "first").alias("a"), F.max_by(version, "first").alias("z"), F.count_if("changed").alias("changes"))
    )
    return summary.select(
        "region_code",
        "period",
        F.col("a.first").alias("first_edition"),
        F.col("a.growth").alias("first_growth_pct"),
        F.col("a.provisional").alias("first_provisional"),
        F.col("z.last").alias("latest_edition"),
        F.col("z.growth").alias("latest_growth_pct"),
        F.col("z.provisional").alias("latest_provisional"),
        "changes",
        ((F.col("a.growth") < 0) != (F.col("z.growth") < 0)).alias("reversed"),
    )
