"""Operational views over landings and staging: revisions, metadata history,
freshness, duplicates, year-on-year checks and regional comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.formulas import year_over_year_change as yoy
from wagepulse.functions.numeric import bit_of, block_of, round_half_away
from wagepulse.functions.periods import month_ordinal, quarter_ordinal
from wagepulse.operators.validate import basic_rows, series_envelopes
from wagepulse.sources.envelopes import PERIOD_METADATA
from wagepulse.sources.landing import ROW_TABLES, Landing
from wagepulse.spec import (
    CPI,
    NATIONAL_TOTAL,
    SERIES,
    STATUS_FINAL,
    STATUS_PROVISIONAL,
    VACANCIES,
    WAGES,
    SeriesSpec,
)

# Landed tables whose rows have a position in their envelope.
POSITIONED_TABLES = (*ROW_TABLES, "period_status")


def revision_observations(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """Rows that pass every rule before the status rules.

    Rows of a period that occurs more than once in its envelope are left out
    entirely, since it is unclear which copy the office meant.
    """
    rows = basic_rows(landing, spec, series_envelopes(landing, spec))
    return rows.where(F.col("basic_rule").isNull() & F.col("post_cutoff") & ~F.col("repeated"))


def _revisions(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """First and latest value of each measure, with all measures of a row counted together."""
    measures = []
    for m in spec.measures:
        value = F.col(m.raw)
        seen = F.struct("retrieved_at", value.alias("value"))
        order = F.when(value.isNotNull(), F.struct("retrieved_at", "snapshot_id"))
        measures.append(
            F.struct(
                F.lit(m.column).alias("measure"),
                # Repeated periods are left out, so each envelope gives at most one
                # value per (series, region, period, measure): a count is exact.
                F.count(value).alias("retrievals"),
                F.min_by(seen, order).alias("first"),
                F.max_by(seen, order).alias("latest"),
                (F.min(value) != F.max(value)).alias("revised"),
            )
        )
    # An envelope holds a period once, so counting before the rows are dealt out would only sort them twice.
    rows = revision_observations(landing, spec).repartition("region_code", "periods")
    grouped = rows.groupBy("table_id", "region_code", F.col("periods").alias("source_period")).agg(F.array(*measures).alias("measures"))
    return grouped.select("table_id", "region_code", "source_period", F.inline("measures"))


def provisional_revisions(landing: Landing) -> DataFrame:
    """How each published value moved from its first to its latest retrieval."""
    revisions = reduce(DataFrame.unionByName, [_revisions(landing, s) for s in SERIES])
    return revisions.where(F.col("retrievals") >= 2).select(
        "table_id",
        "region_code",
        "source_period",
        "measure",
        "retrievals",
        F.col("first.retrieved_at").alias("first_retrieved_at"),
        F.col("first.value").alias("first_value"),
        F.col("latest.retrieved_at").alias("latest_retrieved_at"),
        F.col("latest.value").alias("latest_value"),
        (F.col("latest.value") - F.col("first.value")).alias("revision"),
        "revised",
    )


def period_status_history(landing: Landing) -> DataFrame:
    """When each period was first provisional, first final, and whether it reverted."""
    meta = landing.envelopes.where(
        F.col("readable")
        & (F.col("resource") == PERIOD_METADATA)
        & F.col("table_id").isin(VACANCIES.table_id, WAGES.table_id, CPI.table_id)
    ).select("snapshot_id", "table_id", "retrieved_at")
    listed = landing.distinct_period_status.join(meta, "snapshot_id")
    provisional = F.col("status") == STATUS_PROVISIONAL
    final = F.col("status") == STATUS_FINAL
    per_key = listed.groupBy("table_id", "period_key").agg(
        # A key may be listed twice in one envelope; it counts once.
        F.count_distinct("snapshot_id").alias("retrievals"),
        F.min(F.when(provisional, F.col("retrieved_at"))).alias("first_provisional_at"),
        F.min(F.when(final, F.col("retrieved_at"))).alias("first_final_at"),
        F.max(F.when(provisional, F.col("retrieved_at"))).alias("last_provisional_at"),
        F.count_if(~F.coalesce(provisional | final, F.lit(False))).alias("other_statuses"),
    )
    return per_key.select(
        "table_id",
        "period_key",
        "retrievals",
        "first_provisional_at",
        "first_final_at",
        F.coalesce(F.col("last_provisional_at") > F.col("first_final_at"), F.lit(False)).alias("reverted"),
        "other_statuses",
    )


def series_freshness(staged: dict[str, DataFrame]) -> DataFrame:
    """Per staged series and region: last period, its retrieval, periods behind the freshest."""
    parts = []
    for spec in SERIES:
        date = spec.date_column
        ordinal = quarter_ordinal if spec.frequency == "quarterly" else month_ordinal
        last = staged[spec.name].groupBy("region_code").agg(
            F.max_by(F.struct(F.col(date).alias("last_period"), "retrieved_at_utc"), F.col(date)).alias("l")
        ).select("region_code", "l.*")
        freshest = last.agg(F.max("last_period").alias("freshest"))
        # The right side is a single-row aggregate.
        parts.append(
            last.crossJoin(F.broadcast(freshest)).select(
                F.lit(spec.staging_table).alias("table_name"),
                "region_code",
                "last_period",
                "retrieved_at_utc",
                (ordinal(F.col("freshest")) - ordinal(F.col("last_period"))).alias("periods_behind"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def regional_tightness_ranking(vacancies_mart: DataFrame, top: int = 10) -> DataFrame:
    """Per quarter, the ``top`` regions by vacancies per 100 unemployed, national total excluded.

    The rank filter lets Spark keep only the leading rows of each quarter in
    every task before the shuffle, so a quarter with many regions stays cheap.
    """
    candidates = vacancies_mart.where(
        (F.col("region_code") != NATIONAL_TOTAL) & F.col("vacancies_per_100_unemployed").isNotNull()
    )
    w = Window.partitionBy("quarter_end").orderBy(
        F.col("vacancies_per_100_unemployed").desc(), F.col("region_code").asc()
    )
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "quarter_end",
        F.col("rank").cast("int"),
        "region_code",
        "vacancies_per_100_unemployed",
        "tightness_direction_qoq",
    )


def real_wage_regional_share(wages_prices: DataFrame) -> DataFrame:
    """Per month, regions with falling real wages as a count and share; national total excluded."""
    rows = wages_prices.where(
        (F.col("region_code") != NATIONAL_TOTAL) & F.col("real_wage_growth_pct").isNotNull()
    )
    agg = rows.groupBy("period").agg(
        # The mart holds one row per region and month.
        F.count(F.lit(1)).alias("regions_with_data"),
        F.count_if(F.col("real_wage_growth_pct") < 0).alias("regions_negative"),
        F.avg("real_wage_growth_pct").alias("mean_real_wage_growth_pct"),
        F.bool_or("is_provisional").alias("any_provisional"),
    )
    return agg.select(
        "period",
        "regions_with_data",
        "regions_negative",
        (F.col("regions_negative") / F.col("regions_with_data")).alias("share_negative"),
        "mean_real_wage_growth_pct",
        "any_provisional",
    )


def copied_blocks(landing: Landing) -> DataFrame:
    """Runs of 64 positions of an envelope in which one has landed more than once: table_name, envelope and block.

    Positions are counted as bits where their rows lie, so that the rows are not moved.
    """
    parts = []
    position = F.col("position")
    for name in POSITIONED_TABLES:
        counted = (
            landing.table(name)
            .groupBy(F.col("snapshot_id").alias("envelope"), block_of(position).alias("block"))
            .agg(F.count("*").alias("n"), F.coalesce(F.bit_count(F.bit_or(bit_of(position))), F.lit(0)).alias("positions"))
        )
        parts.append(counted.where("n > positions").select(F.lit(name).alias("table_name"), "envelope", "block"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_landings(landing: Landing, blocks: DataFrame | None = None) -> DataFrame:
    """Observation rows and raw pages that landed more than once, and whether copies agree.

    Only rows in ``blocks`` (those of ``copied_blocks``) are compared.
    """
    blocks = blocks if blocks is not None else copied_blocks(landing)
    parts = []
    for name in POSITIONED_TABLES:
        same_block = F.col("snapshot_id").eqNullSafe(F.col("envelope")) & block_of(F.col("position")).eqNullSafe(F.col("block"))
        df = landing.table(name).join(blocks.where(F.col("table_name") == name), same_block, "left_semi")
        parts.append(
            df.groupBy("snapshot_id", "position")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(F.struct(*df.columns)).alias("variants"),
            )
            .where(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.concat_ws("/", F.col("snapshot_id").cast("string"), F.col("position").cast("string")).alias(
                    "landing_key"
                ),
                "copies",
                (F.col("variants") == 1).alias("identical"),
            )
        )
    pages = landing.odata_pages
    compared = [c for c in pages.columns if c not in ("page_id", "landed_at")]
    parts.append(
        pages.groupBy("fetch_id", "page_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*compared)).alias("variants"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("odata_pages").alias("table_name"),
            F.concat_ws("/", F.col("fetch_id").cast("string"), F.col("page_no").cast("string")).alias("landing_key"),
            "copies",
            (F.col("variants") == 1).alias("identical"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def year_over_year_change(wages: DataFrame, cpi: DataFrame) -> DataFrame:
    """Recomputed year-on-year growth against the same month a year earlier.

    The comparison month is found by an equi-join on the month twelve months
    back, so a gap never shifts it to another month.
    """
    parts = []
    for name, df, spec in (("wages", wages, WAGES), ("cpi", cpi, CPI)):
        cur = df.select(
            "region_code",
            "period",
            F.col(spec.index_column).alias("index_value"),
            F.col(spec.growth_column).alias("published_yoy_pct"),
            F.add_months("period", -12).alias("prior_period"),
        )
        prior = df.select(
            "region_code", F.col("period").alias("prior_period"), F.col(spec.index_column).alias("prior_index")
        )
        joined = cur.join(prior, ["region_code", "prior_period"])
        computed = yoy(F.col("index_value"), F.col("prior_index"))
        parts.append(
            joined.select(
                F.lit(name).alias("series"),
                "region_code",
                "period",
                "index_value",
                "prior_index",
                computed.alias("computed_yoy_pct"),
                "published_yoy_pct",
                (round_half_away(computed, 1) - F.col("published_yoy_pct")).alias("difference_pp"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def series_length_check(wages: DataFrame, cpi: DataFrame) -> DataFrame:
    """Whether each region's staged wage and price series hold equally many observations."""
    w = wages.groupBy("region_code").agg(F.count(F.lit(1)).alias("wage_observations"))
    c = cpi.groupBy("region_code").agg(F.count(F.lit(1)).alias("cpi_observations"))
    both = w.join(c, "region_code", "full")
    wc = F.coalesce("wage_observations", F.lit(0)).cast("bigint")
    cc = F.coalesce("cpi_observations", F.lit(0)).cast("bigint")
    return both.select(
        "region_code", wc.alias("wage_observations"), cc.alias("cpi_observations"), (wc == cc).alias("same_length")
    )
