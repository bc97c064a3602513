"""Row validation for the four observation tables.

Every distinct landed row is evaluated against the rules in a fixed order and
carries the first rule it breaks (``rule``), or null when it passes. Rules:
envelope, dimension, period_missing, period_format, (cutoff: earlier periods
are dropped without further checks), duplicate_period, measure_missing,
measure_range, status_missing, status_unknown.

Rejections are data, not exceptions: the staging build keeps the passing
rows, and ``rejected_rows`` quarantines the rest with their rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.numeric import bit_of, block_of, is_finite
from wagepulse.functions.periods import cutoff_date, decode_period, month_ordinal, period_date, period_is_valid, quarter_ordinal
from wagepulse.sources.envelopes import OBSERVATIONS, PERIOD_METADATA, distinct_rows, envelopes
from wagepulse.sources.landing import Landing
from wagepulse.spec import SERIES, STATUS_FINAL, STATUS_PROVISIONAL, Measure, SeriesSpec


def _measure_in_range(m: Measure) -> Column:
    value = F.col(m.raw)
    low = value >= m.low if m.low_inclusive else value > m.low
    ok = is_finite(value) & low
    if m.high is not None:
        ok = ok & (value <= m.high if m.high_inclusive else value < m.high)
    return ok


@dataclass(frozen=True)
class PeriodMetadata:
    """Valid period metadata of every run, shared by the series that carry a status.

    ``runs``: run_id, meta_snapshot_id, meta_table_id for each run with
    exactly one readable ``Periods`` envelope whose period keys are unique.
    ``statuses``: meta_snapshot_id, status_key, source_status, status_found
    for the rows of those envelopes.
    """

    runs: DataFrame
    statuses: DataFrame


def metadata_envelopes(landing: Landing) -> DataFrame:
    """Readable ``Periods`` envelopes; ``keys_unique`` tells whether no period key repeats in one."""
    repeated_keys = (
        landing.distinct_period_status.groupBy("snapshot_id", "period_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("snapshot_id")
        .distinct()
        .withColumn("has_repeated_key", F.lit(True))
    )
    readable = landing.envelopes.where(F.col("readable") & (F.col("resource") == PERIOD_METADATA))
    return readable.join(repeated_keys, "snapshot_id", "left").withColumn("keys_unique", F.col("has_repeated_key").isNull())


def metadata_statuses(landing: Landing, runs: DataFrame) -> DataFrame:
    """The status rows of the metadata envelopes of ``runs``."""
    return landing.distinct_period_status.join(
        runs.select(F.col("meta_snapshot_id").alias("snapshot_id")), "snapshot_id", "left_semi"
    ).select(
        F.col("snapshot_id").alias("meta_snapshot_id"),
        F.col("period_key").alias("status_key"),
        F.col("status").alias("source_status"),
        F.lit(True).alias("status_found"),
    )


def period_metadata(landing: Landing) -> PeriodMetadata:
    """Plan the valid metadata envelopes of all runs and their status rows."""
    runs = (
        metadata_envelopes(landing)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_meta"),
            F.max("snapshot_id").alias("meta_snapshot_id"),
            F.max("table_id").alias("meta_table_id"),
            F.bool_and("keys_unique").alias("keys_unique"),
        )
        .where((F.col("n_meta") == 1) & F.col("keys_unique"))
        .select("run_id", "meta_snapshot_id", "meta_table_id")
    )
    return PeriodMetadata(runs, metadata_statuses(landing, runs))


def series_envelopes(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """Envelopes with ``envelope_ok``: readable, an observation envelope and the series' table ID."""
    return landing.envelopes_in(spec.envelope_table).select(
        "snapshot_id",
        "run_id",
        "table_id",
        "retrieved_at",
        (
            F.col("readable")
            & (F.col("resource") == OBSERVATIONS)
            & (F.col("table_id") == spec.table_id)
        ).alias("envelope_ok"),
    )


def observation_envelopes(landing: Landing, spec: SeriesSpec, metadata: PeriodMetadata | None = None) -> DataFrame:
    """Envelopes with the flags the envelope rule needs.

    Adds ``meta_snapshot_id`` to the series' envelopes: the run's valid metadata
    envelope of the series' table (status series only); null when the run has none.
    """
    env = series_envelopes(landing, spec)
    if spec.uses_status:
        metadata = metadata or period_metadata(landing)
        runs = metadata.runs.where(F.col("meta_table_id") == spec.table_id).select("run_id", "meta_snapshot_id")
        env = env.join(runs, "run_id", "left")
    else:
        env = env.withColumn("meta_snapshot_id", F.lit(None).cast("bigint"))
    return env


def _measure_failures(spec: SeriesSpec) -> tuple[Column, Column]:
    """Whether a required measure is missing, and whether any measure is out of range."""
    missing = reduce(
        lambda a, b: a | b,
        [F.col(m.raw).isNull() for m in spec.measures if m.required],
        F.lit(False),
    )
    bad = reduce(
        lambda a, b: a | b,
        [
            ~_measure_in_range(m) if m.required else (F.col(m.raw).isNotNull() & ~_measure_in_range(m))
            for m in spec.measures
        ],
    )
    return missing, bad


def flagged_rows(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """Landed rows, copies included, with ``dim_ok``, ``period_missing`` and ``format_ok``.

    The pinned dimension codes are judged here, so they never enter a shuffle.
    The landed tables promise non-null envelope, position and region keys.
    """
    dim_ok = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lit(code)) for c, code in spec.dimensions],
        F.lit(True),
    )
    return (
        landing.rows(spec.row_table)
        .where(
            F.col("snapshot_id").isNotNull() & F.col("position").isNotNull() & F.col("region_code").isNotNull()
        )
        .select(
            "snapshot_id",
            "position",
            "region_code",
            "periods",
            *[m.raw for m in spec.measures],
            dim_ok.alias("dim_ok"),
            (F.col("periods").isNull() | (F.col("periods") == "")).alias("period_missing"),
            period_is_valid(F.col("periods"), spec.frequency).alias("format_ok"),
        )
    )


def current_rows(landing: Landing, spec: SeriesSpec) -> DataFrame:
    """Flagged rows that are not before the cutoff, with ``date``, ``block`` and ``passes``.

    ``block`` numbers runs of 64 periods; it is null where the row has no valid
    period. ``passes`` covers the rules that a row can break on its own.
    """
    cutoff = F.lit(cutoff_date(spec.cutoff, spec.frequency)).cast("date")
    date = F.when(F.col("format_ok"), period_date(F.col("periods"), spec.frequency))
    measure_missing, measure_bad = _measure_failures(spec)
    rows = flagged_rows(landing, spec).withColumn("date", date)
    rows = rows.where(~F.col("dim_ok") | ~F.col("format_ok") | (F.col("date") >= cutoff))
    passes = F.col("dim_ok") & F.col("format_ok") & ~measure_missing & ~F.coalesce(measure_bad, F.lit(False))
    return rows.withColumns({"block": block_of(_ordinal(spec)), "passes": passes})


def _ordinal(spec: SeriesSpec, date: str = "date") -> Column:
    return (month_ordinal if spec.frequency == "monthly" else quarter_ordinal)(F.col(date))


def status_blocks(spec: SeriesSpec, metadata: PeriodMetadata) -> DataFrame:
    """Statuses of each metadata envelope, a bit per period: meta_snapshot_id, block, listed, known and provisional.

    ``known`` periods are final or provisional; others are listed with another label.
    """
    dated = metadata.statuses.withColumn("date", decode_period(F.col("status_key"), spec.frequency)).where("date is not null")
    bit = bit_of(_ordinal(spec))
    return dated.groupBy("meta_snapshot_id", block_of(_ordinal(spec)).alias("block")).agg(
        F.bit_or(bit).alias("listed"),
        F.coalesce(F.bit_or(F.when(F.col("source_status").isin(STATUS_FINAL, STATUS_PROVISIONAL), bit)), F.lit(0)).alias("known"),
        F.coalesce(F.bit_or(F.when(F.col("source_status") == STATUS_PROVISIONAL, bit)), F.lit(0)).alias("provisional"),
    )


def judged_envelopes(landing: Landing, spec: SeriesSpec, metadata: PeriodMetadata | None = None) -> DataFrame:
    """Whether the rows of each region in an envelope pass all rules, without moving the rows.

    Rows are counted as bits, a row per 64 periods and 64 positions: copies of a
    row set the same bits, and a period is repeated where more positions than
    periods are set. Output: snapshot_id, region_code, retrieved_at, ``rule``
    (null where no row fails) and ``kept`` (rows would enter staging), in one row
    or more per envelope and region. Unreadable envelopes are absent.
    """
    keys = ["snapshot_id", "region_code", "block"]
    reaches_duplicate = F.col("dim_ok") & F.col("format_ok")
    judged = (
        current_rows(landing, spec)
        .groupBy(*keys, block_of(F.col("position")).alias("position_block"))
        .agg(
            F.bool_and("passes").alias("passes"),
            F.bit_or(F.when(reaches_duplicate, bit_of(_ordinal(spec)))).alias("periods"),
            F.bit_or(F.when(reaches_duplicate, bit_of(F.col("position")))).alias("positions"),
        )
        .groupBy(*keys)
        .agg(
            F.bool_and("passes").alias("passes"),
            F.coalesce(F.bit_or("periods"), F.lit(0)).alias("periods"),
            F.sum(F.bit_count("positions")).alias("positions"),
        )
    )
    passes = F.col("passes") & (F.col("positions") == F.bit_count("periods"))
    if spec.uses_status:
        metadata = metadata or period_metadata(landing)
    env = observation_envelopes(landing, spec, metadata).where("envelope_ok")
    if spec.uses_status:
        judged = judged.join(env.where("meta_snapshot_id is not null"), "snapshot_id")
        judged = judged.join(status_blocks(spec, metadata), ["meta_snapshot_id", "block"], "left")
        unknown = F.col("periods").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0))))
        passes = passes & (unknown == 0)
    else:
        judged = judged.join(env, "snapshot_id")
    return judged.select(
        "snapshot_id",
        "region_code",
        "retrieved_at",
        F.when(~F.coalesce(passes, F.lit(False)), "any").alias("rule"),
        (F.col("periods") != 0).alias("kept"),
    )


def of_likely_envelopes(rows: DataFrame, suppliers: DataFrame, places: int = 2**22) -> DataFrame:
    """``rows`` without most rows of other envelopes than those of ``suppliers``; no row of theirs is lost.

    Each supplier sets a bit at a place that its ID is hashed to. The bits stay
    small however many regions there are, so rows are dropped before they move.
    """
    place = F.pmod(F.xxhash64("snapshot_id"), F.lit(places))
    taken = suppliers.groupBy(block_of(place).alias("place_block")).agg(F.bit_or(bit_of(place)).alias("taken"))
    likely = rows.join(F.broadcast(taken), block_of(place) == F.col("place_block"))
    return likely.where(F.col("taken").bitwiseAND(bit_of(place)) != 0).drop("place_block", "taken")


def supplied_rows(landing: Landing, spec: SeriesSpec, suppliers: DataFrame, parts: int | None = None) -> DataFrame:
    """The kept rows of ``suppliers``, copies removed: envelopes that pass, each with its region.

    ``suppliers`` has snapshot_id, region_code, table_id and retrieved_at, and
    for series with a status a row per block with its ``provisional`` periods.
    With ``parts``, rows are dealt out by region into so many parts and stay there.
    """
    keys = ["snapshot_id", "region_code", *(["block"] if spec.uses_status else [])]
    rows = of_likely_envelopes(current_rows(landing, spec).where("passes"), suppliers)
    if parts:
        # Rows that come to a join straight from a shuffle into few parts would be dealt out again.
        rows = distinct_rows(rows.repartition(parts, "region_code"))
    rows = rows.join(suppliers, keys)
    status = F.lit(None).cast("string")
    if spec.uses_status:
        provisional = F.col("provisional").bitwiseAND(bit_of(_ordinal(spec))) != 0
        status = F.when(provisional, STATUS_PROVISIONAL).otherwise(STATUS_FINAL)
    measures = [m.raw for m in spec.measures]
    # With all keys of the join among their columns, copies are removed where the join has put them.
    columns = ["snapshot_id", "position", "region_code", "periods", *measures, "table_id", "retrieved_at", "date", "block"]
    return distinct_rows(rows.select(*columns, status.alias("source_status"))).drop("block")


def basic_rows(landing: Landing, spec: SeriesSpec, env: DataFrame) -> DataFrame:
    """Every distinct row with its envelope of ``env`` and the first rule it breaks before the status rules.

    Adds ``date``, ``post_cutoff``, ``repeated`` and ``basic_rule``, as in ``evaluate_rows``.
    """
    # Envelopes are dealt out once; removing copies, finding repeated periods and
    # joining the envelopes all happen where their rows then are.
    flagged = flagged_rows(landing, spec).repartition("snapshot_id")
    cutoff = F.lit(cutoff_date(spec.cutoff, spec.frequency)).cast("date")
    date = F.when(F.col("format_ok"), period_date(F.col("periods"), spec.frequency))
    post_cutoff = F.coalesce(date >= cutoff, F.lit(False))
    reaches_duplicate = F.col("dim_ok") & F.col("format_ok") & post_cutoff
    rows = distinct_rows(flagged).select(
        "*",
        date.alias("date"),
        post_cutoff.alias("post_cutoff"),
        F.when(reaches_duplicate, F.col("periods")).alias("dup_key"),
    )

    # First and last position per (envelope, region, period) among rows that
    # reach the duplicate rule. One envelope holds one retrieval of one region,
    # so a window partition is bounded by the periods a source publishes.
    span = Window.partitionBy("snapshot_id", "region_code", "dup_key")
    rows = rows.select(
        "*",
        F.when(F.col("dup_key").isNotNull(), F.min("position").over(span)).alias("first_position"),
        F.when(F.col("dup_key").isNotNull(), F.max("position").over(span)).alias("last_position"),
    )
    duplicate = F.coalesce(F.col("first_position") < F.col("position"), F.lit(False))
    repeated = F.coalesce(F.col("first_position") < F.col("last_position"), F.lit(False))

    rows = rows.join(env, "snapshot_id", "left")
    envelope_ok = F.coalesce(F.col("envelope_ok"), F.lit(False))

    measure_missing, measure_bad = _measure_failures(spec)
    basic_rule = (
        F.when(~envelope_ok, "envelope")
        .when(~F.col("dim_ok"), "dimension")
        .when(F.col("period_missing"), "period_missing")
        .when(~F.col("format_ok"), "period_format")
        .when(~F.col("post_cutoff"), F.lit(None))
        .when(duplicate, "duplicate_period")
        .when(measure_missing, "measure_missing")
        .when(measure_bad, "measure_range")
    )
    return rows.select(
        *[c for c in rows.columns if c != "envelope_ok"],
        envelope_ok.alias("envelope_ok"),
        basic_rule.alias("basic_rule"),
        repeated.alias("repeated"),
    )


def evaluate_rows(landing: Landing, spec: SeriesSpec, metadata: PeriodMetadata | None = None) -> DataFrame:
    """Every distinct row of the series' table with its first failing rule.

    Columns: the row's keys, period code and measures, ``table_id``,
    ``retrieved_at`` and ``envelope_ok`` of
    its envelope, ``date`` (decoded period), ``post_cutoff``, ``repeated``
    (its period occurs more than once among rows that reach the duplicate
    rule), ``basic_rule`` (first failure ignoring period metadata and status),
    ``rule`` (first failure of all rules), ``kept`` (passes and is not before
    the cutoff) and ``source_status`` (the metadata label, if known).
    """
    if spec.uses_status:
        metadata = metadata or period_metadata(landing)
    rows = basic_rows(landing, spec, observation_envelopes(landing, spec, metadata))
    if spec.uses_status:
        # Only rows that reach the status rules look their period up.
        reaches_status = F.col("basic_rule").isNull() & F.col("post_cutoff") & F.col("meta_snapshot_id").isNotNull()
        rows = rows.withColumn("block", F.when(reaches_status, block_of(_ordinal(spec)))).join(
            status_blocks(spec, metadata), ["meta_snapshot_id", "block"], "left"
        )

        def among(periods: str) -> Column:
            return F.coalesce(F.col(periods).bitwiseAND(bit_of(_ordinal(spec))) != 0, F.lit(False))

        label = F.when(among("provisional"), STATUS_PROVISIONAL).when(among("known"), STATUS_FINAL)
        rows = rows.withColumn("source_status", label)
        rule = (
            F.when(~F.col("envelope_ok") | F.col("meta_snapshot_id").isNull(), "envelope")
            .when(F.col("basic_rule").isNotNull(), F.col("basic_rule"))
            .when(~F.col("post_cutoff"), F.lit(None))
            .when(~among("listed"), "status_missing")
            .when(~among("known"), "status_unknown")
        )
    else:
        rows = rows.withColumn("source_status", F.lit(None).cast("string"))
        rule = F.col("basic_rule")

    rows = rows.withColumn("rule", rule).withColumn(
        "kept", F.col("rule").isNull() & F.col("post_cutoff")
    )
    return rows.select(
        "snapshot_id",
        "position",
        "region_code",
        "periods",
        *[m.raw for m in spec.measures],
        "table_id",
        "retrieved_at",
        "envelope_ok",
        "date",
        "post_cutoff",
        "repeated",
        "basic_rule",
        "rule",
        "kept",
        "source_status",
    )


def rejected_rows_for(landing: Landing, spec: SeriesSpec, evaluated: DataFrame | None = None) -> DataFrame:
    """Failing rows of one series with their first failed rule."""
    evaluated = evaluated if evaluated is not None else evaluate_rows(landing, spec)
    return evaluated.where(F.col("rule").isNotNull()).select(
        F.lit(spec.row_table).alias("source_table"),
        "snapshot_id",
        "position",
        "region_code",
        "periods",
        "rule",
    )


def rejected_rows(landing: Landing, evaluated: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every landed observation row that breaks a rule, over the four tables."""
    evaluated = evaluated or {}
    parts = [rejected_rows_for(landing, s, evaluated.get(s.name)) for s in SERIES]
    return reduce(DataFrame.unionByName, parts)
