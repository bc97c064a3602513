"""Turning points of a series: where its rises ended and its falls began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepulse.functions.periods import month_ordinal

_POINT = "struct<month: bigint, period: date, value: double>"
# The best candidate of each kind, the furthest value against it since, and what has been confirmed.
_STATE = (
    f"struct<peak: {_POINT}, low: double, trough: {_POINT}, high: double, seeks: string, "
    "found: array<struct<period: date, kind: string, value: double, confirmed_period: date>>>"
)


def _next(state: Column, point: Column, least_months: int) -> Column:
    """The state after one more value of the series."""

    def confirmed(kind: str, candidate: Column, beyond: Column) -> Column:
        sought = F.coalesce(state["seeks"] == kind, F.lit(True))
        return sought & (point["month"] - candidate["month"] >= least_months) & beyond

    is_peak = confirmed("peak", state["peak"], point["value"] < state["low"])
    is_trough = confirmed("trough", state["trough"], point["value"] > state["high"])
    turned = is_peak | is_trough

    def listed(kind: str) -> Column:
        candidate = state[kind]
        row = F.struct(candidate["period"].alias("period"), F.lit(kind).alias("kind"), candidate["value"].alias("value"), point["period"].alias("confirmed_period"))
        return F.concat(state["found"], F.array(row))

    higher, lower = turned | (point["value"] > state["peak"]["value"]), turned | (point["value"] < state["trough"]["value"])
    return F.struct(
        F.when(higher, point).otherwise(state["peak"]).alias("peak"),
        F.when(higher, point["value"]).otherwise(F.least(state["low"], point["value"])).alias("low"),
        F.when(lower, point).otherwise(state["trough"]).alias("trough"),
        F.when(lower, point["value"]).otherwise(F.greatest(state["high"], point["value"])).alias("high"),
        F.when(is_peak, "trough").when(is_trough, "peak").otherwise(state["seeks"]).alias("seeks"),
        F.when(is_peak, listed("peak")).when(is_trough, listed("trough")).otherwise(state["found"]).alias("found"),
    ).cast(_STATE)


def turning_points(series: DataFrame, least_months: int = 6) -> DataFrame:
    """Alternating peaks and troughs of every series, each phase lasting ``least_months`` or more.

    Takes region_code, measure, period and value; null values are skipped. A
    peak is the highest value since the last trough was confirmed, the earliest
    of equals. It is confirmed by the first value, at least ``least_months``
    after it, that lies below all values since the peak; troughs mirror this.
    At the start both kinds are sought. A turning point on a series' first date
    is left out, as it may have begun earlier. A series is one group, bounded by
    the number of its months.
    """
    point = F.struct(month_ordinal(F.col("period")).alias("month"), "period", F.col("value").cast("double").alias("value"))
    ordered = series.where("value is not null").groupBy("region_code", "measure").agg(F.array_sort(F.collect_list(point)).alias("points"))
    first = F.col("points")[0]
    start = F.struct(
        first.alias("peak"), first["value"].alias("low"), first.alias("trough"), first["value"].alias("high"),
        F.lit(None).alias("seeks"), F.array().alias("found"),
    ).cast(_STATE)
    turns = F.aggregate("points", start, lambda state, p: _next(state, p, least_months), lambda state: state["found"])
    found = ordered.select("region_code", "measure", first["period"].alias("first_period"), F.explode(turns).alias("turn"))
    return found.where(F.col("turn.period") > F.col("first_period")).select(
        "region_code", "measure", "turn.period", "turn.kind", "turn.value", "turn.confirmed_period"
    )
