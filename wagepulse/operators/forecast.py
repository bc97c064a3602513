"""Short-term forecasts of the unemployment rate, with ranges learnt from each region's past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.periods import month_ordinal

MONTHS_AHEAD = 6


def unemployment_forecast(unemployment: DataFrame, earlier_origins: int = 6, least_history: int = 36) -> DataFrame:
    """Each region's rate for the six months after its latest month, and after earlier origins half a year apart.

    The forecast repeats the origin's rate: in back tests, carrying on the trend of
    the last 1, 3, 6 or 12 months made errors larger. Its range covers the middle 80% of the changes
    that the region saw over as many months up to the origin. Origins need
    ``least_history`` months. ``actual_pct`` shows how a forecast held.
    """
    rates = unemployment.select("region_code", "period", F.col("unemployment_rate_pct").alias("rate"), month_ordinal(F.col("period")).alias("month"))
    by_month = Window.partitionBy("region_code").orderBy("month")
    ahead = F.array(*[F.struct(F.lit(h).alias("ahead"), F.first("rate").over(by_month.rangeBetween(h, h)).alias("later")) for h in range(1, MONTHS_AHEAD + 1)])
    rates = rates.withColumns({
        "ahead": ahead,
        "known": F.count("*").over(by_month.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "latest": F.max("month").over(Window.partitionBy("region_code")),
    })
    back = F.col("latest") - F.col("month")
    is_origin = (back % 6 == 0) & (back <= 6 * earlier_origins) & (F.col("known") >= least_history)
    steps = rates.select("region_code", "period", "month", "rate", is_origin.alias("is_origin"), F.inline("ahead"))
    origins = steps.where("is_origin").select("region_code", "ahead", F.col("period").alias("origin"), F.col("month").alias("origin_month"), F.col("rate").alias("forecast"), F.col("later").alias("actual"))

    past = steps.where("later is not null").select("region_code", "ahead", (F.col("month") + F.col("ahead")).alias("seen_month"), (F.col("later") - F.col("rate")).alias("change"))
    seen = F.when(F.col("seen_month") <= F.col("origin_month"), F.col("change"))
    ranges = (
        origins.join(past, ["region_code", "ahead"], "left")
        .groupBy("region_code", "ahead", "origin", "forecast", "actual")
        .agg(F.percentile(seen, F.array(F.lit(0.1), F.lit(0.9))).alias("change"))
    )

    def bound(at: int, nearest) -> F.Column:
        moved = F.round(F.col("forecast") + F.coalesce(F.col("change")[at], F.lit(0.0)), 2)
        return F.greatest(F.lit(0.0), F.least(F.lit(100.0), nearest("forecast", moved)))

    return ranges.select(
        "region_code",
        "origin",
        F.add_months("origin", F.col("ahead")).alias("period"),
        F.col("forecast").alias("forecast_pct"),
        bound(0, F.least).alias("low_pct"),
        bound(1, F.greatest).alias("high_pct"),
        F.col("actual").alias("actual_pct"),
    )
