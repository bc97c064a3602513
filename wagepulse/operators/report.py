"""Report measures and labels, as table operators per region.

A report's filter context becomes explicit arguments (years, direction);
every measure is an aggregate per region.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.numeric import safe_divide
from wagepulse.functions.periods import month_label

NOT_AVAILABLE = "not available"
NO_DATA = "No data for this selection"
CPI_ONLY = "CPI only for this selection"
SEP = " · "
ALL_DIRECTIONS = "All"


def headline_measures(kpis: DataFrame) -> DataFrame:
    """Latest rates as fractions (8.3 becomes 0.083); counts and tightness as stored."""
    return kpis.select(
        "region_code",
        (F.col("unemployment_rate_pct") / 100).alias("latest_unemployment_rate"),
        F.col("unemployed_thousands").alias("latest_unemployed_thousands"),
        F.col("vacancies_per_100_unemployed").alias("latest_vacancies_per_100_unemployed"),
        F.col("unfilled_vacancies_thousands").alias("latest_unfilled_vacancies_thousands"),
        (F.col("hourly_cao_wage_yoy_pct") / 100).alias("latest_nominal_wage_growth"),
        (F.col("cpi_inflation_yoy_pct") / 100).alias("latest_cpi_inflation"),
        (F.col("real_wage_growth_pct") / 100).alias("latest_real_wage_growth"),
    )


def headline_labels(kpis: DataFrame) -> DataFrame:
    """Period labels, status labels, latest direction and a combined report note."""

    def text(col: str) -> F.Column:
        return F.coalesce(F.col(col), F.lit(NOT_AVAILABLE))

    labelled = kpis.select(
        "region_code",
        F.coalesce(month_label(F.col("unemployment_period")), F.lit(NOT_AVAILABLE)).alias("unemployment_period_label"),
        F.coalesce(month_label(F.col("vacancy_period")), F.lit(NOT_AVAILABLE)).alias("vacancy_period_label"),
        F.coalesce(month_label(F.col("wage_price_period")), F.lit(NOT_AVAILABLE)).alias("wage_price_period_label"),
        text("vacancy_status").alias("vacancy_status_text"),
        text("wage_status").alias("wage_status_text"),
        text("cpi_status").alias("cpi_status_text"),
        text("tightness_direction_qoq").alias("latest_tightness_direction"),
    )
    labelled = labelled.withColumn(
        "vacancy_status_label",
        F.concat(F.lit("Vacancies: "), F.col("vacancy_status_text"), F.lit(SEP), F.col("vacancy_period_label")),
    ).withColumn(
        "wage_price_status_label",
        F.concat(
            F.lit("Wages: "), F.col("wage_status_text"), F.lit(SEP + "CPI: "), F.col("cpi_status_text"),
            F.lit(SEP), F.col("wage_price_period_label"),
        ),
    )
    return labelled.select(
        "region_code",
        "unemployment_period_label",
        "vacancy_period_label",
        "wage_price_period_label",
        "vacancy_status_label",
        "wage_price_status_label",
        "latest_tightness_direction",
        F.concat(
            F.lit("Unemployment "), F.col("unemployment_period_label"), F.lit(" | "),
            F.col("vacancy_status_label"), F.lit(" | "), F.col("wage_price_status_label"),
        ).alias("report_status_note"),
    )


def real_wage_direction(monthly_trends: DataFrame) -> DataFrame:
    """Adds Non-negative (zero included) or Negative; null growth stays unclassified."""
    growth = F.col("real_wage_growth_pct")
    return monthly_trends.withColumn(
        "real_wage_direction",
        F.when(growth.isNull(), F.lit(None)).when(growth >= 0, "Non-negative").otherwise("Negative"),
    )


def calendar_labels(calendar: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Year labels for calendar months and sortable quarter labels (2022 Q1)."""
    years = calendar.select(
        "region_code",
        F.lit("year").alias("label_kind"),
        "month_start",
        F.col("calendar_year").cast("string").alias("label"),
        F.col("month_start").alias("sort_date"),
    )
    quarters = quarterly.select(
        "region_code",
        F.lit("quarter").alias("label_kind"),
        F.col("quarter_end").alias("month_start"),
        F.concat(F.year("quarter_end").cast("string"), F.lit(" Q"), F.quarter("quarter_end").cast("string")).alias(
            "label"
        ),
        F.col("quarter_end").alias("sort_date"),
    )
    return years.unionByName(quarters)


def apply_selection(
    monthly_directions: DataFrame, quarterly: DataFrame, years: list[int], direction: str | None
) -> DataFrame:
    """Monthly rows of the selected years and direction, quarterly rows of the selected years.

    The direction never filters quarterly rows; headline values are untouched.
    """
    monthly = monthly_directions.where(F.col("calendar_year").isin(*years))
    if direction is not None:
        monthly = monthly.where(F.col("real_wage_direction") == direction)
    q = quarterly.where(F.year("quarter_end").isin(*years))
    return monthly.select(
        F.lit("monthly_trends").alias("table_name"),
        "region_code",
        "period",
        F.col("real_wage_growth_pct").alias("measure"),
    ).unionByName(
        q.select(
            F.lit("quarterly_tightness").alias("table_name"),
            "region_code",
            F.col("quarter_end").alias("period"),
            F.col("vacancies_per_100_unemployed").alias("measure"),
        )
    )


def monthly_measures(monthly_trends: DataFrame) -> DataFrame:
    """Means per region over non-null monthly values; rates as fractions."""
    return monthly_trends.groupBy("region_code").agg(
        (F.avg("unemployment_rate_pct") / 100).alias("unemployment_rate"),
        F.avg("unemployed_thousands").alias("unemployed_thousands"),
        (F.avg("hourly_cao_wage_yoy_pct") / 100).alias("nominal_wage_growth"),
        (F.avg("cpi_inflation_yoy_pct") / 100).alias("cpi_inflation"),
        (F.avg("real_wage_growth_pct") / 100).alias("real_wage_growth"),
    )


def quarterly_measures(quarterly: DataFrame) -> DataFrame:
    """Mean of quarterly ratios (not a pooled ratio), mean vacancies, mean change."""
    return quarterly.groupBy("region_code").agg(
        F.avg("vacancies_per_100_unemployed").alias("vacancies_per_100_unemployed"),
        F.avg("unfilled_vacancies_thousands").alias("unfilled_vacancies_thousands"),
        F.avg("tightness_change_qoq").alias("tightness_change_qoq"),
    )


def measures_by_selection(monthly_directions: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Monthly and quarterly measures for every selection that a report offers.

    One row per region, unbroken range of its calendar years, and direction
    (All, Non-negative or Negative). ``share`` is the direction's part of the
    range's months that have one. Rows are first reduced to sums and counts per
    year and direction; a range adds up its years, so the work after the first
    step depends on the number of years, not of rows.
    """
    monthly = {
        "unemployment_rate": F.col("unemployment_rate_pct") / 100,
        "unemployed_thousands": F.col("unemployed_thousands"),
        "nominal_wage_growth": F.col("hourly_cao_wage_yoy_pct") / 100,
        "cpi_inflation": F.col("cpi_inflation_yoy_pct") / 100,
        "real_wage_growth": F.col("real_wage_growth_pct") / 100,
    }
    per_quarter = ["vacancies_per_100_unemployed", "unfilled_vacancies_thousands", "tightness_change_qoq"]

    def totals(values: dict[str, F.Column]) -> list[F.Column]:
        return [part for name, value in values.items() for part in (F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n"))]

    # Every row is offered to each direction, so that selections without rows are listed too.
    direction = F.col("real_wage_direction")
    selected = F.coalesce((F.col("direction") == ALL_DIRECTIONS) | (F.col("direction") == direction), F.lit(False))
    years = (
        monthly_directions.withColumn("direction", F.explode(F.array(*map(F.lit, (ALL_DIRECTIONS, "Non-negative", "Negative")))))
        .groupBy("region_code", F.col("calendar_year").cast("bigint").alias("year"), "direction")
        .agg(
            F.count_if(selected).alias("months"),
            F.count(direction).alias("with_direction"),
            *totals({name: F.when(selected, value) for name, value in monthly.items()}),
        )
    )
    quarters = quarterly.groupBy("region_code", F.year("quarter_end").cast("bigint").alias("year")).agg(
        F.count("*").alias("quarters"), *totals({name: F.col(name) for name in per_quarter})
    )
    listed = F.collect_set("year").over(Window.partitionBy("region_code"))
    ranges = (
        years.join(quarters, ["region_code", "year"], "left")
        .withColumn("years", listed)
        .withColumn("first_year", F.explode(F.filter("years", lambda y: y <= F.col("year"))))
        .withColumn("last_year", F.explode(F.filter("years", lambda y: y >= F.col("year"))))
    )
    added = [c for c in ranges.columns if c not in ("region_code", "year", "years", "direction", "first_year", "last_year")]
    ranges = ranges.groupBy("region_code", "first_year", "last_year", "direction").agg(*[F.sum(c).alias(c) for c in added])

    def mean(name: str) -> F.Column:
        return safe_divide(F.col(f"{name}_sum"), F.col(f"{name}_n")).alias(name)

    return ranges.select(
        "region_code",
        "first_year",
        "last_year",
        "direction",
        "months",
        F.when(F.col("direction") != ALL_DIRECTIONS, safe_divide(F.col("months"), F.col("with_direction"))).alias("share"),
        *map(mean, monthly),
        F.coalesce("quarters", F.lit(0)).alias("quarters"),
        *map(mean, per_quarter),
    )


def real_wage_outcomes(monthly_directions: DataFrame) -> DataFrame:
    """Months per region and direction, with the direction's share of months with data."""
    counts = (
        monthly_directions.where(F.col("real_wage_direction").isNotNull())
        .groupBy("region_code", "real_wage_direction")
        .agg(F.count(F.lit(1)).alias("months"))
    )
    # At most two rows per region, so this window partition is tiny.
    total = F.sum("months").over(Window.partitionBy("region_code"))
    return counts.select("region_code", "real_wage_direction", "months", (F.col("months") / total).alias("share"))


def coverage_notes(monthly_trends: DataFrame) -> DataFrame:
    """Coverage subtitles per region, with start months derived from the data."""
    stats = monthly_trends.groupBy("region_code").agg(
        F.count("hourly_cao_wage_yoy_pct").alias("w"),
        F.count("cpi_inflation_yoy_pct").alias("c"),
        F.count("real_wage_growth_pct").alias("r"),
        F.min(F.when(F.col("real_wage_growth_pct").isNotNull(), F.col("period"))).alias("first_real"),
        F.min(F.when(F.col("cpi_inflation_yoy_pct").isNotNull(), F.col("period"))).alias("first_cpi"),
        F.min(F.when(F.col("hourly_cao_wage_yoy_pct").isNotNull(), F.col("period"))).alias("first_wage"),
    )
    real_note = F.when(F.col("r") == 0, F.lit(NO_DATA)).otherwise(
        F.concat(F.lit("Coverage: "), month_label(F.col("first_real")), F.lit(" onward" + SEP + "Months with available data only"))
    )
    wage_note = (
        F.when(F.col("w") + F.col("c") + F.col("r") == 0, F.lit(NO_DATA))
        .when(F.col("w") + F.col("r") == 0, F.lit(CPI_ONLY))
        .otherwise(
            F.concat(
                F.lit("Coverage: CPI from "), month_label(F.col("first_cpi")),
                F.lit(SEP + "Wage growth from "), month_label(F.col("first_wage")),
            )
        )
    )
    return stats.select("region_code", real_note.alias("real_wage_note"), wage_note.alias("wage_inflation_note"))


def series_findings(monthly_trends: DataFrame, quarterly: DataFrame) -> DataFrame:
    """First, peak (ties to the earliest date) and latest value of three measures per region."""
    long = reduce(
        DataFrame.unionByName,
        [
            monthly_trends.select(
                "region_code", F.lit("unemployment_rate_pct").alias("measure"),
                F.col("period").alias("d"), F.col("unemployment_rate_pct").alias("v"),
            ),
            monthly_trends.select(
                "region_code", F.lit("real_wage_growth_pct").alias("measure"),
                F.col("period").alias("d"), F.col("real_wage_growth_pct").alias("v"),
            ),
            quarterly.select(
                "region_code", F.lit("vacancies_per_100_unemployed").alias("measure"),
                F.col("quarter_end").alias("d"), F.col("vacancies_per_100_unemployed").alias("v"),
            ),
        ],
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    found = long.groupBy("region_code", "measure").agg(
        F.min_by(F.struct("d", "v"), F.col("d")).alias("first"),
        # Highest value; among equal values the earliest date wins.
        F.max_by(F.struct("d", "v"), F.struct(F.col("v"), -F.unix_date("d"))).alias("peak"),
        F.max_by(F.struct("d", "v"), F.col("d")).alias("latest"),
    )
    return found.select(
        "region_code",
        "measure",
        F.col("first.d").alias("first_period"),
        F.col("first.v").alias("first_value"),
        F.col("peak.d").alias("peak_period"),
        F.col("peak.v").alias("peak_value"),
        F.col("latest.d").alias("latest_period"),
        F.col("latest.v").alias("latest_value"),
    )
