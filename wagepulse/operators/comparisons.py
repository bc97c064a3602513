"""Comparisons across regions and over time: spread, gaps to the national total, losses, vacancy rate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.formulas import vacancy_rate as rate
from wagepulse.functions.numeric import round_half_away, safe_divide
from wagepulse.functions.periods import month_ordinal, quarter_ordinal
from wagepulse.spec import NATIONAL_TOTAL


def vacancy_rate(vacancies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Open vacancies as a percentage of open vacancies plus filled jobs, 2 decimals.

    One row per region and quarter that both series hold; the two are retrieved
    apart, so one can be a quarter ahead. Null where both are zero.
    """
    filled = jobs.select("region_code", "quarter_end", "filled_jobs_thousands")
    share = rate(F.col("unfilled_vacancies_thousands"), F.col("filled_jobs_thousands"))
    return vacancies.join(filled, ["region_code", "quarter_end"]).select(
        "region_code",
        "quarter_end",
        "unfilled_vacancies_thousands",
        "filled_jobs_thousands",
        round_half_away(share, 2).alias("vacancy_rate_pct"),
        "is_provisional",
    )


def beveridge_curve(vacancies: DataFrame, jobs: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Vacancy rate beside unemployment rate, per region and quarter, and how both moved over a year.

    ``unemployment`` counts with the quarter's final month; quarters that lack
    a series are left out. Both rates up (``outward``) means that people and
    jobs match worse; one up and one down is a ``tighter`` or ``looser`` market.
    """
    final_month = unemployment.select("region_code", F.col("period").alias("final_month"), "unemployment_rate_pct")
    quarters = vacancy_rate(vacancies, jobs).withColumn("final_month", F.trunc("quarter_end", "month")).join(final_month, ["region_code", "final_month"])
    year_before = Window.partitionBy("region_code").orderBy(quarter_ordinal(F.col("quarter_end"))).rangeBetween(-4, -4)

    def change(rate: str) -> F.Column:
        return round_half_away(F.col(rate) - F.first(rate).over(year_before), 2)

    up, more_jobless = F.col("vacancy_change_pp") > 0, F.col("unemployment_change_pp") > 0
    movement = (
        F.when(F.col("vacancy_change_pp").isNull() | F.col("unemployment_change_pp").isNull(), F.lit(None))
        .when((F.col("vacancy_change_pp") == 0) | (F.col("unemployment_change_pp") == 0), "mixed")
        .when(up & more_jobless, "outward")
        .when(up, "tighter")
        .when(more_jobless, "looser")
        .otherwise("inward")
    )
    return (
        quarters.withColumns({"vacancy_change_pp": change("vacancy_rate_pct"), "unemployment_change_pp": change("unemployment_rate_pct")})
        .withColumn("movement", movement)
        .select(
            "region_code",
            "quarter_end",
            "vacancy_rate_pct",
            "unemployment_rate_pct",
            "vacancy_change_pp",
            "unemployment_change_pp",
            "movement",
            "is_provisional",
        )
    )


def regional_real_wage_dispersion(wages_prices: DataFrame) -> DataFrame:
    """Per month, the spread of real wage growth over the regions, the national total left out.

    Quartiles are exact, interpolated between the two nearest regions.
    """
    growth = F.col("real_wage_growth_pct")
    spread = (
        wages_prices.where((F.col("region_code") != NATIONAL_TOTAL) & growth.isNotNull())
        .groupBy("period")
        .agg(
            F.count("*").alias("regions"),
            F.percentile(growth, F.array(*map(F.lit, (0.0, 0.25, 0.5, 0.75, 1.0)))).alias("at"),
        )
    )
    names = ("min_pct", "q1_pct", "median_pct", "q3_pct", "max_pct")
    return spread.select("period", "regions", *[F.col("at")[i].alias(name) for i, name in enumerate(names)])


def regional_comparison(labour: DataFrame, wages_prices: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Each region beside the national total: level, rank and change over twelve months.

    One row per measure, period and region with a value. Changes compare with
    exactly twelve months earlier and are null without that month.
    """
    sources = (
        (labour, "period", "unemployment_rate_pct"),
        (wages_prices, "period", "real_wage_growth_pct"),
        (vacancies, "quarter_end", "vacancies_per_100_unemployed"),
    )
    values = reduce(
        DataFrame.unionByName,
        [
            df.where(F.col(name).isNotNull()).select(
                F.lit(name).alias("measure"), F.col(date).alias("period"), "region_code", F.col(name).alias("value")
            )
            for df, date, name in sources
        ],
    )
    year_before = Window.partitionBy("measure", "region_code").orderBy(month_ordinal(F.col("period"))).rangeBetween(-12, -12)
    values = values.withColumn("year_change", F.col("value") - F.first("value").over(year_before))
    national = values.where(F.col("region_code") == NATIONAL_TOTAL).select(
        "measure", "period", F.col("value").alias("national_value"), F.col("year_change").alias("national_year_change")
    )
    peers = Window.partitionBy("measure", "period")
    return (
        values.where(F.col("region_code") != NATIONAL_TOTAL)
        .withColumn("regions", F.count("*").over(peers))
        .withColumn("rank", F.rank().over(peers.orderBy(F.desc("value"))).cast("bigint"))
        .join(national, ["measure", "period"], "left")
        .select(
            "measure",
            "period",
            "region_code",
            "value",
            "national_value",
            (F.col("value") - F.col("national_value")).alias("gap"),
            "year_change",
            "national_year_change",
            (F.signum("year_change") == F.signum("national_year_change")).alias("same_direction"),
            "regions",
            "rank",
        )
    )


def purchasing_power_losses(wages: DataFrame, cpi: DataFrame) -> DataFrame:
    """Every spell in which a region's real wage lay below its earlier peak.

    The real wage is the wage index over the price index, for months that both
    series hold. A missing month neither ends a spell nor counts in it.
    ``recovered_period`` is null while the loss lasts.
    """
    prices = cpi.select("region_code", "period", "cpi_index_2025", F.col("is_provisional").alias("price_provisional"))
    real_wage = safe_divide(F.col("hourly_cao_wage_index_2020"), F.col("cpi_index_2025")) * 100
    months = wages.join(prices, ["region_code", "period"]).select(
        "region_code",
        "period",
        round_half_away(real_wage, 4).alias("real_wage"),
        (F.col("is_provisional") | F.col("price_provisional")).alias("provisional"),
    )
    in_order = Window.partitionBy("region_code").orderBy("period")
    earlier_peak = F.max("real_wage").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    months = months.withColumn("below", F.coalesce(F.col("real_wage") < earlier_peak, F.lit(False)))
    # Every month at or above all earlier ones opens a spell; the months below it follow.
    spells = (
        months.withColumn("spell", F.count_if(~F.col("below")).over(in_order))
        .groupBy("region_code", "spell")
        .agg(
            F.min("period").alias("peak_period"),
            F.max("real_wage").alias("peak_real_wage"),
            F.min(F.struct("real_wage", "period")).alias("trough"),
            F.count_if("below").alias("months_below"),
            F.bool_or("provisional").alias("includes_provisional"),
        )
        .withColumn("recovered_period", F.lead("peak_period").over(Window.partitionBy("region_code").orderBy("spell")))
    )
    return spells.where("months_below > 0").select(
        "region_code",
        "peak_period",
        "peak_real_wage",
        F.col("trough.period").alias("trough_period"),
        F.col("trough.real_wage").alias("trough_real_wage"),
        ((1 - F.col("trough.real_wage") / F.col("peak_real_wage")) * 100).alias("loss_pct"),
        "months_below",
        "recovered_period",
        "includes_provisional",
    )
