"""Annual summaries per region and calendar year.

Means skip nulls and are summed exactly before rounding, halves away from
zero. Annual growth is the mean of the monthly year-on-year rates, not a
change of the annual index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepulse.functions.numeric import exact_mean, round_half_away


def _by_year(df: DataFrame, date: str) -> DataFrame:
    return df.withColumn("calendar_year", F.year(date).cast("bigint"))


def _any_provisional() -> F.Column:
    return F.coalesce(F.bool_or("is_provisional"), F.lit(False)).alias("includes_provisional_data")


def unemployment_annual_summary(unemployment: DataFrame) -> DataFrame:
    """Months observed, mean count and rate, lowest and highest rate."""
    return _by_year(unemployment, "period").groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_mean(F.col("unemployed_thousands"), 1).alias("avg_unemployed_thousands"),
        exact_mean(F.col("unemployment_rate_pct"), 2).alias("avg_unemployment_rate_pct"),
        F.min("unemployment_rate_pct").alias("min_unemployment_rate_pct"),
        F.max("unemployment_rate_pct").alias("max_unemployment_rate_pct"),
    )


def vacancy_annual_summary(vacancies: DataFrame) -> DataFrame:
    """Quarters observed, mean, lowest and highest vacancies, provisional flag."""
    return _by_year(vacancies, "quarter_end").groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("quarters_observed"),
        exact_mean(F.col("unfilled_vacancies_thousands"), 1).alias("avg_unfilled_vacancies_thousands"),
        F.min("unfilled_vacancies_thousands").alias("min_unfilled_vacancies_thousands"),
        F.max("unfilled_vacancies_thousands").alias("max_unfilled_vacancies_thousands"),
        _any_provisional(),
    )


def wage_annual_summary(wages: DataFrame) -> DataFrame:
    """Months, mean index, mean published growth, months lacking growth, provisional flag."""
    return _by_year(wages, "period").groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_mean(F.col("hourly_cao_wage_index_2020"), 1).alias("avg_wage_index_2020"),
        exact_mean(F.col("hourly_cao_wage_yoy_pct"), 2).alias("avg_wage_growth_yoy_pct"),
        F.count_if(F.col("hourly_cao_wage_yoy_pct").isNull()).alias("months_missing_yoy_growth"),
        _any_provisional(),
    )


def cpi_annual_summary(cpi: DataFrame) -> DataFrame:
    """Months, mean index, mean, lowest and highest inflation, provisional flag."""
    return _by_year(cpi, "period").groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_mean(F.col("cpi_index_2025"), 2).alias("avg_cpi_index_2025"),
        exact_mean(F.col("cpi_inflation_yoy_pct"), 2).alias("avg_inflation_yoy_pct"),
        round_half_away(F.min("cpi_inflation_yoy_pct"), 2).alias("min_inflation_yoy_pct"),
        round_half_away(F.max("cpi_inflation_yoy_pct"), 2).alias("max_inflation_yoy_pct"),
        _any_provisional(),
    )


def agg_wages_prices_annual(wages_prices: DataFrame) -> DataFrame:
    """Did wages beat inflation each year? Mean nominal, inflation and real growth."""
    return _by_year(wages_prices, "period").groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_mean(F.col("hourly_cao_wage_yoy_pct"), 2).alias("avg_nominal_wage_growth_pct"),
        exact_mean(F.col("cpi_inflation_yoy_pct"), 2).alias("avg_inflation_yoy_pct"),
        exact_mean(F.col("real_wage_growth_pct"), 2).alias("avg_real_wage_growth_pct"),
        F.count_if(F.col("real_wage_growth_pct") > 0).alias("months_with_positive_real_wage_growth"),
        _any_provisional(),
    )


def real_wage_annual_summary(annual: DataFrame) -> DataFrame:
    """The annual real-wage table ordered by region and year, no new arithmetic."""
    return annual.orderBy("region_code", "calendar_year")


def labour_market_annual_summary(labour_market: DataFrame) -> DataFrame:
    """Mean unemployment, rate, inflation, nominal and real growth per year."""
    return labour_market.groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("months_observed"),
        exact_mean(F.col("unemployed_thousands"), 1).alias("avg_unemployed_thousands"),
        exact_mean(F.col("unemployment_rate_pct"), 2).alias("avg_unemployment_rate_pct"),
        exact_mean(F.col("cpi_inflation_yoy_pct"), 2).alias("avg_inflation_yoy_pct"),
        exact_mean(F.col("hourly_cao_wage_yoy_pct"), 2).alias("avg_nominal_wage_growth_pct"),
        exact_mean(F.col("real_wage_growth_pct"), 2).alias("avg_real_wage_growth_pct"),
        _any_provisional(),
    )


def vacancy_tightness_annual_summary(vacancies_mart: DataFrame) -> DataFrame:
    """Quarters, mean vacancies, mean rate and mean of quarterly tightness ratios."""
    return vacancies_mart.groupBy("region_code", "calendar_year").agg(
        F.count(F.lit(1)).alias("quarters_observed"),
        exact_mean(F.col("unfilled_vacancies_thousands"), 1).alias("avg_unfilled_vacancies_thousands"),
        exact_mean(F.col("unemployment_rate_pct"), 2).alias("avg_unemployment_rate_pct"),
        exact_mean(F.col("vacancies_per_100_unemployed"), 2).alias("avg_vacancies_per_100_unemployed"),
        _any_provisional(),
    )
