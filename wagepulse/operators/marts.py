"""Marts and dashboard tables built from the staging tables.

All joins are equi-joins on (region_code, date): months are compared only
with the same month, a quarter only with its final month, and nothing is
filled forward. Windows are partitioned by region; after staging a region
holds one row per period, so a partition is bounded by the time span and
never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.functions.formulas import real_wage_growth, vacancies_per_100_unemployed
from wagepulse.functions.numeric import round_half_away, safe_divide


def _calendar_columns(date: str) -> list:
    return [
        F.year(date).cast("bigint").alias("calendar_year"),
        F.month(date).cast("bigint").alias("month_number"),
        F.quarter(date).cast("bigint").alias("calendar_quarter"),
    ]


def dim_month(unemployment: DataFrame, vacancies: DataFrame, wages: DataFrame, cpi: DataFrame) -> DataFrame:
    """Gapless monthly calendar per region.

    From the region's first unemployment month to the latest month of any of
    its four series (a quarter counts by its final month). Regions without
    unemployment rows are absent.
    """
    bounds = unemployment.groupBy("region_code").agg(
        F.min("period").alias("first_month"), F.max("period").alias("last_unemployment")
    )
    others = [
        wages.groupBy("region_code").agg(F.max("period").alias("last_wages")),
        cpi.groupBy("region_code").agg(F.max("period").alias("last_cpi")),
        vacancies.groupBy("region_code").agg(
            F.trunc(F.max("quarter_end"), "month").alias("last_vacancies")
        ),
    ]
    for other in others:
        bounds = bounds.join(other, "region_code", "left")
    last = F.greatest("last_unemployment", "last_wages", "last_cpi", "last_vacancies")
    months = bounds.select(
        "region_code",
        F.explode(F.sequence("first_month", last, F.expr("interval 1 month"))).alias("month_start"),
    )
    return months.select(
        "region_code",
        "month_start",
        F.year("month_start").cast("bigint").alias("calendar_year"),
        F.month("month_start").cast("bigint").alias("month_number"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        F.quarter("month_start").cast("bigint").alias("calendar_quarter"),
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        (F.month("month_start") % 3 == 0).alias("is_quarter_end_month"),
        F.last_day(F.make_date(F.year("month_start"), F.quarter("month_start") * 3, F.lit(1))).alias(
            "quarter_end"
        ),
    )


def fct_wages_prices(wages: DataFrame, cpi: DataFrame) -> DataFrame:
    """Monthly wage growth against inflation for the same region and month."""
    w = wages.where(F.col("hourly_cao_wage_yoy_pct").isNotNull()).select(
        "region_code",
        "period",
        F.col("source_period").alias("wage_source_period"),
        "hourly_cao_wage_index_2020",
        "hourly_cao_wage_yoy_pct",
        F.col("status").alias("wage_status"),
        F.col("is_provisional").alias("wage_provisional"),
        F.col("retrieved_at_utc").alias("wage_retrieved_at_utc"),
    )
    c = cpi.select(
        "region_code",
        "period",
        F.col("source_period").alias("cpi_source_period"),
        "cpi_index_2025",
        "cpi_inflation_yoy_pct",
        F.col("status").alias("cpi_status"),
        F.col("is_provisional").alias("cpi_provisional"),
        F.col("retrieved_at_utc").alias("cpi_retrieved_at_utc"),
    )
    n, i = F.col("hourly_cao_wage_yoy_pct"), F.col("cpi_inflation_yoy_pct")
    return w.join(c, ["region_code", "period"]).select(
        "region_code",
        "period",
        "wage_source_period",
        "cpi_source_period",
        "hourly_cao_wage_index_2020",
        "hourly_cao_wage_yoy_pct",
        "cpi_index_2025",
        "cpi_inflation_yoy_pct",
        round_half_away(real_wage_growth(n, i), 4).alias("real_wage_growth_pct"),
        round_half_away(n - i, 4).alias("nominal_minus_inflation_pp"),
        "wage_status",
        "cpi_status",
        (F.col("wage_provisional") | F.col("cpi_provisional")).alias("is_provisional"),
        "wage_retrieved_at_utc",
        "cpi_retrieved_at_utc",
    )


def fct_labour_market_periodic(
    unemployment: DataFrame, wages: DataFrame, cpi: DataFrame, wages_prices: DataFrame
) -> DataFrame:
    """One row per region and unemployment month, with wages, prices and real growth."""
    u = unemployment.select(
        "region_code",
        "period",
        F.col("source_period").alias("unemployment_source_period"),
        "unemployed_thousands",
        "unemployment_rate_pct",
    )
    w = wages.select(
        "region_code",
        "period",
        F.col("source_period").alias("wage_source_period"),
        "hourly_cao_wage_index_2020",
        "hourly_cao_wage_yoy_pct",
        F.col("is_provisional").alias("wage_provisional"),
    )
    c = cpi.select(
        "region_code",
        "period",
        F.col("source_period").alias("cpi_source_period"),
        "cpi_index_2025",
        "cpi_inflation_yoy_pct",
        F.col("is_provisional").alias("cpi_provisional"),
    )
    r = wages_prices.select("region_code", "period", "real_wage_growth_pct")
    keys = ["region_code", "period"]
    joined = u.join(w, keys, "left").join(c, keys, "left").join(r, keys, "left")
    return joined.select(
        "region_code",
        "period",
        *_calendar_columns("period"),
        "unemployment_source_period",
        "unemployed_thousands",
        "unemployment_rate_pct",
        "wage_source_period",
        "hourly_cao_wage_index_2020",
        "hourly_cao_wage_yoy_pct",
        "cpi_source_period",
        "cpi_index_2025",
        "cpi_inflation_yoy_pct",
        "real_wage_growth_pct",
        (
            F.coalesce(F.col("wage_provisional"), F.lit(False))
            | F.coalesce(F.col("cpi_provisional"), F.lit(False))
        ).alias("is_provisional"),
    )


def fct_vacancies(vacancies: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Quarterly vacancies paired with the quarter's final unemployment month.

    Adds vacancies per 100 unemployed and the change against the previous row
    of the region (not the previous calendar quarter), with a direction.
    """
    v = vacancies.select(
        "region_code",
        "quarter_end",
        F.col("source_period").alias("vacancy_source_period"),
        "unfilled_vacancies_thousands",
        "status",
        "source_status",
        "is_provisional",
        F.col("retrieved_at_utc").alias("vacancy_retrieved_at_utc"),
        F.trunc("quarter_end", "month").alias("unemployment_period"),
    )
    u = unemployment.select(
        "region_code",
        F.col("period").alias("unemployment_period"),
        F.col("source_period").alias("unemployment_source_period"),
        "unemployed_thousands",
        "unemployment_rate_pct",
        F.col("retrieved_at_utc").alias("unemployment_retrieved_at_utc"),
    )
    joined = v.join(u, ["region_code", "unemployment_period"], "left").withColumn(
        "vacancies_per_100_unemployed",
        vacancies_per_100_unemployed(F.col("unfilled_vacancies_thousands"), F.col("unemployed_thousands")),
    )
    w = Window.partitionBy("region_code").orderBy("quarter_end")
    prev_v = F.lag("unfilled_vacancies_thousands").over(w)
    prev_ratio = F.lag("vacancies_per_100_unemployed").over(w)
    ratio = F.col("vacancies_per_100_unemployed")
    joined = joined.select(
        "*",
        round_half_away((safe_divide(F.col("unfilled_vacancies_thousands"), prev_v) - 1) * 100, 2).alias(
            "vacancy_growth_qoq_pct"
        ),
        round_half_away(ratio - prev_ratio, 2).alias("tightness_change_qoq"),
        F.when(prev_ratio.isNull(), "not_available")
        .when(ratio > prev_ratio, "tighter")
        .when(ratio < prev_ratio, "looser")
        .otherwise("unchanged")
        .alias("tightness_direction_qoq"),
    )
    return joined.select(
        "region_code",
        "quarter_end",
        F.year("quarter_end").cast("bigint").alias("calendar_year"),
        F.quarter("quarter_end").cast("bigint").alias("calendar_quarter"),
        "vacancy_source_period",
        "unfilled_vacancies_thousands",
        F.when(F.col("unemployment_source_period").isNotNull(), F.col("unemployment_period")).alias(
            "unemployment_period"
        ),
        "unemployment_source_period",
        "unemployed_thousands",
        "unemployment_rate_pct",
        "vacancies_per_100_unemployed",
        "status",
        "source_status",
        "is_provisional",
        "vacancy_retrieved_at_utc",
        "unemployment_retrieved_at_utc",
        "vacancy_growth_qoq_pct",
        "tightness_change_qoq",
        "tightness_direction_qoq",
    )


def latest_per_region(df: DataFrame, date: str, columns: list[str]) -> DataFrame:
    """The newest row of each region, chosen by ``date``; combined map-side."""
    latest = df.groupBy("region_code").agg(
        F.max_by(F.struct(date, *columns), F.col(date)).alias("latest")
    )
    return latest.where(F.col("latest").isNotNull()).select("region_code", "latest.*")


def dashboard_kpis(labour_market: DataFrame, vacancies_mart: DataFrame, wages_prices: DataFrame) -> DataFrame:
    """Headline row per region: latest values of each table, each with its own period."""
    u = latest_per_region(
        labour_market, "period", ["unemployment_rate_pct", "unemployed_thousands"]
    ).withColumnRenamed("period", "unemployment_period")
    v = latest_per_region(
        vacancies_mart,
        "quarter_end",
        [
            "unfilled_vacancies_thousands",
            "vacancies_per_100_unemployed",
            "tightness_direction_qoq",
            "status",
            "is_provisional",
        ],
    ).select(
        "region_code",
        F.col("quarter_end").alias("vacancy_period"),
        "unfilled_vacancies_thousands",
        "vacancies_per_100_unemployed",
        "tightness_direction_qoq",
        F.col("status").alias("vacancy_status"),
        F.col("is_provisional").alias("vacancy_is_provisional"),
    )
    wp = latest_per_region(
        wages_prices,
        "period",
        [
            "hourly_cao_wage_yoy_pct",
            "cpi_inflation_yoy_pct",
            "real_wage_growth_pct",
            "wage_status",
            "cpi_status",
            "is_provisional",
        ],
    ).select(
        "region_code",
        F.col("period").alias("wage_price_period"),
        "hourly_cao_wage_yoy_pct",
        "cpi_inflation_yoy_pct",
        "real_wage_growth_pct",
        "wage_status",
        "cpi_status",
        F.col("is_provisional").alias("wage_price_is_provisional"),
    )
    return u.join(v, "region_code").join(wp, "region_code").select(
        "region_code",
        "unemployment_period",
        "unemployment_rate_pct",
        "unemployed_thousands",
        "vacancy_period",
        "unfilled_vacancies_thousands",
        "vacancies_per_100_unemployed",
        "tightness_direction_qoq",
        "vacancy_status",
        "wage_price_period",
        "hourly_cao_wage_yoy_pct",
        "cpi_inflation_yoy_pct",
        "real_wage_growth_pct",
        "wage_status",
        "cpi_status",
        "vacancy_is_provisional",
        "wage_price_is_provisional",
    )


def dashboard_monthly_trends(
    calendar: DataFrame,
    unemployment: DataFrame,
    wages: DataFrame,
    cpi: DataFrame,
    wages_prices: DataFrame,
    labour_market: DataFrame,
) -> DataFrame:
    """One row per calendar month and region, with availability flags."""
    keys = ["region_code", "period"]
    base = calendar.select(
        "region_code",
        F.col("month_start").alias("period"),
        "calendar_year",
        "month_number",
        "calendar_quarter",
        "year_month",
    )
    joined = (
        base.join(unemployment.select(*keys, "unemployed_thousands", "unemployment_rate_pct"), keys, "left")
        .join(wages.select(*keys, "hourly_cao_wage_yoy_pct"), keys, "left")
        .join(cpi.select(*keys, "cpi_inflation_yoy_pct"), keys, "left")
        .join(wages_prices.select(*keys, "real_wage_growth_pct"), keys, "left")
        .join(labour_market.select(*keys, "is_provisional"), keys, "left")
    )
    return joined.select(
        "region_code",
        "period",
        "calendar_year",
        "month_number",
        "calendar_quarter",
        "year_month",
        "unemployed_thousands",
        "unemployment_rate_pct",
        "hourly_cao_wage_yoy_pct",
        "cpi_inflation_yoy_pct",
        "real_wage_growth_pct",
        F.col("unemployment_rate_pct").isNotNull().alias("has_unemployment"),
        F.col("hourly_cao_wage_yoy_pct").isNotNull().alias("has_wage_growth"),
        F.col("cpi_inflation_yoy_pct").isNotNull().alias("has_inflation"),
        F.col("real_wage_growth_pct").isNotNull().alias("has_real_wage_growth"),
        "is_provisional",
    )


def dashboard_quarterly_tightness(vacancies_mart: DataFrame) -> DataFrame:
    """Quarterly tightness for the report, anchored on each quarter's final month."""
    return vacancies_mart.select(
        "region_code",
        "quarter_end",
        F.trunc("quarter_end", "month").alias("quarter_month_start"),
        "calendar_year",
        "calendar_quarter",
        "unfilled_vacancies_thousands",
        "unemployed_thousands",
        "unemployment_rate_pct",
        "vacancies_per_100_unemployed",
        "vacancy_growth_qoq_pct",
        "tightness_change_qoq",
        "tightness_direction_qoq",
        "status",
        "is_provisional",
    )
