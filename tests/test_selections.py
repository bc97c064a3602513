"""Measures of every report selection against filtering the rows first."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wagepulse.operators import report

MONTHLY = ["unemployment_rate_pct", "unemployed_thousands", "hourly_cao_wage_yoy_pct", "cpi_inflation_yoy_pct", "real_wage_growth_pct"]
QUARTERLY = ["vacancies_per_100_unemployed", "unfilled_vacancies_thousands", "tightness_change_qoq"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)

    def values(columns):
        return [rng.choice([None, round(rng.uniform(-5, 5), 1)]) for _ in columns]

    # Region B has no month with a direction, and region C no quarters.
    months = [(r, dt.date(y, m, 1), y, *values(MONTHLY)) for r in "ABC" for y in (2021, 2022, 2023) for m in (1, 5, 9)]
    months = [m[:-1] + (None,) if m[0] == "B" else m for m in months]
    quarters = [(r, dt.date(y, 12, 31), *values(QUARTERLY)) for r in "AB" for y in (2020, 2021, 2023)]
    monthly = spark.createDataFrame(months, "region_code string, period date, calendar_year int, " + ", ".join(f"{c} double" for c in MONTHLY))
    quarterly = spark.createDataFrame(quarters, "region_code string, quarter_end date, " + ", ".join(f"{c} double" for c in QUARTERLY))
    return report.real_wage_direction(monthly), quarterly


def test_every_selection_equals_filtering_first(tables):
    monthly, quarterly = tables
    out = {tuple(r)[:4]: r for r in report.measures_by_selection(monthly, quarterly).collect()}
    assert len(out) == 3 * 6 * 3
    for first, last in [(a, b) for a in (2021, 2022, 2023) for b in (2021, 2022, 2023) if a <= b]:
        in_years = monthly.where(F.col("calendar_year").between(first, last))
        outcomes = {(r.region_code, r.real_wage_direction): r for r in report.real_wage_outcomes(in_years).collect()}
        of_quarters = {r.region_code: r for r in report.quarterly_measures(quarterly.where(F.year("quarter_end").between(first, last))).collect()}
        for direction in ("All", "Non-negative", "Negative"):
            chosen = in_years if direction == "All" else in_years.where(F.col("real_wage_direction") == direction)
            means = {r.region_code: r for r in report.monthly_measures(chosen).collect()}
            for region in "ABC":
                got, outcome = out[region, first, last, direction], outcomes.get((region, direction))
                if direction == "All":
                    assert (got.months, got.share) == (3 * (last - first + 1), None)
                else:
                    has_direction = any(key[0] == region for key in outcomes)
                    assert got.months == (outcome.months if outcome else 0)
                    assert got.share == (outcome.share if outcome else 0 if has_direction else None)
                for names, source in ((tuple(got.__fields__)[6:11], means), (QUARTERLY, of_quarters)):
                    for name in names:
                        expected = source[region][name] if region in source else None
                        assert got[name] == (expected if expected is None else pytest.approx(expected)), (region, first, last, direction, name)


def test_quarters_are_counted_by_year_alone(tables):
    out = {tuple(r)[:4]: r.quarters for r in report.measures_by_selection(*tables).collect()}
    assert out["A", 2021, 2023, "Negative"] == out["A", 2021, 2023, "All"] == 2
    assert out["A", 2022, 2022, "All"] == out["C", 2021, 2023, "All"] == 0
