"""Economic formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagepulse.functions.numeric import round_half_away, safe_divide


def real_wage_growth(nominal_pct: Column, inflation_pct: Column) -> Column:
    """Exact real growth: ((1 + n/100) / (1 + i/100) - 1) * 100, unrounded.

    Null when inflation is -100%, where the price level would be zero.
    """
    return (safe_divide(1 + nominal_pct / 100, 1 + inflation_pct / 100) - 1) * 100


def year_over_year_change(current: Column, prior_year: Column) -> Column:
    """(current / prior - 1) * 100, null when the prior value is zero."""
    return (safe_divide(current, prior_year) - 1) * 100


def vacancies_per_100_unemployed(vacancies: Column, unemployed: Column) -> Column:
    """Labour-market tightness: vacancies per 100 unemployed, 2 decimals."""
    return round_half_away(safe_divide(vacancies, unemployed) * 100, 2)


def vacancy_rate(open_vacancies: Column, filled_jobs: Column) -> Column:
    """Open vacancies as a percentage of all jobs (open plus filled).

    Null when either input is negative or the total is zero.
    """
    total = open_vacancies + filled_jobs
    valid = (open_vacancies >= 0) & (filled_jobs >= 0) & (total != 0)
    return F.when(valid, open_vacancies / total * 100)
