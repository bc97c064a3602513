"""Mart cases with hand-computed expected values, on staging tables built in the test."""

import datetime as dt

import pytest

from wagepulse.operators import marts, summaries

UTC = dt.timezone.utc
T = dt.datetime(2026, 9, 9, 12, 0)


def _wages(spark, rows):
    return spark.createDataFrame(
        [(r, dt.date.fromisoformat(p), sp, i, g, s, ls, s == "provisional", "85663ENG", T) for r, p, sp, i, g, s, ls in rows],
        "region_code string, period date, source_period string, hourly_cao_wage_index_2020 double, "
        "hourly_cao_wage_yoy_pct double, status string, source_status string, is_provisional boolean, "
        "source_table_id string, retrieved_at_utc timestamp",
    )


def _cpi(spark, rows):
    return spark.createDataFrame(
        [(r, dt.date.fromisoformat(p), sp, i, g, s, ls, s == "provisional", "86141ENG", T) for r, p, sp, i, g, s, ls in rows],
        "region_code string, period date, source_period string, cpi_index_2025 double, "
        "cpi_inflation_yoy_pct double, status string, source_status string, is_provisional boolean, "
        "source_table_id string, retrieved_at_utc timestamp",
    )


def test_real_wage_growth_rows(spark):
    wages = _wages(spark, [
        ("NT00", "2025-12-01", "2025MM12", 120.0, 4.6, "final", "Definitief"),
        ("NT00", "2026-01-01", "2026MM01", 121.0, 4.3, "provisional", "Voorlopig"),
        ("NT00", "2026-02-01", "2026MM02", 122.0, 4.5, "provisional", "Voorlopig"),
        ("NT00", "2026-03-01", "2026MM03", 122.0, None, "provisional", "Voorlopig"),
    ])
    cpi = _cpi(spark, [
        ("NT00", "2025-12-01", "2025MM12", 100.0, 2.9, "final", "Definitief"),
        ("NT00", "2026-01-01", "2026MM01", 100.5, 2.4, "final", "Definitief"),
        ("NT00", "2026-02-01", "2026MM02", 101.0, 2.4, "final", "Definitief"),
        ("NT00", "2026-03-01", "2026MM03", 101.0, 2.0, "final", "Definitief"),
    ])
    out = {r["period"].isoformat(): r for r in marts.fct_wages_prices(wages, cpi).collect()}
    assert set(out) == {"2025-12-01", "2026-01-01", "2026-02-01"}
    assert out["2025-12-01"]["real_wage_growth_pct"] == pytest.approx(1.6521)
    assert out["2025-12-01"]["nominal_minus_inflation_pp"] == pytest.approx(1.7)
    assert out["2025-12-01"]["is_provisional"] is False
    assert out["2026-01-01"]["real_wage_growth_pct"] == pytest.approx(1.8555)
    assert out["2026-01-01"]["is_provisional"] is True
    assert out["2026-02-01"]["real_wage_growth_pct"] == pytest.approx(2.0508)
    assert out["2026-02-01"]["nominal_minus_inflation_pp"] == pytest.approx(2.1)

    annual = summaries.agg_wages_prices_annual(marts.fct_wages_prices(wages, cpi))
    by_year = {r["calendar_year"]: r for r in annual.collect()}
    assert by_year[2026]["months_observed"] == 2
    assert by_year[2026]["avg_nominal_wage_growth_pct"] == pytest.approx(4.4)
    assert by_year[2026]["months_with_positive_real_wage_growth"] == 2


def _staging_vacancies(spark, rows):
    return spark.createDataFrame(
        [(r, dt.date.fromisoformat(q), sp, v, "final", "Definitief", False, "84545ENG", T) for r, q, sp, v in rows],
        "region_code string, quarter_end date, source_period string, unfilled_vacancies_thousands double, "
        "status string, source_status string, is_provisional boolean, source_table_id string, retrieved_at_utc timestamp",
    )


def _staging_unemployment(spark, rows):
    return spark.createDataFrame(
        [(r, dt.date.fromisoformat(p), sp, n, rate, "80590ENG", T) for r, p, sp, n, rate in rows],
        "region_code string, period date, source_period string, unemployed_thousands double, "
        "unemployment_rate_pct double, source_table_id string, retrieved_at_utc timestamp",
    )


def test_vacancy_growth_and_direction(spark):
    vac = _staging_vacancies(spark, [
        ("NT00", "2025-03-31", "2025KW01", 394.2),
        ("NT00", "2025-06-30", "2025KW02", 388.7),
        ("NT00", "2025-09-30", "2025KW03", 385.4),
        ("R1", "2015-03-31", "2015KW01", 130.0),
    ])
    unemp = _staging_unemployment(spark, [
        ("R1", "2015-03-01", "2015MM03", 745.0, 8.0),
        ("NT00", "2025-03-01", "2025MM03", 394.2, 3.9),
        ("NT00", "2025-06-01", "2025MM06", 388.7, 3.9),
        ("NT00", "2025-09-01", "2025MM09", 400.0, 3.9),
    ])
    out = {(r["region_code"], r["quarter_end"].isoformat()): r for r in marts.fct_vacancies(vac, unemp).collect()}
    assert out[("NT00", "2025-03-31")]["vacancy_growth_qoq_pct"] is None
    assert out[("NT00", "2025-06-30")]["vacancy_growth_qoq_pct"] == pytest.approx(-1.40)
    assert out[("NT00", "2025-09-30")]["vacancy_growth_qoq_pct"] == pytest.approx(-0.85)
    assert out[("NT00", "2025-06-30")]["tightness_direction_qoq"] == "unchanged"
    assert out[("NT00", "2025-09-30")]["tightness_direction_qoq"] == "looser"
    r1 = out[("R1", "2015-03-31")]
    assert r1["vacancies_per_100_unemployed"] == pytest.approx(17.45)
    assert r1["tightness_direction_qoq"] == "not_available"
    assert r1["unemployment_period"].isoformat() == "2015-03-01"


def test_zero_unemployed_gives_null_ratio(spark):
    vac = _staging_vacancies(spark, [("R2", "2015-03-31", "2015KW01", 3.0)])
    unemp = _staging_unemployment(spark, [("R2", "2015-03-01", "2015MM03", 0.0, 0.0)])
    row = marts.fct_vacancies(vac, unemp).first()
    assert row["vacancies_per_100_unemployed"] is None


def test_exact_mean_rounds_half_away(spark):
    vac = _staging_vacancies(spark, [
        ("R3", "2015-03-31", "2015KW01", 1.0),
        ("R3", "2015-06-30", "2015KW02", 1.05),
    ])
    row = summaries.vacancy_annual_summary(vac).first()
    # (1.0 + 1.05) / 2 = 1.025 exactly, rounded to 1 decimal: 1.0; at 2 decimals it would be 1.03.
    assert row["avg_unfilled_vacancies_thousands"] == pytest.approx(1.0)


def test_calendar_runs_to_the_latest_series_and_skips_regions_without_unemployment(spark):
    unemp = _staging_unemployment(spark, [("NT00", "2024-11-01", "2024MM11", 300.0, 3.7)])
    vac = _staging_vacancies(spark, [("NT00", "2025-03-31", "2025KW01", 400.0), ("R1", "2025-03-31", "2025KW01", 4.0)])
    wages = _wages(spark, [("NT00", "2025-01-01", "2025MM01", 120.0, 4.6, "final", "Definitief")])
    cpi = _cpi(spark, [("NT00", "2024-10-01", "2024MM10", 100.0, 2.9, "final", "Definitief")])
    rows = [tuple(r) for r in marts.dim_month(unemp, vac, wages, cpi).orderBy("month_start").collect()]
    assert [r[6] for r in rows] == ["2024-11", "2024-12", "2025-01", "2025-02", "2025-03"]
    assert rows[1] == ("NT00", dt.date(2024, 12, 1), 2024, 12, "December", 4, "2024-12", True, dt.date(2024, 12, 31))
    assert rows[3] == ("NT00", dt.date(2025, 2, 1), 2025, 2, "February", 1, "2025-02", False, dt.date(2025, 3, 31))
