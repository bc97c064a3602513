"""Every check and data test counts exactly the defects planted in small tables made up for the test."""

import datetime as dt

import pytest

from wagepulse.operators import datatests, quality

D = dt.date
STATUS = "status string, source_status string, is_provisional boolean"
ORIGIN = "source_table_id string, retrieved_at_utc timestamp"
T = dt.datetime(2026, 1, 1)
FINAL, PROVISIONAL = ("final", "Definitief", False), ("provisional", "Voorlopig", True)


def _failed(result):
    return {r.check_name: r.failed_rows for r in result.collect() if r.failed_rows}


@pytest.fixture(scope="module")
def tables(spark):
    """Staging tables; region A is sound, region B holds the defects."""

    def months(region, numbers):
        return [(region, D(2021, m, 1), f"2021MM{m:02d}") for m in numbers]

    unemployment = [(*k, 1.0, 5.0, "80590ENG", T) for k in months("A", [1, 2, 3])] + [
        ("B", D(2021, 1, 1), "2021MM01", -1.0, 5.0, "80590ENG", T),
        ("B", D(2021, 1, 1), "2021MM02", 1.0, 101.0, "80590ENG", T),
        ("B", D(2021, 5, 1), "2021MM02", 1.0, None, "elsewhere", T),
    ]
    vacancies = [("A", D(2021, 3, 31), "2021KW01", 5.0, *FINAL, "84545ENG", T)] + [
        ("B", D(2021, 3, 31), "2021KW01", -5.0, *PROVISIONAL, "84545ENG", T),
        ("B", D(2021, 12, 31), "2021KW04", 5.0, "draft", "Voorlopig", False, "84545ENG", T),
        ("B", D(2021, 12, 30), "2021KW04", 5.0, "final", "Definitief", True, "x", T),
        ("B", D(2021, 12, 30), "2021KW04", 5.0, *FINAL, "84545ENG", T),
    ]
    wages = [(*k, 100.0, 1.0, *FINAL, "85663ENG", T) for k in months("A", [1, 2])] + [
        ("B", D(2020, 1, 1), "2020MM01", 100.0, None, *FINAL, "85663ENG", T),
        ("B", D(2020, 3, 2), "2020MM03", 0.0, None, *FINAL, "85663ENG", T),
        ("B", D(2021, 1, 1), "2021MM01", 100.0, None, *PROVISIONAL, "85663ENG", T),
    ]
    cpi = [(*k, 100.0, 1.0, *FINAL, "86141ENG", T) for k in months("A", [1, 2])] + [
        ("B", D(2021, 1, 1), "2021MM01", None, 150.0, *FINAL, "86141ENG", T),
        ("B", D(2021, 1, 1), "2021MM01", 100.0, None, *FINAL, "86141ENG", T),
    ]
    rows = {
        "unemployment": (unemployment, f"region_code string, period date, source_period string, unemployed_thousands double, unemployment_rate_pct double, {ORIGIN}"),
        "vacancies": (vacancies, f"region_code string, quarter_end date, source_period string, unfilled_vacancies_thousands double, {STATUS}, {ORIGIN}"),
        "wages": (wages, f"region_code string, period date, source_period string, hourly_cao_wage_index_2020 double, hourly_cao_wage_yoy_pct double, {STATUS}, {ORIGIN}"),
        "cpi": (cpi, f"region_code string, period date, source_period string, cpi_index_2025 double, cpi_inflation_yoy_pct double, {STATUS}, {ORIGIN}"),
    }
    return {name: spark.createDataFrame(*r) for name, r in rows.items()}


def test_quality_suites(tables):
    assert _failed(quality.unemployment_quality(tables["unemployment"])) == {
        "duplicate_periods": 1, "invalid_values": 2, "missing_months": 3, "unexpected_source_ids": 1}
    assert _failed(quality.vacancy_quality(tables["vacancies"])) == {
        "duplicate_quarters": 1, "invalid_quarter_ends": 2, "invalid_status": 2, "invalid_values": 1, "missing_quarters": 1, "unexpected_source_ids": 1}
    assert _failed(quality.wage_quality(tables["wages"])) == {
        "invalid_month_starts": 1, "invalid_values": 1, "missing_months": 10, "unexpected_null_growth": 1}
    assert _failed(quality.cpi_quality(tables["cpi"])) == {"duplicate_periods": 1, "invalid_values": 1, "unexpected_nulls": 2}
    for name, suite, n in [("unemployment", quality.unemployment_quality, 4), ("vacancies", quality.vacancy_quality, 6), ("wages", quality.wage_quality, 7), ("cpi", quality.cpi_quality, 7)]:
        assert [r.failed_rows for r in suite(tables[name].limit(0)).collect()] == [0] * n


def test_constraints(tables):
    found = {(r.table_name, r.constraint_name): r.failed_rows for r in quality.constraint_violations(tables).collect()}
    assert len(found) == 16
    assert {k: n for k, n in found.items() if n} == {
        ("unemployment_monthly", "duplicate_key"): 1,
        ("unemployment_monthly", "duplicate_source_period"): 1,
        ("unemployment_monthly", "null_value"): 1,
        ("unemployment_monthly", "out_of_range"): 2,
        ("vacancies_quarterly", "duplicate_key"): 1,
        ("vacancies_quarterly", "duplicate_source_period"): 2,
        ("vacancies_quarterly", "out_of_range"): 1,
        ("wages_monthly", "out_of_range"): 1,
        ("cpi_monthly", "duplicate_key"): 1,
        ("cpi_monthly", "duplicate_source_period"): 1,
        ("cpi_monthly", "null_value"): 2,
        ("cpi_monthly", "out_of_range"): 1,
    }


def test_null_unique_and_accepted_values(tables):
    cpi, unemployment = tables["cpi"], tables["unemployment"]
    key = ["region_code", "period"]
    nulls = datatests.assert_not_null({"cpi": (cpi, cpi.columns, key)}).collect()
    assert sorted(map(tuple, nulls)) == [("cpi", "cpi_index_2025", "B|2021-01-01"), ("cpi", "cpi_inflation_yoy_pct", "B|2021-01-01")]
    keys = [("u", unemployment, key), ("u", unemployment, ["region_code", "source_period"]), ("c", cpi, key)]
    assert sorted(map(tuple, datatests.assert_unique(keys).collect())) == [
        ("c", "region_code,period", "B|2021-01-01", 2),
        ("u", "region_code,period", "B|2021-01-01", 2),
        ("u", "region_code,source_period", "B|2021MM02", 2),
    ]
    values = datatests.assert_accepted_values([("v", tables["vacancies"], "status", "quarter_end", datatests.STATUS_VALUES)]).collect()
    assert [tuple(r) for r in values] == [("v", "status", "B", D(2021, 12, 31), "draft")]


def test_continuity_alignment_and_formulas(spark, tables):
    assert [tuple(r) for r in datatests.assert_monthly_continuity({"u": (tables["unemployment"], "period")}).collect()] == [("u", "B", 5, 3)]
    assert [tuple(r) for r in datatests.assert_quarterly_continuity(tables["vacancies"].where("quarter_end <> '2021-12-30'")).collect()] == [("B", 4, 2)]
    assert [tuple(r) for r in datatests.assert_quarter_ends(tables["vacancies"]).collect()] == [("B", D(2021, 12, 30))] * 2
    mart = spark.createDataFrame(
        [("A", D(2021, 1, 1), 5.0, 2.0, 2.9412), ("A", D(2021, 4, 1), 5.0, 2.0, 3.0)],
        "region_code string, period date, hourly_cao_wage_yoy_pct double, cpi_inflation_yoy_pct double, real_wage_growth_pct double",
    )
    assert [r.period for r in datatests.assert_real_wage_formula(mart).collect()] == [D(2021, 4, 1)]
    assert sorted(tuple(r) for r in datatests.list_missing_months(mart).collect()) == [("A", D(2021, 2, 1)), ("A", D(2021, 3, 1))]
    problems = datatests.assert_complete_alignment(tables["wages"], tables["cpi"], mart).collect()
    assert sorted(tuple(r) for r in problems) == [("A", D(2021, 2, 1), "missing_from_mart"), ("A", D(2021, 4, 1), "unexpected_in_mart")]
    tightness = spark.createDataFrame(
        [("A", D(2021, 3, 31), 5.0, 4.0, 125.0), ("A", D(2021, 6, 30), 5.0, 4.0, 126.0)],
        "region_code string, quarter_end date, unfilled_vacancies_thousands double, unemployed_thousands double, vacancies_per_100_unemployed double",
    )
    assert [r.quarter_end for r in datatests.assert_tightness_formula(tightness).collect()] == [D(2021, 6, 30)]


def test_each_table_is_read_once(spark, tables, tmp_path):
    stored = {}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
        stored[name] = spark.read.parquet(f"{tmp_path}/{name}")

    def scans(result):
        return result._jdf.queryExecution().sparkPlan().toString().count("FileScan")

    assert scans(quality.vacancy_quality(stored["vacancies"])) == scans(quality.wage_quality(stored["wages"])) == 1
    assert scans(quality.constraint_violations(stored)) == 4
    assert scans(datatests.assert_not_null({"cpi": (stored["cpi"], stored["cpi"].columns, ["region_code"])})) == 1
    keys = [("cpi", stored["cpi"], ["region_code", "period"]), ("cpi", stored["cpi"], ["region_code", "source_period"])]
    assert scans(datatests.assert_unique(keys)) == 1
