"""Regional and long-run comparisons with hand-computed values, on small tables built in the test."""

import datetime as dt

import pytest

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse.operators import comparisons
from wagepulse.plans.build import StatsBuild


def day(text):
    return dt.date.fromisoformat(text)


def growth_table(spark, rows):
    return spark.createDataFrame([(r, day(p), v) for r, p, v in rows], "region_code string, period date, real_wage_growth_pct double")


def test_spread_leaves_out_national_total_and_nulls(spark):
    rows = [("NT00", "2024-01-01", 99.0), ("A", "2024-01-01", 1.0), ("B", "2024-01-01", 2.0), ("C", "2024-01-01", 2.0),
            ("D", "2024-01-01", 5.0), ("E", "2024-01-01", None), ("A", "2024-02-01", -1.5), ("NT00", "2024-03-01", 1.0)]
    out = comparisons.regional_real_wage_dispersion(growth_table(spark, rows)).orderBy("period").collect()
    assert [tuple(r) for r in out] == [
        (day("2024-01-01"), 4, 1.0, 1.75, 2.0, 2.75, 5.0),
        (day("2024-02-01"), 1, -1.5, -1.5, -1.5, -1.5, -1.5),
    ]


def test_regions_beside_the_national_total(spark):
    wages = growth_table(spark, [
        ("NT00", "2023-01-01", 1.0), ("NT00", "2024-01-01", 2.0),
        ("A", "2023-01-01", 1.0), ("A", "2024-01-01", 4.0), ("A", "2024-02-01", 3.0),
        ("B", "2023-01-01", 5.0), ("B", "2024-01-01", 4.0), ("C", "2024-01-01", 1.0), ("D", "2024-01-01", None),
    ])
    labour = spark.createDataFrame([], "region_code string, period date, unemployment_rate_pct double")
    tight = spark.createDataFrame(
        [("A", day("2023-06-30"), 50.0), ("A", day("2024-06-30"), 50.0)],
        "region_code string, quarter_end date, vacancies_per_100_unemployed double",
    )
    out = {tuple(r)[:3]: tuple(r)[3:] for r in comparisons.regional_comparison(labour, wages, tight).collect()}
    growth, tightness = "real_wage_growth_pct", "vacancies_per_100_unemployed"
    assert len(out) == 8
    assert out[growth, day("2024-01-01"), "A"] == (4.0, 2.0, 2.0, 3.0, 1.0, True, 3, 1)
    assert out[growth, day("2024-01-01"), "B"] == (4.0, 2.0, 2.0, -1.0, 1.0, False, 3, 1)
    assert out[growth, day("2024-01-01"), "C"] == (1.0, 2.0, -1.0, None, 1.0, None, 3, 3)
    assert out[growth, day("2024-02-01"), "A"] == (3.0, None, None, None, None, None, 1, 1)
    assert out[tightness, day("2024-06-30"), "A"] == (50.0, None, None, 0.0, None, None, 1, 1)


def test_spells_below_the_earlier_peak(spark):
    # Real wages: 100, 90, 80, (April missing), 80, 100, 95.
    months = [("2024-01-01", 100.0), ("2024-02-01", 90.0), ("2024-03-01", 80.0), ("2024-05-01", 80.0), ("2024-06-01", 100.0), ("2024-07-01", 95.0)]
    wages = spark.createDataFrame(
        [("A", day(p), w, p == "2024-07-01") for p, w in months], "region_code string, period date, hourly_cao_wage_index_2020 double, is_provisional boolean"
    )
    cpi = spark.createDataFrame(
        [("A", day(p), 100.0, False) for p, _ in months] + [("A", day("2024-04-01"), 100.0, True)],
        "region_code string, period date, cpi_index_2025 double, is_provisional boolean",
    )
    first, second = comparisons.purchasing_power_losses(wages, cpi).orderBy("peak_period").collect()
    assert tuple(first)[:5] == ("A", day("2024-01-01"), 100.0, day("2024-03-01"), 80.0)
    assert first["loss_pct"] == pytest.approx(20.0)
    assert tuple(first)[6:] == (3, day("2024-06-01"), False)
    assert tuple(second)[:5] == ("A", day("2024-06-01"), 100.0, day("2024-07-01"), 95.0)
    assert tuple(second)[6:] == (1, None, True)


def test_vacancy_rate_from_landed_tables(spark, tmp_path):
    row = {"position": 0, "region_code": "NT00", "periods": "2024KW01"}
    folder = write_landing(str(tmp_path / "landing"), {
        "snapshots": [envelope(1, 1, "84545ENG"), envelope(2, 1, "84545ENG", "Periods")],
        "vacancy_rows": [row | {"snapshot_id": 1, "vacancies_seasonally_adjusted_unfilled_1": 5.0},
                         row | {"snapshot_id": 1, "position": 1, "periods": "2024KW02", "vacancies_seasonally_adjusted_unfilled_1": 6.0}],
        "period_status": metadata(2, {"2024KW01": "Definitief", "2024KW02": "Voorlopig"}),
        "job_snapshots": [envelope(7, 9, "84166ENG"), envelope(8, 9, "wrong")],
        "job_rows": [row | {"snapshot_id": 7, "jobs_seasonally_adjusted_1": 95.0}, row | {"snapshot_id": 8, "jobs_seasonally_adjusted_1": 1.0}],
    })
    out = StatsBuild(spark, folder, materialize=False).vacancy_rate().collect()
    assert [tuple(r) for r in out] == [("NT00", day("2024-03-31"), 5.0, 95.0, 5.0, False)]


def test_movement_of_the_beveridge_curve(spark):
    ends = ["2023-03-31", "2023-06-30", "2023-09-30", "2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31"]
    vacancies, jobless = [2.0, 2.0, 2.0, 4.0, 1.0, 2.0, 0.0], [5.0, 5.0, 5.0, 4.0, 5.5, 6.0, 6.0]
    v = spark.createDataFrame([("A", day(e), x, False) for e, x in zip(ends, vacancies)], "region_code string, quarter_end date, unfilled_vacancies_thousands double, is_provisional boolean")
    j = spark.createDataFrame([("A", day(e), 100.0 - x if x else 0.0) for e, x in zip(ends, vacancies)], "region_code string, quarter_end date, filled_jobs_thousands double")
    # The rate of a quarter's first month never counts.
    months = [("A", day(e[:8] + "01"), x) for e, x in zip(ends, jobless)] + [("A", day("2024-01-01"), 99.0), ("A", day("2025-01-01"), 1.0)]
    u = spark.createDataFrame(months, "region_code string, period date, unemployment_rate_pct double")
    out = [tuple(r)[2:7] for r in comparisons.beveridge_curve(v, j, u).orderBy("quarter_end").collect()]
    assert out[:3] == [(2.0, 5.0, None, None, None)] * 3
    assert out[3:] == [
        (4.0, 4.0, 2.0, -1.0, "tighter"),
        (1.0, 5.5, -1.0, 0.5, "looser"),
        (2.0, 6.0, 0.0, 1.0, "mixed"),
        (None, 6.0, None, None, None),
    ]
