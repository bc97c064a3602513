"""Full refreshes: the quality gate stops mart publishing, and reruns give the same result."""

import os

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse import jobs

WAGE_DIMS = {"cao_sector": "T001020", "sector_branches_sic2008": "T001081", "version": "A045600   "}


def _landing(folder, months):
    snaps = [
        envelope(1, 1, "80590ENG"),
        envelope(2, 2, "84545ENG"),
        envelope(3, 2, "84545ENG", resource="Periods"),
        envelope(4, 3, "85663ENG"),
        envelope(5, 3, "85663ENG", resource="Periods"),
        envelope(6, 4, "86141ENG"),
        envelope(7, 4, "86141ENG", resource="Periods"),
    ]
    codes = [f"2021MM{m:02d}" for m in months]
    unemp = [{"snapshot_id": 1, "position": i, "region_code": "NT00", "periods": p,
              "seasonally_adjusted_6": 300.0 + i, "seasonally_adjusted_8": 4.0} for i, p in enumerate(codes)]
    vac = [{"snapshot_id": 2, "position": 0, "region_code": "NT00", "periods": "2021KW01",
            "vacancies_seasonally_adjusted_unfilled_1": 250.0}]
    wages = [{"snapshot_id": 4, "position": i, "region_code": "NT00", "periods": p, **WAGE_DIMS,
              "hourly_cao_wages_incl_special_payments_4": 110.0 + i,
              "hourly_cao_wages_incl_special_payments_11": 2.0} for i, p in enumerate(codes)]
    cpi = [{"snapshot_id": 6, "position": i, "region_code": "NT00", "periods": p,
            "expenditure_categories": "T001112  ", "cpi_1": 95.0 + i, "annual_rate_of_change_cpi_5": 1.5}
           for i, p in enumerate(codes)]
    status = (
        metadata(3, {"2021KW01": "Definitief"})
        + metadata(5, {p: "Definitief" for p in codes})
        + metadata(7, {p: "Voorlopig" for p in codes})
    )
    return write_landing(folder, {"snapshots": snaps, "unemployment_rows": unemp, "vacancy_rows": vac,
                                  "wage_rows": wages, "cpi_rows": cpi, "period_status": status})


def test_rewritten_landing_file_is_validated_again(spark, tmp_path):
    folder = _landing(str(tmp_path / "landing"), [1, 2, 3])
    assert jobs.normalize_wages(spark, folder).count() == 3
    plan = jobs.wage_annual_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "wage_rows" not in plan
    other = _landing(str(tmp_path / "other"), [1, 2])
    os.replace(f"{other}/wage_rows.parquet", f"{folder}/wage_rows.parquet")
    assert jobs.normalize_wages(spark, folder).count() == 2
