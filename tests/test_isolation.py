"""Marts of all regions against marts of each region alone, on a small landing made up for the test."""

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse.operators import normalize
from wagepulse.plans.build import StatsBuild

WAGE = {"cao_sector": "T001020", "sector_branches_sic2008": "T001081", "version": "A045600   "}


def _landing(folder):
    """Three regions in shared envelopes; the newest one has a bad wage row in region B only."""
    codes = [f"2021MM{m:02d}" for m in range(1, 5)]
    base = 9_200_000_000_000
    tables = {"snapshots": [], "unemployment_rows": [], "vacancy_rows": [], "wage_rows": [], "cpi_rows": [], "period_status": []}
    for run, (table_id, name) in enumerate([("80590ENG", "unemployment_rows"), ("84545ENG", "vacancy_rows"), ("85663ENG", "wage_rows"), ("85663ENG", "wage_rows"), ("86141ENG", "cpi_rows")]):
        snapshot = base + 10 * run
        tables["snapshots"] += [envelope(snapshot, run, table_id), *([envelope(snapshot + 1, run, table_id, "Periods")] if run else [])]
        tables["period_status"] += metadata(snapshot + 1, {c: "Definitief" for c in [*codes, "2021KW01"]}) if run else []
        for r, region in enumerate(["A", "B", "NT00"]):
            for i, code in enumerate(["2021KW01"] if name == "vacancy_rows" else codes):
                measures = {
                    "unemployment_rows": {"seasonally_adjusted_6": 300.0 + i, "seasonally_adjusted_8": 4.0 + r},
                    "vacancy_rows": {"vacancies_seasonally_adjusted_unfilled_1": 250.0},
                    "wage_rows": WAGE | {"hourly_cao_wages_incl_special_payments_4": 110.0 + run, "hourly_cao_wages_incl_special_payments_11": -500.0 if run == 3 and region == "B" else 2.0 + run},
                    "cpi_rows": {"expenditure_categories": "T001112  ", "cpi_1": 95.0 + i, "annual_rate_of_change_cpi_5": 1.5},
                }[name]
                tables[name].append({"snapshot_id": snapshot, "position": 10 * r + i, "region_code": region, "periods": code} | measures)
    return write_landing(folder, tables)


def test_regions_are_isolated(spark, tmp_path):
    rows = StatsBuild(spark, _landing(str(tmp_path / "zone"))).region_key_isolation().collect()
    assert len(rows) == 5 * 3 and all(r.isolated and r.joint_rows == r.single_rows > 0 for r in rows)
    assert {(r.mart, r.joint_rows) for r in rows} == {
        ("dim_month", 4), ("fct_wages_prices", 4), ("fct_labour_market_periodic", 4), ("fct_vacancies", 1), ("agg_wages_prices_annual", 1)}


def test_a_region_that_spoils_an_envelope_for_others_is_found(spark, tmp_path, monkeypatch):
    usual = normalize.passing_envelopes

    def leaking(evaluated):
        spoilt = evaluated.where("rule is not null").select("snapshot_id").distinct()
        return usual(evaluated).join(spoilt, "snapshot_id", "left_anti")

    monkeypatch.setattr(normalize, "passing_envelopes", leaking)
    rows = StatsBuild(spark, _landing(str(tmp_path / "zone"))).region_key_isolation().collect()
    found = {(r.mart, r.region_code): r.differing_rows for r in rows if not r.isolated}
    assert found == {(mart, region): n for mart, n in [("fct_wages_prices", 4), ("fct_labour_market_periodic", 4), ("agg_wages_prices_annual", 1)] for region in ("A", "NT00")}
