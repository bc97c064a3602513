"""Row rules, status attachment and envelope choice on small hand-built landings.

Every scenario sits in its own region, so one landing folder covers them all.
"""

import pytest

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse.plans.build import StatsBuild

UNEMP, VAC, WAGE, CPI = "80590ENG", "84545ENG", "85663ENG", "86141ENG"
WAGE_DIMS = {"cao_sector": "T001020", "sector_branches_sic2008": "T001081", "version": "A045600   "}
CPI_DIMS = {"expenditure_categories": "T001112  "}


def u(snap, pos, region, period, count, rate):
    return {"snapshot_id": snap, "position": pos, "region_code": region, "periods": period,
            "seasonally_adjusted_6": count, "seasonally_adjusted_8": rate}


def v(snap, pos, region, period, value):
    return {"snapshot_id": snap, "position": pos, "region_code": region, "periods": period,
            "vacancies_seasonally_adjusted_unfilled_1": value}


def w(snap, pos, region, period, index, growth, **dims):
    return {"snapshot_id": snap, "position": pos, "region_code": region, "periods": period,
            **{**WAGE_DIMS, **dims},
            "hourly_cao_wages_incl_special_payments_4": index,
            "hourly_cao_wages_incl_special_payments_11": growth}


def c(snap, pos, region, period, index, inflation, **dims):
    return {"snapshot_id": snap, "position": pos, "region_code": region, "periods": period,
            **{**CPI_DIMS, **dims}, "cpi_1": index, "annual_rate_of_change_cpi_5": inflation}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    snapshots, unemployment, vacancies, wages, cpi, status = [], [], [], [], [], []

    # Unemployment: a pre-cutoff row is dropped silently.
    snapshots.append(envelope(1, 100, UNEMP))
    unemployment += [u(1, 0, "U_OK", "2014MM12", 700.0, 7.5), u(1, 1, "U_OK", "2015MM01", 760.0, 8.3)]
    # A repeated period fails, even with identical values.
    snapshots.append(envelope(2, 101, UNEMP))
    unemployment += [u(2, 0, "U_DUP", "2015MM01", 760.0, 8.3), u(2, 1, "U_DUP", "2015MM01", 760.0, 8.3)]
    # Month 13 and a rate above 100.
    snapshots.append(envelope(3, 102, UNEMP))
    unemployment += [u(3, 0, "U_BAD", "2015MM13", 760.0, 8.3), u(3, 1, "U_BAD", "2015MM02", 747.0, 101.0)]
    # A newer envelope that fails keeps the older good one; a copy landed twice counts once.
    snapshots.append(envelope(4, 103, UNEMP, retrieved="2026-01-01T00:00:00Z"))
    snapshots.append(envelope(5, 104, UNEMP, retrieved="2026-02-01T00:00:00+01:00"))
    unemployment += [u(4, 0, "U_KEEP", "2015MM01", 1.0, 5.0), u(4, 0, "U_KEEP", "2015MM01", 1.0, 5.0),
                     u(5, 0, "U_KEEP", "2015MM01", float("nan"), 5.0)]
    # An unreadable envelope (retrieval time without a zone) rejects all its rows.
    snapshots.append(envelope(6, 105, UNEMP, retrieved="2026-02-01T00:00:00"))
    unemployment += [u(6, 0, "U_UNREADABLE", "2015MM01", 1.0, 5.0)]

    # Vacancies with period metadata of the run.
    snapshots += [envelope(10, 200, VAC), envelope(11, 200, VAC, resource="Periods")]
    vacancies += [v(10, 0, "V_OK", "2014KW04", 120.0), v(10, 1, "V_OK", "2015KW01", 130.0),
                  v(10, 2, "V_OK", "2026KW02", 374.8)]
    status += metadata(11, {"2014KW04": "Definitief", "2015KW01": "Definitief", "2026KW02": "Voorlopig"})
    # No metadata key for a retained period; an unknown status.
    snapshots += [envelope(12, 201, VAC), envelope(13, 201, VAC, resource="Periods")]
    vacancies += [v(12, 0, "V_STATUS", "2015KW01", 130.0), v(12, 1, "V_STATUS", "2015KW02", 131.0)]
    status += metadata(13, {"2015KW02": "Unknown"})
    # Metadata from another table fails the whole run.
    snapshots += [envelope(14, 202, VAC), envelope(15, 202, "OTHER", resource="Periods")]
    vacancies += [v(14, 0, "V_META", "2015KW01", 130.0)]
    status += metadata(15, {"2015KW01": "Definitief"})

    # Wages: null growth kept; wrong version and zero index rejected.
    snapshots += [envelope(20, 300, WAGE), envelope(21, 300, WAGE, resource="Periods")]
    wages += [w(20, 0, "W_OK", "2020MM01", 99.1, None), w(20, 1, "W_OK", "2026MM08", 130.9, 4.0),
              w(20, 2, "W_BAD", "2020MM02", 99.2, None, version="A045601   "),
              w(20, 3, "W_ZERO", "2020MM03", 0.0, None),
              w(20, 4, "W_TRIM", "2019MM03", 1.0, None, version="A045600")]
    status += metadata(21, {"2020MM01": "Definitief", "2026MM08": "Voorlopig", "2020MM02": "Definitief",
                            "2020MM03": "Definitief"})

    # CPI: a pre-cutoff row with null inflation is dropped without error.
    snapshots += [envelope(30, 400, CPI), envelope(31, 400, CPI, resource="Periods")]
    cpi += [c(30, 0, "C_OK", "2009MM12", 79.1, None), c(30, 1, "C_OK", "2020MM01", 88.2, 1.8),
            c(30, 2, "C_OK", "2026MM08", 104.36, 3.3),
            c(30, 3, "C_CAT", "2020MM01", 88.2, 1.8, expenditure_categories="CPI010000"),
            c(30, 4, "C_NULL", "2020MM01", 88.2, None)]
    status += metadata(31, {"2020MM01": "Definitief", "2026MM08": "Voorlopig"})

    write_landing(folder, {"snapshots": snapshots, "unemployment_rows": unemployment, "vacancy_rows": vacancies,
                           "wage_rows": wages, "cpi_rows": cpi, "period_status": status})
    return StatsBuild(spark, folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _rules(build):
    return {(r["source_table"], r["snapshot_id"], r["position"]): r["rule"] for r in build.rejected_rows().collect()}


def test_unemployment_staging(build):
    rows = _rows(build.unemployment, "region_code", "period", "unemployed_thousands", "retrieved_at_utc")
    regions = {r[0] for r in rows}
    assert regions == {"U_OK", "U_KEEP"}
    ok = [r for r in rows if r[0] == "U_OK"]
    assert [(r[1].isoformat(), r[2]) for r in ok] == [("2015-01-01", 760.0)]
    keep = [r for r in rows if r[0] == "U_KEEP"]
    assert len(keep) == 1 and keep[0][2] == 1.0


def test_rules_in_order(build):
    rules = _rules(build)
    assert rules[("unemployment_rows", 2, 1)] == "duplicate_period"
    assert ("unemployment_rows", 2, 0) not in rules
    assert rules[("unemployment_rows", 3, 0)] == "period_format"
    assert rules[("unemployment_rows", 3, 1)] == "measure_range"
    assert rules[("unemployment_rows", 5, 0)] == "measure_range"
    assert rules[("unemployment_rows", 6, 0)] == "envelope"
    assert rules[("vacancy_rows", 12, 0)] == "status_missing"
    assert rules[("vacancy_rows", 12, 1)] == "status_unknown"
    assert rules[("vacancy_rows", 14, 0)] == "envelope"
    assert rules[("wage_rows", 20, 2)] == "dimension"
    assert rules[("wage_rows", 20, 3)] == "measure_range"
    # A pre-cutoff row still fails its dimension rule.
    assert rules[("wage_rows", 20, 4)] == "dimension"
    assert rules[("cpi_rows", 30, 3)] == "dimension"
    assert rules[("cpi_rows", 30, 4)] == "measure_missing"
    assert ("cpi_rows", 30, 0) not in rules


def test_vacancy_status(build):
    rows = _rows(build.vacancies, "region_code", "quarter_end", "status", "source_status", "is_provisional")
    assert [(r[1].isoformat(), r[2], r[3], r[4]) for r in rows] == [
        ("2015-03-31", "final", "Definitief", False),
        ("2026-06-30", "provisional", "Voorlopig", True),
    ]


def test_wages_keep_null_growth(build):
    rows = _rows(build.wages, "region_code", "period", "hourly_cao_wage_yoy_pct", "status")
    assert [(r[0], r[1].isoformat(), r[2], r[3]) for r in rows] == [
        ("W_OK", "2020-01-01", None, "final"),
        ("W_OK", "2026-08-01", 4.0, "provisional"),
    ]


def test_cpi_from_cutoff(build):
    rows = _rows(build.cpi, "region_code", "period", "cpi_inflation_yoy_pct")
    assert [(r[0], r[1].isoformat(), r[2]) for r in rows] == [("C_OK", "2020-01-01", 1.8), ("C_OK", "2026-08-01", 3.3)]


def test_constraints_clean_on_staging(build):
    failed = {(r["table_name"], r["constraint_name"]): r["failed_rows"] for r in build.constraint_violations().collect()}
    assert len(failed) == 16
    assert all(v == 0 for v in failed.values())
