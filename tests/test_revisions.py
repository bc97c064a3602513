"""First and latest published values, on rows made up for the test."""

import pytest

from tests.landing_builder import envelope, write_landing
from wagepulse.operators.audit import provisional_revisions
from wagepulse.sources.landing import Landing


@pytest.mark.parametrize("later", [None, 7.0])
def test_revisions_skip_missing_values_measure_by_measure(spark, tmp_path, later):
    times = ["2026-01-01T00:00:00Z", "2026-02-01T00:00:00Z", "2026-03-01T00:00:00Z"]
    envelopes = [envelope(i, i, "85663ENG", retrieved=at) for i, at in enumerate(times)]
    pinned = {"cao_sector": "T001020", "sector_branches_sic2008": "T001081", "version": "A045600   "}
    rows = [
        {"snapshot_id": i, "position": 0, "region_code": "LM1", "periods": "2021MM01", **pinned,
         "hourly_cao_wages_incl_special_payments_4": 100.0 + i, "hourly_cao_wages_incl_special_payments_11": growth}
        for i, growth in enumerate([None, 3.0, later])
    ]
    landing = Landing(spark, write_landing(str(tmp_path), {"snapshots": envelopes, "wage_rows": rows}))
    df = provisional_revisions(landing)
    # The measures of a row move together, so its table is read once.
    plan = df._jdf.queryExecution().analyzed().toString()
    assert sum("Relation" in line and "cao_sector" in line for line in plan.splitlines()) == 1
    found = {r.measure: (r.retrievals, r.first_value, r.latest_value, r.revised) for r in df.collect()}
    expected = {"hourly_cao_wage_index_2020": (3, 100.0, 102.0, True)}
    if later:
        expected["hourly_cao_wage_yoy_pct"] = (2, 3.0, 7.0, True)
    assert found == expected
