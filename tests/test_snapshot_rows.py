"""Rows read with their envelopes, on rows made up for the test."""

from tests.landing_builder import envelope, write_landing
from wagepulse.sources.envelopes import read_snapshot
from wagepulse.sources.landing import Landing


def test_rows_are_dealt_out_by_envelope_only(spark, tmp_path):
    rows = [{"snapshot_id": 1, "position": p, "region_code": "LM1", "periods": "2020MM01"} for p in (0, 0, 1)]
    folder = write_landing(str(tmp_path), {"unemployment_rows": rows, "snapshots": [envelope(1, 1, "80590ENG")]})
    df = read_snapshot(Landing(spark, folder))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "periods" in line]
    assert sorted(r.position for r in df.collect()) == [0, 1]
