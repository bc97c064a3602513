"""Rows that landed more than once, on rows made up for the test."""

from tests.landing_builder import write_landing
from wagepulse.operators.audit import copied_blocks, duplicate_landings
from wagepulse.sources.landing import Landing


def _row(snapshot, position, count=1.0):
    return {"snapshot_id": snapshot, "position": position, "region_code": "LM1", "periods": "2020MM01", "seasonally_adjusted_6": count}


def test_only_rows_around_copies_are_compared(spark, tmp_path):
    rows = [_row(s, p) for s in (1, 2) for p in range(-70, 200)]
    extra = [_row(1, 70), _row(2, -1, count=2.0), _row(2, -1)]
    landing = Landing(spark, write_landing(str(tmp_path), {"unemployment_rows": rows + extra}))
    assert {tuple(r) for r in copied_blocks(landing).collect()} == {("unemployment_rows", 1, 1), ("unemployment_rows", 2, -1)}
    found = {(r.landing_key, r.copies, r.identical) for r in duplicate_landings(landing).collect()}
    assert found == {("1/70", 2, True), ("2/-1", 3, False)}


def test_copies_without_a_key_are_reported(spark, tmp_path):
    rows = [_row(None, 3), _row(None, 3), _row(1, None), _row(1, None), _row(1, 0)]
    landing = Landing(spark, write_landing(str(tmp_path), {"unemployment_rows": rows}))
    assert {(r.landing_key, r.copies) for r in duplicate_landings(landing).collect()} == {("3", 2), ("1", 2)}
