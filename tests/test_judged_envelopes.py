"""Envelopes judged by counted bits against the rules applied row by row, on rows made up for the test."""

import pytest

from tests.landing_builder import envelope, write_landing
from wagepulse.operators.normalize import passing_envelopes
from wagepulse.operators.validate import PeriodMetadata, evaluate_rows, judged_envelopes, status_blocks
from wagepulse.sources.landing import Landing
from wagepulse.spec import UNEMPLOYMENT

CODES = [f"{year}MM{month:02d}" for year in range(2014, 2030) for month in range(1, 13)]


def _rows(snapshot, region, codes, start=0):
    return [
        {"snapshot_id": snapshot, "position": start + i, "region_code": region, "periods": code, "seasonally_adjusted_6": 1.0, "seasonally_adjusted_8": 5.0}
        for i, code in enumerate(codes)
    ]


@pytest.mark.parametrize("start", [0, 60, -70])
def test_judgement_equals_the_rules_row_by_row(spark, tmp_path, start):
    cases = {
        1: _rows(1, "whole", CODES, start),
        2: _rows(2, "copies", CODES, start) + _rows(2, "copies", CODES, start)[50:90],
        3: _rows(3, "repeated far away", [*CODES, CODES[40]], start),
        4: _rows(4, "repeated before the cutoff", [CODES[3], *CODES], start),
        5: _rows(5, "bad period", [*CODES, "2020MM13"], start),
        6: _rows(6, "old only", CODES[:12], start),
        7: _rows(7, "good", CODES[20:30], start) + _rows(7, "bad", ["2020MM01", "2020MM01"], 300),
    }
    folder = write_landing(str(tmp_path), {"snapshots": [envelope(i, i, "80590ENG") for i in cases], "unemployment_rows": sum(cases.values(), [])})
    landing = Landing(spark, folder)
    by_row = sorted(map(tuple, passing_envelopes(evaluate_rows(landing, UNEMPLOYMENT)).collect()))
    assert sorted(map(tuple, passing_envelopes(judged_envelopes(landing, UNEMPLOYMENT)).collect())) == by_row
    assert [r[0] for r in by_row] == ["copies", "good", "repeated before the cutoff", "whole"]


def test_metadata_joins_as_one_row_per_block_of_periods(spark):
    labels = {"2015MM01": "Definitief", "2015MM02": "Voorlopig", "2015MM03": "Onbekend", "2015KW01": "Definitief"}
    rows = [(7, code, labels.get(code, "Definitief"), True) for code in [*CODES, "2015KW01"]]
    statuses = spark.createDataFrame(rows, "meta_snapshot_id bigint, status_key string, source_status string, status_found boolean")
    blocks = status_blocks(UNEMPLOYMENT, PeriodMetadata(None, statuses)).collect()
    assert len(blocks) <= len(CODES) // 64 + 1
    counts = [sum((getattr(b, name) % 2**64).bit_count() for b in blocks) for name in ("listed", "known", "provisional")]
    assert counts == [len(CODES), len(CODES) - 1, 1]
