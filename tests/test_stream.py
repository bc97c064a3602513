"""The current-retrieval stream against a brute-force answer, with late, repeated and restarted input."""

import datetime as dt

import pytest

from tests.landing_builder import envelope, write_landing
from wagepulse.sources.landing import read_table
from wagepulse.streaming import current_snapshots, track_current_snapshots

UTC = dt.timezone.utc


def test_stream_matches_brute_force(spark, tmp_path):
    def landed(day):
        return dt.datetime(2026, 1, day, tzinfo=UTC)

    snaps = [
        envelope(1, 1, "80590ENG", retrieved="2025-01-01T00:00:00Z", landed=landed(1)),
        # Older retrieval landing late must not replace the newer one.
        envelope(2, 2, "80590ENG", retrieved="2024-06-01T00:00:00+02:00", landed=landed(9)),
        # Same instant as snapshot 1, larger ID wins.
        envelope(3, 3, "80590ENG", retrieved="2025-01-01T01:00:00+01:00", landed=landed(2)),
        envelope(4, 4, "84545ENG", retrieved="2025-01-01T00:00:00Z", landed=landed(3)),
        # Unreadable envelope and a wrong table ID are ignored.
        envelope(5, 5, "80590ENG", retrieved="", landed=landed(4)),
        envelope(6, 6, "", retrieved="2025-01-01T00:00:00Z", landed=landed(4)),
    ]
    unemp = [
        {"snapshot_id": s, "position": 0, "region_code": "NT00", "periods": "2015MM01",
         "seasonally_adjusted_6": 1.0, "seasonally_adjusted_8": 1.0}
        for s in (1, 2, 3, 5, 6)
    ] + [{"snapshot_id": 1, "position": 1, "region_code": "NT00", "periods": "2015MM02",
          "seasonally_adjusted_6": 1.0, "seasonally_adjusted_8": 1.0}]
    vac = [{"snapshot_id": 4, "position": 0, "region_code": "R1", "periods": "2015KW01",
            "vacancies_seasonally_adjusted_unfilled_1": 1.0}]
    folder = write_landing(str(tmp_path / "landing"), {"snapshots": snaps, "unemployment_rows": unemp, "vacancy_rows": vac})
    state = str(tmp_path / "state")
    track_current_snapshots(spark, folder, state)
    # A restart processes nothing twice.
    track_current_snapshots(spark, folder, state)
    got = {(r["table_id"], r["region_code"]): r for r in current_snapshots(spark, folder, state).collect()}
    assert set(got) == {("80590ENG", "NT00"), ("84545ENG", "R1")}
    nt = got[("80590ENG", "NT00")]
    assert nt["current_snapshot_id"] == 3
    assert nt["envelopes"] == 3
    assert nt["last_landed_at"].replace(tzinfo=None) == dt.datetime(2026, 1, 9)
    assert got[("84545ENG", "R1")]["envelopes"] == 1


def _rows(snapshots):
    return [{"snapshot_id": s, "position": 0, "region_code": "NT00", "periods": "2015MM01",
             "seasonally_adjusted_6": 1.0, "seasonally_adjusted_8": 1.0} for s in snapshots]


def test_folder_landing_with_late_rows_and_second_landing(spark, tmp_path):
    first = write_landing(str(tmp_path / "first"), {"snapshots": [envelope(1, 1, "80590ENG", retrieved="2025-01-01T00:00:00Z")]})
    later = write_landing(str(tmp_path / "later"), {
        "snapshots": [envelope(2, 2, "80590ENG", retrieved="2025-02-01T00:00:00Z")], "unemployment_rows": _rows([1, 2])})
    folder, state = write_landing(str(tmp_path / "landing"), {}), str(tmp_path / "state")
    target = f"{folder}/snapshots.parquet"
    (tmp_path / "landing" / "snapshots.parquet").rename(tmp_path / "unused.parquet")
    read_table(spark, first, "snapshots").write.parquet(target)
    track_current_snapshots(spark, folder, state)
    assert current_snapshots(spark, folder, state).count() == 0
    # The rows of the first envelope land after it, with a second envelope.
    read_table(spark, later, "snapshots").write.mode("append").parquet(target)
    (tmp_path / "later" / "unemployment_rows.parquet").replace(tmp_path / "landing" / "unemployment_rows.parquet")
    track_current_snapshots(spark, folder, state)
    row = current_snapshots(spark, folder, state).first()
    assert (row["current_snapshot_id"], row["envelopes"]) == (2, 2)


def test_rewritten_envelope_file_is_an_error(spark, tmp_path):
    folder = write_landing(str(tmp_path / "landing"), {"snapshots": [envelope(1, 1, "80590ENG")]})
    track_current_snapshots(spark, folder, str(tmp_path / "state"))
    write_landing(folder, {"snapshots": [envelope(2, 1, "80590ENG")]})
    with pytest.raises(RuntimeError, match="rewritten"):
        track_current_snapshots(spark, folder, str(tmp_path / "state"))
