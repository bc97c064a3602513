"""CSV round trips, versioned loads and the quality gate's shape checks."""

import datetime as dt

import pytest

from wagepulse.operators.quality import quality_gate
from wagepulse.sources.csv import staging_csv_round_trip

T = dt.datetime(2026, 9, 9, 12, 0, 0, 123456)


def _staging(spark, rows):
    return spark.createDataFrame(
        rows,
        "region_code string, period date, source_period string, hourly_cao_wage_index_2020 double, "
        "hourly_cao_wage_yoy_pct double, status string, source_status string, is_provisional boolean, "
        "source_table_id string, retrieved_at_utc timestamp",
    )


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [
        (" R1 ", dt.date(2020, 1, 1), "2020MM01", 99.1, None, "final", "Definitief", False, "85663ENG", T),
        ("R1", dt.date(2026, 8, 1), "2026MM08", 130.9, 4.0, "provisional", "Voorlopig", True, "85663ENG", T),
        ("R2", dt.date(2021, 2, 1), "2021MM02", 1e-7, -0.1, "final", "Definitief  ", False, "85663ENG", T),
    ]
    df = _staging(spark, rows)
    back = staging_csv_round_trip(df, str(tmp_path / "wages"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_refuses_empty(spark, tmp_path):
    empty = _staging(spark, [])
    with pytest.raises(ValueError):
        staging_csv_round_trip(empty, str(tmp_path / "empty"))
    assert not (tmp_path / "empty").exists()


def test_gate_rejects_malformed_suites(spark):
    good = spark.createDataFrame([("a", 0), ("b", 0)], "check_name string, failed_rows bigint")
    assert all(r["gate_passed"] for r in quality_gate({"s": good}).collect())
    failing = spark.createDataFrame([("a", 0), ("b", 2)], "check_name string, failed_rows bigint")
    assert not any(r["gate_passed"] for r in quality_gate({"s": good, "t": failing}).collect())
    repeated = spark.createDataFrame([("a", 0), ("a", 0)], "check_name string, failed_rows bigint")
    assert not any(r["gate_passed"] for r in quality_gate({"s": good, "t": repeated}).collect())
    negative = spark.createDataFrame([("a", -1)], "check_name string, failed_rows bigint")
    assert not any(r["gate_passed"] for r in quality_gate({"s": good, "t": negative}).collect())
    fractional = spark.createDataFrame([("a", 0.5)], "check_name string, failed_rows double")
    assert not any(r["gate_passed"] for r in quality_gate({"s": good, "t": fractional}).collect())
    empty = spark.createDataFrame([], "check_name string, failed_rows bigint")
    assert not any(r["gate_passed"] for r in quality_gate({"s": good, "t": empty}).collect())


def test_csv_keeps_empty_text_nulls_quotes_and_line_breaks(spark, tmp_path):
    from wagepulse.sources.csv import read_csv, write_csv

    rows = [(1, ""), (2, None), (3, " a "), (4, 'say "so", then'), (5, "two\nlines"), (6, "back\\slash")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df.repartition(1), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == rows
