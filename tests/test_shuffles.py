"""Rows move between tasks once: chosen envelopes are found before, and marts are joined once, where their regions lie."""

import re

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse.operators import marts
from wagepulse.operators.validate import metadata_envelopes, of_likely_envelopes, supplied_rows
from wagepulse.plans.build import StatsBuild
from wagepulse.sources.landing import Landing
from wagepulse.spec import CPI

SUPPLIERS = (
    "snapshot_id bigint, region_code string, table_id string, retrieved_at timestamp, block bigint, known bigint, provisional bigint"
)


def _dealt_by(df) -> list[str]:
    """The keys of each shuffle in the plan, before it runs."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_rows_of_other_envelopes_are_dropped_before_they_move(spark):
    rows = spark.range(-5000, 5000).withColumnRenamed("id", "snapshot_id")
    chosen = rows.where("snapshot_id % 100 = 0")
    left = {r[0] for r in of_likely_envelopes(rows, chosen).collect()}
    assert set(range(-5000, 5000, 100)) <= left
    assert len(left) < 150
    # With few places, other envelopes share some, but none of the chosen is lost.
    assert {r[0] for r in of_likely_envelopes(rows, chosen, places=64).collect()} >= set(range(-5000, 5000, 100))


def test_copies_are_removed_where_the_join_has_put_them(spark, tmp_path):
    landing = Landing(spark, write_landing(str(tmp_path), {}))
    rows = supplied_rows(landing, CPI, spark.createDataFrame([], SUPPLIERS).hint("merge"))
    assert not [keys for keys in _dealt_by(rows) if "position" in keys]


def test_metadata_rows_are_dealt_out_by_envelope_only(spark, tmp_path):
    landing = Landing(spark, write_landing(str(tmp_path), {}))
    assert not [keys for keys in _dealt_by(metadata_envelopes(landing)) if "period_key" in keys]


def test_reports_read_the_stored_mart(spark, tmp_path):
    snapshots = [envelope(1, 1, "80590ENG"), envelope(2, 2, "86141ENG"), envelope(3, 2, "86141ENG", resource="Periods")]
    rows = [
        {"snapshot_id": 1, "position": i, "region_code": "NT00", "periods": f"2021MM0{i}", "seasonally_adjusted_6": 300.0, "seasonally_adjusted_8": 4.0}
        for i in (1, 2, 3)
    ]
    folder = write_landing(str(tmp_path), {"snapshots": snapshots, "unemployment_rows": rows, "period_status": metadata(3, {"2021MM01": "Definitief"})})
    build = StatsBuild(spark, folder)
    trends = build.dashboard_monthly_trends()
    assert "Join" not in trends._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["year_month"] for r in trends.collect()) == ["2021-01", "2021-02", "2021-03"]
    # Marts of other staging tables are not taken for those of the landed files.
    staging = {name: df.where("region_code = ''") for name, df in build.all_staging.items()}
    assert build.with_staging(staging).dashboard_monthly_trends().count() == 0
    assert StatsBuild(spark, folder).dashboard_monthly_trends().count() == 3


def test_marts_are_joined_where_their_regions_lie(spark, tmp_path):
    build = StatsBuild(spark, write_landing(str(tmp_path), {}))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labour_market = marts.fct_labour_market_periodic(build.unemployment, build.wages, build.cpi, build.fct_wages_prices())
        for mart in (labour_market, marts.fct_vacancies(build.vacancies, build.unemployment)):
            plan = mart._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_rows_are_dealt_to_their_suppliers_by_region_only(spark, tmp_path):
    landing = Landing(spark, write_landing(str(tmp_path), {}))
    rows = supplied_rows(landing, CPI, spark.createDataFrame([], SUPPLIERS).hint("merge"), parts=4)
    by_region = [keys for keys in _dealt_by(rows) if "region_code" in keys]
    assert by_region and not [keys for keys in by_region if "," in keys]
