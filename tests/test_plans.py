"""Plan shape: no Python evaluation, no single-partition shuffles, pruned and filtered scans."""

import os

import pytest

from wagepulse import jobs

PLANNED = [
    "normalize_unemployment",
    "normalize_cpi",
    "rejected_rows",
    "fct_wages_prices",
    "fct_vacancies",
    "dashboard_kpis",
    "dashboard_monthly_trends",
    "agg_wages_prices_annual",
    "series_findings",
    "regional_tightness_ranking",
    "provisional_revisions",
    "ingest_odata_pages",
    "extract_typed_fields",
]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_raw_scan_is_pruned_and_filtered(spark, data_dir):
    from wagepulse.plans.build import StatsBuild
    from wagepulse.spec import UNEMPLOYMENT

    build = StatsBuild(spark, os.path.join(data_dir, "sf0.001"), materialize=False)
    plan = build.staging(UNEMPLOYMENT)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_id), IsNotNull(position), IsNotNull(region_code)]" in plan
    # The envelope scan reads only the columns the envelope rule needs (no run
    # metadata for a series without period status).
    assert "ReadSchema: struct<snapshot_id:bigint,table_id:string,resource:string,retrieved_at_utc:string>" in plan


def test_staging_judges_envelopes_where_their_rows_lie(spark, data_dir):
    from wagepulse.plans.build import StatsBuild
    from wagepulse.spec import CPI

    build = StatsBuild(spark, os.path.join(data_dir, "sf0.001"), materialize=False)
    plan = build.staging(CPI)._jdf.queryExecution().executedPlan().toString()
    # A window would sort every landed row.
    assert "Window" not in plan


def test_top_regions_limit_before_shuffle(spark, data_dir):
    plan = _plan(jobs.regional_tightness_ranking(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan
