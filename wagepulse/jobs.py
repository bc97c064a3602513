"""Runnable jobs: each takes a Spark session and a landing folder and returns a DataFrame.

The landing folder holds the landed tables as Parquet (snapshots, the four
observation row tables, period_status and odata_pages). Jobs that write
(loads, exports, streams) keep their output under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from wagepulse.operators import editions
from wagepulse.plans import landed_pages, refresh
from wagepulse.plans.build import StatsBuild
from wagepulse.plans.incremental import refresh_incrementally
from wagepulse.session import configure, work_dir
from wagepulse.sources import csv, odata, odata_select
from wagepulse.sources.landing import Landing, landing_digest
from wagepulse.sources.odata_select import Request
from wagepulse.sources.warehouse import Warehouse
from wagepulse.streaming import current_snapshots, track_current_snapshots, track_fetches, tracked_fetches

# An analyst question over the marts: per region and year, how often real
# wages fell and how tight the labour market was at year end.
ANALYST_EXAMPLE_SQL = """
SELECT w.region_code, w.calendar_year,
       w.months_observed,
       w.months_observed - w.months_with_positive_real_wage_growth AS months_without_real_growth,
       w.avg_real_wage_growth_pct,
       v.vacancies_per_100_unemployed AS year_end_tightness
FROM agg_wages_prices_annual w
LEFT JOIN fct_vacancies v
  ON v.region_code = w.region_code AND v.quarter_end = make_date(CAST(w.calendar_year AS INT), 12, 31)
"""

# Observations wanted of each source table: recent vacancies, monthly prices of
# all items, negotiated wages around the turn of a year, and high unemployment
# outside the national total.
SOURCE_REQUESTS = {
    "84545ENG": Request(
        ["Periods", "VacanciesSeasonallyAdjustedUnfilled_1"],
        "Periods eq '2025KW01' or Periods eq '2025KW02' or Periods eq '2025KW03'",
    ),
    "86141ENG": Request(
        ["Periods", "CPI_1", "AnnualRateOfChangeCPI_5"],
        "ExpenditureCategories eq 'T001112  ' and substringof('MM', Periods)",
    ),
    "85663ENG": Request(
        ["Periods", "HourlyCaoWagesInclSpecialPayments_4"],
        "Version eq 'A045600   ' and (Periods eq '2025MM12' or Periods eq '2026MM01')",
    ),
    "80590ENG": Request(
        ["RegionS", "Periods", "SeasonallyAdjusted_8"],
        "not (SeasonallyAdjusted_8 lt 6.5 or RegionS eq 'NT00')",
    ),
}


@lru_cache(maxsize=8)
def _build_of(spark: SparkSession, folder: str, digest: str) -> StatsBuild:
    return StatsBuild(spark, folder, digest=digest)


def _build(spark: SparkSession, folder: str) -> StatsBuild:
    """The build of exactly the files that ``folder`` holds now; plans are reused while none changes."""
    return _build_of(configure(spark), folder, landing_digest(spark, folder))


def _folder_key(folder: str) -> str:
    """A short name for a landing folder; only local paths can be relative."""
    place = folder.rstrip("/") if "://" in folder else os.path.abspath(folder)
    return hashlib.sha1(place.encode()).hexdigest()[:16]


def _fresh(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}/run={uuid.uuid4().hex}")


# -- landings and validation -------------------------------------------------------------
def _pages_folder(spark: SparkSession, folder: str) -> str:
    """Where retrievals accepted from the pages of ``folder`` land as envelopes, and their staging."""
    return work_dir(spark, f"pages/{_folder_key(folder)}")


def ingest_odata_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted retrievals as envelopes and report on all of them."""
    pages = Landing(configure(spark), folder).odata_pages
    return odata.write_envelopes(pages, f"{_pages_folder(spark, folder)}/landed")


def stage_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Take raw result pages the whole way to staged observations."""
    return landed_pages.stage_landed_pages(Landing(configure(spark), folder), _pages_folder(spark, folder))


def extract_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    return odata.extract_typed_fields(_build(spark, folder).landing.odata_pages)


def select_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the source requests from landed pages."""
    return odata_select.select_landed_rows(_build(spark, folder).landing.odata_pages, SOURCE_REQUESTS)


def fetch_acceptance_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Judge retrievals as their pages land; a rerun reads new pages only."""
    configure(spark)
    state = work_dir(spark, f"streams/fetch-acceptance/{_folder_key(folder)}")
    track_fetches(spark, folder, state)
    return tracked_fetches(spark, state)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).read_snapshot()


def envelope_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).envelope_audit()


def normalize_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).unemployment


def normalize_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).vacancies


def normalize_wages(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).wages


def normalize_cpi(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).cpi


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).rejected_rows()


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).duplicate_landings()


def provisional_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).provisional_revisions()


def period_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).period_status_history()


# -- loads -------------------------------------------------------------------------------
def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The versioned store that loads from ``folder`` publish to."""
    return Warehouse(spark, work_dir(spark, f"warehouse/{_folder_key(folder)}"))


def refresh_staging(spark: SparkSession, folder: str) -> DataFrame:
    build = _build(spark, folder)
    return refresh.refresh_staging(build, warehouse_for(spark, folder))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the months that have landed since the last run to the stored staging; one row per load and table."""
    store = Warehouse(spark, work_dir(spark, f"incremental/{_folder_key(folder)}"))
    return refresh_incrementally(Landing(configure(spark), folder), store)


def real_wage_verdict_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Did later revisions reverse the answer whether wages beat inflation?"""
    return editions.real_wage_verdict_revisions(Landing(configure(spark), folder))


def headline_history(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).headline_history()


def region_key_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Does any region's result depend on other regions?"""
    return _build(spark, folder).region_key_isolation()


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    build = _build(spark, folder)
    return refresh.refresh_all(build, warehouse_for(spark, folder), work_dir(spark, f"exports/{_folder_key(folder)}"))


def staging_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return csv.staging_csv_round_trip(_build(spark, folder).wages, _fresh(spark, "staging-csv"))


def current_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    state = work_dir(spark, f"streams/current-snapshot/{_folder_key(folder)}")
    track_current_snapshots(spark, folder, state)
    return current_snapshots(spark, folder, state)


# -- marts -------------------------------------------------------------------------------
def dim_month(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dim_month()


def fct_wages_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).fct_wages_prices()


def fct_labour_market_periodic(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).fct_labour_market_periodic()


def fct_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).fct_vacancies()


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dashboard_kpis()


def dashboard_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dashboard_monthly_trends()


def dashboard_quarterly_tightness(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).dashboard_quarterly_tightness()


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).year_over_year_change()


def series_length_check(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).series_length_check()


def series_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).series_freshness()


def regional_tightness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).regional_tightness_ranking()


def real_wage_regional_share(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).real_wage_regional_share()


def vacancy_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).vacancy_rate()


def beveridge_curve(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).beveridge_curve()


def turning_points(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).turning_points()


def unemployment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).unemployment_forecast()


def regional_real_wage_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).regional_real_wage_dispersion()


def regional_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).regional_comparison()


def purchasing_power_losses(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).purchasing_power_losses()


# -- annual summaries --------------------------------------------------------------------
def unemployment_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).unemployment_annual_summary()


def vacancy_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).vacancy_annual_summary()


def wage_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).wage_annual_summary()


def cpi_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).cpi_annual_summary()


def agg_wages_prices_annual(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).agg_wages_prices_annual()


def real_wage_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).real_wage_annual_summary()


def labour_market_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).labour_market_annual_summary()


def vacancy_tightness_annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).vacancy_tightness_annual_summary()


# -- quality and data tests --------------------------------------------------------------
def unemployment_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).unemployment_quality()


def vacancy_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).vacancy_quality()


def wage_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).wage_quality()


def cpi_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).cpi_quality()


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).quality_gate()


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).constraint_violations()


def assert_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_not_null()


def assert_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_unique()


def assert_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_accepted_values()


def assert_single_row(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_single_row()


def assert_monthly_continuity(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_monthly_continuity()


def assert_quarterly_continuity(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_quarterly_continuity()


def list_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).list_missing_months()


def assert_complete_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_complete_alignment()


def assert_real_wage_formula(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_real_wage_formula()


def assert_tightness_formula(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_tightness_formula()


def assert_quarter_ends(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).assert_quarter_ends()


def build_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.build_data_tests(_build(spark, folder))


# -- report ------------------------------------------------------------------------------
def headline_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).headline_measures()


def headline_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).headline_labels()


def real_wage_direction(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).real_wage_direction()


def calendar_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).calendar_labels()


def apply_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).apply_selection()


def monthly_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).monthly_measures()


def quarterly_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).quarterly_measures()


def measures_by_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).measures_by_selection()


def real_wage_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).real_wage_outcomes()


def coverage_notes(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).coverage_notes()


def series_findings(spark: SparkSession, folder: str) -> DataFrame:
    return _build(spark, folder).series_findings()


# -- exports and analyst SQL -------------------------------------------------------------
def dashboard_exports(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.dashboard_exports(_build(spark, folder), _fresh(spark, "dashboard-exports"))


def run_query(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.run_query(_build(spark, folder), ANALYST_EXAMPLE_SQL)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.export_csv(_build(spark, folder), ANALYST_EXAMPLE_SQL, _fresh(spark, "analyst-export"))
