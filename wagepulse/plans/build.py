"""The build graph from landed tables to staging, marts, checks and reports.

``StatsBuild`` composes the operators into one lazy plan per output. Each
method returns a DataFrame; nothing runs until an action. Staging tables can
be supplied from a stored version (``with_staging``), so marts read the
published staging instead of re-validating the landings.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepulse.operators import audit, comparisons, cycles, datatests, editions, forecast, marts, quality, report, summaries
from wagepulse.operators.datatests import DIRECTION_VALUES, STATUS_VALUES
from wagepulse.operators.isolation import envelope_copies, landing_by_region, region_differences
from wagepulse.operators.normalize import staging_rows, suppliers
from wagepulse.operators.validate import PeriodMetadata, evaluate_rows, period_metadata, rejected_rows, supplied_rows
from wagepulse.session import bucketed_once, work_dir, written_once
from wagepulse.sources.envelopes import envelope_audit, read_snapshot
from wagepulse.sources.landing import Landing, landed_bytes, landing_digest
from wagepulse.spec import CPI, JOBS, SERIES, SERIES_BY_NAME, UNEMPLOYMENT, VACANCIES, WAGES, SeriesSpec


def _shared(method):
    """Plan an output once per build; marts feed several tables, checks and reports."""
    name = method.__name__

    def wrapper(self):
        if name not in self._outputs:
            self._outputs[name] = method(self)
        return self._outputs[name]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


def _published(method):
    """Store a mart once per state of the landed files, so that what builds on it reads it instead of joining again."""
    name = method.__name__

    def stored(self):
        mart = method(self)
        return self._by_region(mart, name) if self._publishes_marts else mart

    stored.__name__ = name
    stored.__doc__ = method.__doc__
    return _shared(stored)


class _LazySeries(dict):
    """A dict of per-series DataFrames that plans each entry only when asked for."""

    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._make(name))

    def get(self, name, default=None):
        return self[name] if name in SERIES_BY_NAME else default


# Landed bytes per part of a stored table; its regions are dealt out to the parts.
PART_BYTES = 4 * 1024 * 1024

# Report selection used by the dashboard's default view.
DEFAULT_YEARS = (2022, 2023)
DEFAULT_DIRECTION = "Negative"


class StatsBuild:
    """Lazy outputs of one landing folder."""

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        staging: dict[str, DataFrame] | None = None,
        materialize: bool = True,
        digest: str | None = None,
    ):
        self.spark = spark
        self.landing = Landing(spark, landing_folder)
        self._staging = dict(staging or {})
        self._outputs: dict[str, DataFrame] = {}
        self.materialize = materialize
        # The folder's name stands for the landed files, so marts of other staging tables don't belong there.
        self._publishes_marts = materialize and not staging
        self._digest = digest
        self._lock = threading.Lock()

    def with_staging(self, staging: dict[str, DataFrame]) -> "StatsBuild":
        """A build whose marts read the given staging tables (by series name)."""
        other = StatsBuild(self.spark, self.landing.folder, staging, self.materialize)
        other.landing = self.landing
        return other

    @cached_property
    def digest(self) -> str:
        """A name for exactly the landed files that this build reads."""
        return self._digest or landing_digest(self.spark, self.landing.folder)

    @cached_property
    def _staging_folder(self) -> str:
        """Where the staging of exactly these landed files is published."""
        return work_dir(self.spark, f"staging/landing={self.digest}")

    @cached_property
    def _parts(self) -> int:
        """How many parts staging tables and marts have: equally many, so that they are joined part by part."""
        return max(4, landed_bytes(self.spark, self.landing.folder) // PART_BYTES)

    def _by_region(self, df: DataFrame, name: str) -> DataFrame:
        return bucketed_once(df, f"{self._staging_folder}/{name}", "region_code", self._parts)

    # -- validation and staging -------------------------------------------------
    @cached_property
    def metadata(self) -> PeriodMetadata:
        """Valid period metadata of all runs, published with the staging when materialising."""
        metadata = period_metadata(self.landing)
        if not self.materialize:
            return metadata
        tables = {}
        for name, df in (("metadata_runs", metadata.runs), ("metadata_statuses", metadata.statuses)):
            tables[name] = written_once(df, f"{self._staging_folder}/{name}")
        return PeriodMetadata(tables["metadata_runs"], tables["metadata_statuses"])

    @cached_property
    def evaluated(self) -> "_LazySeries":
        """Evaluated rows per series name, planned on first use."""
        return _LazySeries(
            lambda name: evaluate_rows(
                self.landing,
                SERIES_BY_NAME[name],
                self.metadata if SERIES_BY_NAME[name].uses_status else None,
            )
        )

    def prepare(self, *specs: SeriesSpec) -> None:
        """Materialise the staging tables of ``specs`` concurrently.

        Each staging build is a chain of small stages; running the series'
        jobs side by side keeps the cluster busy instead of waiting on each
        chain in turn.
        """
        todo = [s for s in specs if s.name not in self._staging]
        if self.materialize and len(todo) > 1:
            # Plan the shared frames once before the threads use them.
            self._staging_folder, self._parts
            self.landing.plan_shared_frames()
            if any(s.uses_status for s in todo):
                self.metadata
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                list(pool.map(self.staging, todo))
        for spec in specs:
            self.staging(spec)

    def staging(self, spec: SeriesSpec) -> DataFrame:
        with self._lock:
            if spec.name in self._staging:
                return self._staging[spec.name]
        staged = self._build_staging(spec)
        with self._lock:
            return self._staging.setdefault(spec.name, staged)

    def _build_staging(self, spec: SeriesSpec) -> DataFrame:
        chosen = suppliers(self.landing, spec, self.metadata if spec.uses_status else None)
        if self.materialize:
            # Stored, their size is known before the landed rows are joined with them.
            chosen = written_once(chosen, f"{self._staging_folder}/{spec.name}_suppliers")
        staged = staging_rows(spec, supplied_rows(self.landing, spec, chosen, self._parts if self.materialize else None))
        if self.materialize:
            # Staging feeds most outputs, often several times in one plan.
            # It is published once per state of the landed files, under a name
            # that stands for them: later jobs read it, and new, changed or
            # removed files lead to a new validation.
            staged = self._by_region(staged, spec.staging_table)
        return staged

    @property
    def unemployment(self) -> DataFrame:
        return self.staging(UNEMPLOYMENT)

    @property
    def vacancies(self) -> DataFrame:
        return self.staging(VACANCIES)

    @property
    def wages(self) -> DataFrame:
        return self.staging(WAGES)

    @property
    def cpi(self) -> DataFrame:
        return self.staging(CPI)

    @property
    def all_staging(self) -> dict[str, DataFrame]:
        return {s.name: self.staging(s) for s in SERIES}

    def rejected_rows(self) -> DataFrame:
        return rejected_rows(self.landing, self.evaluated)

    def read_snapshot(self) -> DataFrame:
        return read_snapshot(self.landing)

    def envelope_audit(self) -> DataFrame:
        return envelope_audit(self.landing)

    # -- marts -------------------------------------------------------------------
    @_published
    def dim_month(self) -> DataFrame:
        self.prepare(UNEMPLOYMENT, VACANCIES, WAGES, CPI)
        return marts.dim_month(self.unemployment, self.vacancies, self.wages, self.cpi)

    @_published
    def fct_wages_prices(self) -> DataFrame:
        self.prepare(WAGES, CPI)
        return marts.fct_wages_prices(self.wages, self.cpi)

    @_published
    def fct_labour_market_periodic(self) -> DataFrame:
        self.prepare(UNEMPLOYMENT, WAGES, CPI)
        return marts.fct_labour_market_periodic(self.unemployment, self.wages, self.cpi, self.fct_wages_prices())

    @_published
    def fct_vacancies(self) -> DataFrame:
        self.prepare(VACANCIES, UNEMPLOYMENT)
        return marts.fct_vacancies(self.vacancies, self.unemployment)

    @_published
    def dashboard_kpis(self) -> DataFrame:
        self.prepare(UNEMPLOYMENT, VACANCIES, WAGES, CPI)
        return marts.dashboard_kpis(self.fct_labour_market_periodic(), self.fct_vacancies(), self.fct_wages_prices())

    @_published
    def dashboard_monthly_trends(self) -> DataFrame:
        self.prepare(UNEMPLOYMENT, VACANCIES, WAGES, CPI)
        return marts.dashboard_monthly_trends(
            self.dim_month(),
            self.unemployment,
            self.wages,
            self.cpi,
            self.fct_wages_prices(),
            self.fct_labour_market_periodic(),
        )

    @_shared
    def dashboard_quarterly_tightness(self) -> DataFrame:
        return marts.dashboard_quarterly_tightness(self.fct_vacancies())

    def region_key_isolation(self) -> DataFrame:
        """Every mart against the marts of each region built alone, in one plan over a landing split by region."""
        alone = StatsBuild(self.spark, self.landing.folder, materialize=self.materialize, digest=f"{self.digest}-by-region")
        copies = written_once(envelope_copies(self.landing), f"{alone._staging_folder}/envelope_copies")
        alone.landing = landing_by_region(self.landing, copies)
        keys = {
            "dim_month": "month_start",
            "fct_wages_prices": "period",
            "fct_labour_market_periodic": "period",
            "fct_vacancies": "quarter_end",
            "agg_wages_prices_annual": "calendar_year",
        }
        return region_differences({name: (getattr(self, name)(), getattr(alone, name)(), key) for name, key in keys.items()})

    def headline_history(self) -> DataFrame:
        """The headline rows of all editions, from one build in which each span of editions is a region."""
        spans, staging = editions.staging_by_span(self.landing)
        if self.materialize:
            spans = written_once(spans, f"{self._staging_folder}/edition_spans")
            staging = {name: written_once(df, f"{self._staging_folder}/editions_{name}") for name, df in staging.items()}
        kpis = self.with_staging(staging).dashboard_kpis()
        return editions.headline_history(spans, kpis, F.lit(editions.edition_bounds(self.landing)[1]))

    # -- annual summaries --------------------------------------------------------
    def unemployment_annual_summary(self) -> DataFrame:
        return summaries.unemployment_annual_summary(self.unemployment)

    def vacancy_annual_summary(self) -> DataFrame:
        return summaries.vacancy_annual_summary(self.vacancies)

    def wage_annual_summary(self) -> DataFrame:
        return summaries.wage_annual_summary(self.wages)

    def cpi_annual_summary(self) -> DataFrame:
        return summaries.cpi_annual_summary(self.cpi)

    @_shared
    def agg_wages_prices_annual(self) -> DataFrame:
        return summaries.agg_wages_prices_annual(self.fct_wages_prices())

    def real_wage_annual_summary(self) -> DataFrame:
        return summaries.real_wage_annual_summary(self.agg_wages_prices_annual())

    def labour_market_annual_summary(self) -> DataFrame:
        return summaries.labour_market_annual_summary(self.fct_labour_market_periodic())

    def vacancy_tightness_annual_summary(self) -> DataFrame:
        return summaries.vacancy_tightness_annual_summary(self.fct_vacancies())

    # -- quality -----------------------------------------------------------------
    def unemployment_quality(self) -> DataFrame:
        return quality.unemployment_quality(self.unemployment)

    def vacancy_quality(self) -> DataFrame:
        return quality.vacancy_quality(self.vacancies)

    def wage_quality(self) -> DataFrame:
        return quality.wage_quality(self.wages)

    def cpi_quality(self) -> DataFrame:
        return quality.cpi_quality(self.cpi)

    def quality_suites(self) -> dict[str, DataFrame]:
        self.prepare(*SERIES)
        return {
            "unemployment": self.unemployment_quality(),
            "vacancies": self.vacancy_quality(),
            "wages": self.wage_quality(),
            "cpi": self.cpi_quality(),
        }

    def quality_gate(self) -> DataFrame:
        return quality.quality_gate(self.quality_suites())

    def constraint_violations(self) -> DataFrame:
        self.prepare(*SERIES)
        return quality.constraint_violations(self.all_staging)

    # -- data tests --------------------------------------------------------------
    def assert_not_null(self) -> DataFrame:
        tables = {}
        for spec in SERIES:
            df = self.staging(spec)
            required = [c for c in df.columns if c != "hourly_cao_wage_yoy_pct"]
            tables[spec.staging_table] = (df, required, ["region_code", spec.date_column])
        fwp = self.fct_wages_prices()
        tables["fct_wages_prices"] = (fwp, fwp.columns, ["region_code", "period"])
        tables["fct_vacancies"] = (
            self.fct_vacancies(),
            [
                "region_code",
                "quarter_end",
                "vacancy_source_period",
                "unfilled_vacancies_thousands",
                "status",
                "is_provisional",
                "tightness_direction_qoq",
            ],
            ["region_code", "quarter_end"],
        )
        tables["dashboard_kpis"] = (
            self.dashboard_kpis(),
            ["region_code", "unemployment_period", "vacancy_period", "wage_price_period"],
            ["region_code"],
        )
        return datatests.assert_not_null(tables)

    def assert_unique(self) -> DataFrame:
        tables = []
        for spec in SERIES:
            df = self.staging(spec)
            tables.append((spec.staging_table, df, ["region_code", spec.date_column]))
            tables.append((spec.staging_table, df, ["region_code", "source_period"]))
        tables += [
            ("dim_month", self.dim_month(), ["region_code", "month_start"]),
            ("fct_wages_prices", self.fct_wages_prices(), ["region_code", "period"]),
            ("fct_labour_market_periodic", self.fct_labour_market_periodic(), ["region_code", "period"]),
            ("fct_vacancies", self.fct_vacancies(), ["region_code", "quarter_end"]),
            ("dashboard_monthly_trends", self.dashboard_monthly_trends(), ["region_code", "period"]),
            ("dashboard_quarterly_tightness", self.dashboard_quarterly_tightness(), ["region_code", "quarter_end"]),
            ("dashboard_kpis", self.dashboard_kpis(), ["region_code"]),
        ]
        return datatests.assert_unique(tables)

    def assert_accepted_values(self) -> DataFrame:
        fwp, fv, dq = self.fct_wages_prices(), self.fct_vacancies(), self.dashboard_quarterly_tightness()
        return datatests.assert_accepted_values(
            [
                ("fct_wages_prices", fwp, "wage_status", "period", STATUS_VALUES),
                ("fct_wages_prices", fwp, "cpi_status", "period", STATUS_VALUES),
                ("fct_vacancies", fv, "status", "quarter_end", STATUS_VALUES),
                ("fct_vacancies", fv, "tightness_direction_qoq", "quarter_end", DIRECTION_VALUES),
                ("dashboard_quarterly_tightness", dq, "tightness_direction_qoq", "quarter_end", DIRECTION_VALUES),
            ]
        )

    def assert_single_row(self) -> DataFrame:
        return datatests.assert_single_row(self.dashboard_kpis(), self.unemployment)

    def assert_monthly_continuity(self) -> DataFrame:
        return datatests.assert_monthly_continuity(
            {
                "dim_month": (self.dim_month(), "month_start"),
                "fct_labour_market_periodic": (self.fct_labour_market_periodic(), "period"),
                "dashboard_monthly_trends": (self.dashboard_monthly_trends(), "period"),
            }
        )

    def assert_quarterly_continuity(self) -> DataFrame:
        return datatests.assert_quarterly_continuity(self.fct_vacancies())

    def list_missing_months(self) -> DataFrame:
        return datatests.list_missing_months(self.fct_wages_prices())

    def assert_complete_alignment(self) -> DataFrame:
        return datatests.assert_complete_alignment(self.wages, self.cpi, self.fct_wages_prices())

    def assert_real_wage_formula(self) -> DataFrame:
        return datatests.assert_real_wage_formula(self.fct_wages_prices())

    def assert_tightness_formula(self) -> DataFrame:
        return datatests.assert_tightness_formula(self.fct_vacancies())

    def assert_quarter_ends(self) -> DataFrame:
        return datatests.assert_quarter_ends(self.fct_vacancies())

    # -- report ------------------------------------------------------------------
    def headline_measures(self) -> DataFrame:
        return report.headline_measures(self.dashboard_kpis())

    def headline_labels(self) -> DataFrame:
        return report.headline_labels(self.dashboard_kpis())

    @_shared
    def real_wage_direction(self) -> DataFrame:
        return report.real_wage_direction(self.dashboard_monthly_trends())

    def calendar_labels(self) -> DataFrame:
        return report.calendar_labels(self.dim_month(), self.dashboard_quarterly_tightness())

    def apply_selection(self, years=DEFAULT_YEARS, direction: str | None = DEFAULT_DIRECTION) -> DataFrame:
        return report.apply_selection(
            self.real_wage_direction(), self.dashboard_quarterly_tightness(), list(years), direction
        )

    def monthly_measures(self) -> DataFrame:
        return report.monthly_measures(self.dashboard_monthly_trends())

    def quarterly_measures(self) -> DataFrame:
        return report.quarterly_measures(self.dashboard_quarterly_tightness())

    def measures_by_selection(self) -> DataFrame:
        return report.measures_by_selection(self.real_wage_direction(), self.dashboard_quarterly_tightness())

    def real_wage_outcomes(self) -> DataFrame:
        return report.real_wage_outcomes(self.real_wage_direction())

    def coverage_notes(self) -> DataFrame:
        return report.coverage_notes(self.dashboard_monthly_trends())

    def series_findings(self) -> DataFrame:
        return report.series_findings(self.dashboard_monthly_trends(), self.dashboard_quarterly_tightness())

    # -- comparisons --------------------------------------------------------------
    def vacancy_rate(self) -> DataFrame:
        self.prepare(VACANCIES, JOBS)
        return comparisons.vacancy_rate(self.vacancies, self.staging(JOBS))

    def beveridge_curve(self) -> DataFrame:
        self.prepare(VACANCIES, JOBS, UNEMPLOYMENT)
        return comparisons.beveridge_curve(self.vacancies, self.staging(JOBS), self.unemployment)

    def turning_points(self) -> DataFrame:
        """When unemployment and tightness turned."""
        self.prepare(UNEMPLOYMENT, VACANCIES)

        def series(df: DataFrame, date: str, measure: str) -> DataFrame:
            return df.select("region_code", F.lit(measure).alias("measure"), F.col(date).alias("period"), F.col(measure).alias("value"))

        rate = series(self.unemployment, "period", "unemployment_rate_pct")
        return cycles.turning_points(rate.union(series(self.fct_vacancies(), "quarter_end", "vacancies_per_100_unemployed")))

    def unemployment_forecast(self) -> DataFrame:
        return forecast.unemployment_forecast(self.unemployment)

    def regional_real_wage_dispersion(self) -> DataFrame:
        return comparisons.regional_real_wage_dispersion(self.fct_wages_prices())

    def regional_comparison(self) -> DataFrame:
        self.prepare(UNEMPLOYMENT, VACANCIES, WAGES, CPI)
        return comparisons.regional_comparison(
            self.fct_labour_market_periodic(), self.fct_wages_prices(), self.fct_vacancies()
        )

    def purchasing_power_losses(self) -> DataFrame:
        self.prepare(WAGES, CPI)
        return comparisons.purchasing_power_losses(self.wages, self.cpi)

    # -- audit -------------------------------------------------------------------
    def provisional_revisions(self) -> DataFrame:
        return audit.provisional_revisions(self.landing)

    def period_status_history(self) -> DataFrame:
        return audit.period_status_history(self.landing)

    def series_freshness(self) -> DataFrame:
        self.prepare(*SERIES)
        return audit.series_freshness(self.all_staging)

    def regional_tightness_ranking(self) -> DataFrame:
        return audit.regional_tightness_ranking(self.fct_vacancies())

    def real_wage_regional_share(self) -> DataFrame:
        return audit.real_wage_regional_share(self.fct_wages_prices())

    def duplicate_landings(self) -> DataFrame:
        blocks = audit.copied_blocks(self.landing)
        if self.materialize:
            # Stored, their size is known before the landed rows are joined with them.
            blocks = written_once(blocks, f"{self._staging_folder}/copied_blocks")
        return audit.duplicate_landings(self.landing, blocks)

    def year_over_year_change(self) -> DataFrame:
        self.prepare(WAGES, CPI)
        return audit.year_over_year_change(self.wages, self.cpi)

    def series_length_check(self) -> DataFrame:
        self.prepare(WAGES, CPI)
        return audit.series_length_check(self.wages, self.cpi)
