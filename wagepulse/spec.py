"""Series definitions that drive every operator.

One frozen ``SeriesSpec`` per official series replaces four hand-written
copies of the same validation, load and check logic.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """A numeric field: raw column, source field name, staging column and bounds."""

    raw: str
    field: str
    column: str
    required: bool
    low: float
    low_inclusive: bool
    high: float | None = None
    high_inclusive: bool = True


@dataclass(frozen=True)
class SeriesSpec:
    name: str
    table_id: str
    row_table: str
    staging_table: str
    frequency: str  # "monthly" or "quarterly"
    cutoff: str
    date_column: str
    measures: tuple[Measure, ...]
    dimensions: tuple[tuple[str, str], ...] = ()
    uses_status: bool = True
    envelope_table: str = "snapshots"
    # Index and published growth columns, for recomputing year-on-year change.
    index_column: str | None = None
    growth_column: str | None = None

    @property
    def period_pattern(self) -> str:
        if self.frequency == "monthly":
            return r"\A[0-9]{4}MM(0[1-9]|1[0-2])\z"
        return r"\A[0-9]{4}KW0[1-4]\z"

    @property
    def date_name(self) -> str:
        return self.date_column


# Source table IDs of the series, as published by the statistics office.
UNEMPLOYMENT_TABLE_ID = "80590ENG"
VACANCIES_TABLE_ID = "84545ENG"
WAGES_TABLE_ID = "85663ENG"
CPI_TABLE_ID = "86141ENG"
JOBS_TABLE_ID = "84166ENG"

# Period-metadata status labels: final and provisional.
STATUS_FINAL = "Definitief"
STATUS_PROVISIONAL = "Voorlopig"

# Region code of the national total.
NATIONAL_TOTAL = "NT00"

UNEMPLOYMENT = SeriesSpec(
    name="unemployment",
    table_id=UNEMPLOYMENT_TABLE_ID,
    row_table="unemployment_rows",
    staging_table="unemployment_monthly",
    frequency="monthly",
    cutoff="2015MM01",
    date_column="period",
    measures=(
        Measure("seasonally_adjusted_6", "SeasonallyAdjusted_6", "unemployed_thousands",
                True, 0.0, True),
        Measure("seasonally_adjusted_8", "SeasonallyAdjusted_8", "unemployment_rate_pct",
                True, 0.0, True, 100.0, True),
    ),
    uses_status=False,
)

VACANCIES = SeriesSpec(
    name="vacancies",
    table_id=VACANCIES_TABLE_ID,
    row_table="vacancy_rows",
    staging_table="vacancies_quarterly",
    frequency="quarterly",
    cutoff="2015KW01",
    date_column="quarter_end",
    measures=(
        Measure("vacancies_seasonally_adjusted_unfilled_1",
                "VacanciesSeasonallyAdjustedUnfilled_1",
                "unfilled_vacancies_thousands", True, 0.0, True),
    ),
)

WAGES = SeriesSpec(
    name="wages",
    table_id=WAGES_TABLE_ID,
    row_table="wage_rows",
    staging_table="wages_monthly",
    frequency="monthly",
    cutoff="2020MM01",
    date_column="period",
    measures=(
        Measure("hourly_cao_wages_incl_special_payments_4",
                "HourlyCaoWagesInclSpecialPayments_4",
                "hourly_cao_wage_index_2020", True, 0.0, False),
        Measure("hourly_cao_wages_incl_special_payments_11",
                "HourlyCaoWagesInclSpecialPayments_11",
                "hourly_cao_wage_yoy_pct", False, -100.0, False, 100.0, True),
    ),
    # Pinned dimension codes; the trailing spaces are part of the code.
    dimensions=(
        ("cao_sector", "T001020"),
        ("sector_branches_sic2008", "T001081"),
        ("version", "A045600   "),
    ),
    index_column="hourly_cao_wage_index_2020",
    growth_column="hourly_cao_wage_yoy_pct",
)

CPI = SeriesSpec(
    name="cpi",
    table_id=CPI_TABLE_ID,
    row_table="cpi_rows",
    staging_table="cpi_monthly",
    frequency="monthly",
    cutoff="2020MM01",
    date_column="period",
    measures=(
        Measure("cpi_1", "CPI_1", "cpi_index_2025", True, 0.0, False),
        Measure("annual_rate_of_change_cpi_5", "AnnualRateOfChangeCPI_5",
                "cpi_inflation_yoy_pct", True, -100.0, False, 100.0, True),
    ),
    # Pinned expenditure category (all items); the trailing spaces are part of the code.
    dimensions=(("expenditure_categories", "T001112  "),),
    index_column="cpi_index_2025",
    growth_column="cpi_inflation_yoy_pct",
)

# Filled jobs complete the vacancy rate. They land apart, without period metadata.
JOBS = SeriesSpec(
    name="jobs",
    table_id=JOBS_TABLE_ID,
    row_table="job_rows",
    staging_table="jobs_quarterly",
    frequency="quarterly",
    cutoff="2015KW01",
    date_column="quarter_end",
    measures=(
        Measure("jobs_seasonally_adjusted_1", "JobsSeasonallyAdjusted_1",
                "filled_jobs_thousands", True, 0.0, True),
    ),
    uses_status=False,
    envelope_table="job_snapshots",
)

SERIES: tuple[SeriesSpec, ...] = (UNEMPLOYMENT, VACANCIES, WAGES, CPI)
SERIES_BY_NAME = {s.name: s for s in (*SERIES, JOBS)}
SERIES_BY_TABLE_ID = {s.table_id: s for s in SERIES}

# Validation rules in the order they are applied; a row reports the first it breaks.
RULES = (
    "envelope",
    "dimension",
    "period_missing",
    "period_format",
    "duplicate_period",
    "measure_missing",
    "measure_range",
    "status_missing",
    "status_unknown",
)
