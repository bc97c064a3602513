"""The raw landing zone: one Parquet table per landed entity.

Schemas are declared, never inferred, so a scan reads only the columns a job
selects and filters reach the Parquet reader.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_KEYS = "snapshot_id bigint, position int, region_code string, periods string"

_ENVELOPE = (
    "snapshot_id bigint, run_id bigint, source string, table_id string, resource string, "
    "retrieved_at_utc string, row_count bigint, landed_at timestamp"
)

LANDING_SCHEMAS = {
    "snapshots": _ENVELOPE,
    "job_snapshots": _ENVELOPE,
    "job_rows": f"{_ROW_KEYS}, jobs_seasonally_adjusted_1 double",
    "unemployment_rows": (
        f"{_ROW_KEYS}, seasonally_adjusted_6 double, seasonally_adjusted_8 double"
    ),
    "vacancy_rows": f"{_ROW_KEYS}, vacancies_seasonally_adjusted_unfilled_1 double",
    "wage_rows": (
        f"{_ROW_KEYS}, cao_sector string, sector_branches_sic2008 string, version string, "
        "hourly_cao_wages_incl_special_payments_4 double, "
        "hourly_cao_wages_incl_special_payments_11 double"
    ),
    "cpi_rows": (
        f"{_ROW_KEYS}, expenditure_categories string, cpi_1 double, "
        "annual_rate_of_change_cpi_5 double"
    ),
    "period_status": (
        "snapshot_id bigint, position int, period_key string, title string, status string"
    ),
    "odata_pages": (
        "page_id bigint, fetch_id bigint, table_id string, page_no int, "
        "landed_at timestamp, body string"
    ),
}

ROW_TABLES = ("unemployment_rows", "vacancy_rows", "wage_rows", "cpi_rows")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(path)


@dataclass
class Landing:
    """Lazy handles on the landed tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> "Landing":
        """The same landing with other contents for some tables."""
        return Landing(self.spark, self.folder, dict(tables))

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    @property
    def envelopes(self) -> DataFrame:
        """Envelopes of the four main series and of period metadata."""
        return self.envelopes_in("snapshots")

    def envelopes_in(self, table: str) -> DataFrame:
        """A table's envelopes with parsed instants and readability, planned once per landing."""
        key = f"__envelopes_{table}"
        if key not in self._cache:
            from wagepulse.sources.envelopes import envelopes

            self._cache[key] = envelopes(self.table(table))
        return self._cache[key]

    @property
    def period_status(self) -> DataFrame:
        return self.table("period_status")

    @property
    def distinct_period_status(self) -> DataFrame:
        """Period metadata rows with landing copies removed, planned once per landing."""
        if "__period_status" not in self._cache:
            # Envelopes are dealt out once; copies are removed and keys counted where their rows then are.
            rows = self.period_status.select("snapshot_id", "position", "period_key", "status")
            self._cache["__period_status"] = rows.repartition("snapshot_id").distinct()
        return self._cache["__period_status"]

    def plan_shared_frames(self) -> None:
        """Plan the frames several series share, so concurrent builds reuse one plan each."""
        self.envelopes
        self.distinct_period_status

    @property
    def odata_pages(self) -> DataFrame:
        return self.table("odata_pages")

    def rows(self, row_table: str) -> DataFrame:
        return self.table(row_table)


def landed_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The files of landed tables: path, size and modification time; their contents are not read."""
    tables = f"{folder.rstrip('/')}/{{{','.join(names)}}}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    return files.select("path", "length", "modificationTime")


def landing_digest(spark: SparkSession, folder: str) -> str:
    """A name for exactly the files that have landed; any added, removed or rewritten file changes it."""
    files = landed_files(spark, folder, sorted(LANDING_SCHEMAS))
    number = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(number)).first()
    return hashlib.sha256(f"{folder} {count} {total}".encode()).hexdigest()[:24]


def landed_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all landed files."""
    return landed_files(spark, folder, sorted(LANDING_SCHEMAS)).agg(F.sum("length")).first()[0] or 0
