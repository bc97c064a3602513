"""Full refreshes: staging loads, the gated mart build, exports and data tests.

Every write goes to a new version folder and becomes visible only when the
whole step succeeds, so a stopped run can simply be rerun.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepulse.operators.quality import constraint_violations
from wagepulse.plans.build import StatsBuild
from wagepulse.sources.csv import ExportReceipt, export_table, receipts_frame, write_csv
from wagepulse.sources.warehouse import Warehouse
from wagepulse.spec import SERIES

QUARANTINE_TABLE = "rejected_rows"
RECEIPT_SCHEMA = "table_name string, region_code string, row_count bigint, first_period date, last_period date"


def load_receipts(staged: dict[str, DataFrame]) -> DataFrame:
    """Coverage per loaded table and region: rows, first and last period."""
    parts = []
    for spec in SERIES:
        if spec.name not in staged:
            continue
        date = spec.date_column
        parts.append(
            staged[spec.name]
            .groupBy("region_code")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(date).alias("first_period"),
                F.max(date).alias("last_period"),
            )
            .select(F.lit(spec.staging_table).alias("table_name"), "*")
        )
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], RECEIPT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def loadable_tables(build: StatsBuild) -> dict[str, bool]:
    """Per series name: true when the candidate staging table may replace the stored one.

    It must have rows and no constraint violation (one small aggregate).
    """
    violations = constraint_violations(build.all_staging)
    failed = {
        r["table_name"]
        for r in violations.groupBy("table_name").agg(F.sum("failed_rows").alias("n")).where("n > 0").collect()
    }
    return {s.name: s.staging_table not in failed and not build.staging(s).isEmpty() for s in SERIES}


def refresh_staging(build: StatsBuild, warehouse: Warehouse) -> DataFrame:
    """Replace each staging table that passes its constraints; return the load receipts.

    A table that fails keeps its previous version and gives no receipt rows.
    The quarantined rows are published alongside as ``rejected_rows``.
    """
    ok = loadable_tables(build)
    to_load = {s.staging_table: build.staging(s) for s in SERIES if ok[s.name]}
    # The quarantine of failing rows, with their first failed rule, is
    # published with every load.
    to_load[QUARANTINE_TABLE] = build.rejected_rows()
    warehouse.publish(to_load)
    stored = {s.name: warehouse.read(s.staging_table) for s in SERIES if ok[s.name]}
    return load_receipts(stored)


def dashboard_exports(build: StatsBuild, folder: str) -> DataFrame:
    """Write the four report tables as CSV folders under ``folder``; one receipt per file."""
    tables = [
        ("dim_month", build.dim_month(), ["region_code", "month_start"]),
        ("monthly_trends", build.dashboard_monthly_trends(), ["region_code", "period"]),
        ("quarterly_tightness", build.dashboard_quarterly_tightness(), ["region_code", "quarter_end"]),
        ("headline_kpis", build.dashboard_kpis(), ["region_code"]),
    ]
    receipts: list[ExportReceipt] = [
        export_table(name, df, os.path.join(folder, name), order) for name, df, order in tables
    ]
    return receipts_frame(build.spark, receipts)


def register_views(build: StatsBuild) -> list[str]:
    """Staging tables and marts as temporary views for analyst SQL."""
    views = {s.staging_table: build.staging(s) for s in SERIES}
    views.update(
        {
            "dim_month": build.dim_month(),
            "fct_wages_prices": build.fct_wages_prices(),
            "fct_labour_market_periodic": build.fct_labour_market_periodic(),
            "fct_vacancies": build.fct_vacancies(),
            "agg_wages_prices_annual": build.agg_wages_prices_annual(),
            "dashboard_kpis": build.dashboard_kpis(),
            "dashboard_monthly_trends": build.dashboard_monthly_trends(),
            "dashboard_quarterly_tightness": build.dashboard_quarterly_tightness(),
        }
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def run_query(build: StatsBuild, sql_text: str) -> DataFrame:
    """Run an analyst's SQL query over staging and marts, read-only.

    The text is wrapped as a subquery, so statements that are not queries
    (DDL, inserts, commands) fail to parse instead of running.
    """
    register_views(build)
    text = sql_text.strip().rstrip(";").strip()
    return build.spark.sql(f"SELECT * FROM (\n{text}\n) AS analyst_query")


def export_csv(build: StatsBuild, sql_text: str, path: str) -> DataFrame:
    """Export an analyst query's result to CSV; report its row and column counts."""
    result = run_query(build, sql_text)
    rows = write_csv(result, path, allow_empty=True)
    return build.spark.createDataFrame([(path, rows, len(result.columns))], "path string, row_count bigint, column_count int")


DATA_TESTS = (
    "assert_not_null",
    "assert_unique",
    "assert_accepted_values",
    "assert_single_row",
    "assert_monthly_continuity",
    "assert_quarterly_continuity",
    "list_missing_months",
    "assert_complete_alignment",
    "assert_real_wage_formula",
    "assert_tightness_formula",
    "assert_quarter_ends",
)


def build_data_tests(build: StatsBuild) -> DataFrame:
    """Every data test with its count of offending rows; a test passes at zero."""
    parts = [
        getattr(build, name)().agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("test_name"), "failing_rows"
        )
        for name in DATA_TESTS
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failing_rows") == 0)


MART_OUTPUTS = (
    "dim_month",
    "fct_wages_prices",
    "fct_labour_market_periodic",
    "fct_vacancies",
    "dashboard_kpis",
    "dashboard_monthly_trends",
    "dashboard_quarterly_tightness",
    "agg_wages_prices_annual",
)


def refresh_all(build: StatsBuild, warehouse: Warehouse, export_folder: str) -> DataFrame:
    """One full refresh from landed envelopes to staging, marts, checks and exports.

    Everything is built from this landing alone, whatever was loaded before.
    Staging, quarantine and marts are written as new versions and become
    current in one commit, after all of them and the exports are complete. If
    the quality gate fails, no table changes, and marts and exports report a
    null row count.
    """
    spark = build.spark
    ok = loadable_tables(build)
    loaded = {s.name: build.staging(s) for s in SERIES if ok[s.name]}
    counts: list[tuple[str, int | None]] = [(f"normalize_{s.name}", build.staging(s).count()) for s in SERIES]
    counts.append(("refresh_staging", load_receipts(loaded).count()))
    gate_rows = build.quality_gate().collect()
    counts.append(("quality_gate", len(gate_rows)))

    if gate_rows and all(r["gate_passed"] for r in gate_rows):
        tables = {s.staging_table: loaded[s.name] for s in SERIES if ok[s.name]}
        tables |= {QUARANTINE_TABLE: build.rejected_rows()} | {name: getattr(build, name)() for name in MART_OUTPUTS}
        versions = warehouse.stage(tables)
        # A fresh folder per run: a rerun never appends to an earlier export.
        exports = dashboard_exports(build, os.path.join(export_folder, f"run={uuid.uuid4().hex}"))
        warehouse.commit(versions)
        counts += [(name, warehouse.read(name).count()) for name in MART_OUTPUTS]
        counts.append(("dashboard_exports", exports.count()))
    else:
        counts += [(name, None) for name in (*MART_OUTPUTS, "dashboard_exports")]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
