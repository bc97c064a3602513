"""All reference SQL statements by query name (DuckDB dialect over the landed tables)."""

from __future__ import annotations

import re

from wagepulse.operators.checks_sql import CHECKS_SQL
from wagepulse.operators.marts_sql import MARTS_SQL
from wagepulse.operators.report_sql import REPORT_SQL
from wagepulse.operators.staging_sql import NORMALIZE_SQL, rejected_rows_sql
from wagepulse.sources.odata_sql import ODATA_SQL

REFERENCE_SQL: dict[str, str] = {
    **NORMALIZE_SQL,
    "rejected_rows": rejected_rows_sql(),
    **MARTS_SQL,
    **CHECKS_SQL,
    **REPORT_SQL,
    **ODATA_SQL,
}

# Marts without SQL of their own; the statements that read them need them as tables.
MARTS_AS_TABLES = ("dim_month", "fct_vacancies")


def reads_marts(sql: str) -> bool:
    """Whether a statement reads a mart as a table, beside the landed ones."""
    return any(re.search(rf"(FROM|JOIN)\s+{name}\b", sql) for name in MARTS_AS_TABLES)
