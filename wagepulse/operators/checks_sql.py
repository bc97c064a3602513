"""Reference SQL (DuckDB dialect) for quality suites, load constraints and data tests."""

from __future__ import annotations

from wagepulse.operators.marts_sql import mart_query
from wagepulse.spec import SERIES


def _suite(table: str, row_checks: dict[str, str], date: str, unit: str, dup_name: str) -> str:
    """A suite as UNION ALL of named counts, sorted by name."""
    ordinal = f"year({date}) * 12 + month({date})" if unit == "month" else f"year({date}) * 4 + quarter({date})"
    parts = [
        f"SELECT '{name}' AS check_name, CAST(count(*) FILTER (WHERE coalesce({pred}, false)) AS BIGINT) AS failed_rows FROM {table}"
        for name, pred in row_checks.items()
    ]
    parts.append(
        f"SELECT '{dup_name}', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} GROUP BY region_code, {date})"
    )
    gap_name = "missing_months" if unit == "month" else "missing_quarters"
    parts.append(
        f"SELECT '{gap_name}', CAST(coalesce(sum(greatest(span - present, 0)), 0) AS BIGINT) FROM ("
        f"SELECT max({ordinal}) - min({ordinal}) + 1 AS span, count(DISTINCT {date}) AS present "
        f"FROM {table} WHERE {date} IS NOT NULL GROUP BY region_code)"
    )
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT check_name, failed_rows, failed_rows = 0 AS passed FROM (\n{union}\n) ORDER BY check_name"


STATUS_CHECK = "(status NOT IN ('final', 'provisional') OR is_provisional <> (status = 'provisional'))"

SUITES = {
    "unemployment_quality": _suite(
        "unemployment_monthly",
        {
            "invalid_values": "unemployed_thousands < 0 OR unemployment_rate_pct < 0 OR unemployment_rate_pct > 100",
            "unexpected_source_ids": "source_table_id <> '80590ENG'",
        },
        "period",
        "month",
        "duplicate_periods",
    ),
    "vacancy_quality": _suite(
        "vacancies_quarterly",
        {
            "invalid_quarter_ends": "NOT (month(quarter_end) % 3 = 0 AND quarter_end = last_day(quarter_end))",
            "invalid_status": STATUS_CHECK,
            "invalid_values": "unfilled_vacancies_thousands < 0",
            "unexpected_source_ids": "source_table_id <> '84545ENG'",
        },
        "quarter_end",
        "quarter",
        "duplicate_quarters",
    ),
    "wage_quality": _suite(
        "wages_monthly",
        {
            "invalid_month_starts": "day(period) <> 1",
            "invalid_status": STATUS_CHECK,
            "invalid_values": "hourly_cao_wage_index_2020 <= 0 OR hourly_cao_wage_yoy_pct <= -100 OR hourly_cao_wage_yoy_pct > 100",
            "unexpected_null_growth": "hourly_cao_wage_yoy_pct IS NULL AND year(period) <> 2020",
            "unexpected_source_ids": "source_table_id <> '85663ENG'",
        },
        "period",
        "month",
        "duplicate_periods",
    ),
    "cpi_quality": _suite(
        "cpi_monthly",
        {
            "invalid_month_starts": "day(period) <> 1",
            "invalid_status": STATUS_CHECK,
            "invalid_values": "cpi_index_2025 <= 0 OR cpi_inflation_yoy_pct <= -100 OR cpi_inflation_yoy_pct > 100",
            "unexpected_nulls": "cpi_index_2025 IS NULL OR cpi_inflation_yoy_pct IS NULL",
            "unexpected_source_ids": "source_table_id <> '86141ENG'",
        },
        "period",
        "month",
        "duplicate_periods",
    ),
}

QUALITY_GATE_SELECT = f"""
SELECT suite, check_name, failed_rows, failed_rows = 0 AS passed, bool_and(failed_rows = 0) OVER () AS gate_passed
FROM (
  SELECT 'unemployment' AS suite, * EXCLUDE (passed) FROM ({SUITES["unemployment_quality"]})
  UNION ALL SELECT 'vacancies', * EXCLUDE (passed) FROM ({SUITES["vacancy_quality"]})
  UNION ALL SELECT 'wages', * EXCLUDE (passed) FROM ({SUITES["wage_quality"]})
  UNION ALL SELECT 'cpi', * EXCLUDE (passed) FROM ({SUITES["cpi_quality"]})
)
ORDER BY suite, check_name"""


def _range_failure(spec) -> str:
    parts = []
    for m in spec.measures:
        v = m.column
        low = f"{v} < {m.low}" if m.low_inclusive else f"{v} <= {m.low}"
        bad = f"{low} OR isnan({v}) OR isinf({v})"
        if m.high is not None:
            bad += f" OR {v} > {m.high}" if m.high_inclusive else f" OR {v} >= {m.high}"
        parts.append(f"coalesce({bad}, false)")
    return " OR ".join(parts)


def _constraint_rows(spec) -> str:
    t, d = spec.staging_table, spec.date_column
    optional = {m.column for m in spec.measures if not m.required}
    cols = ["region_code", d, "source_period", *[m.column for m in spec.measures]]
    if spec.uses_status:
        cols += ["status", "source_status", "is_provisional"]
    cols += ["source_table_id", "retrieved_at_utc"]
    nulls = " OR ".join(f"{c} IS NULL" for c in cols if c not in optional)
    return f"""
SELECT '{t}' AS table_name, 'duplicate_key' AS constraint_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS failed_rows
  FROM (SELECT count(*) n FROM {t} WHERE region_code IS NOT NULL AND {d} IS NOT NULL GROUP BY region_code, {d})
UNION ALL SELECT '{t}', 'duplicate_source_period', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
  FROM (SELECT count(*) n FROM {t} WHERE region_code IS NOT NULL AND source_period IS NOT NULL GROUP BY region_code, source_period)
UNION ALL SELECT '{t}', 'null_value', CAST(count(*) FILTER (WHERE {nulls}) AS BIGINT) FROM {t}
UNION ALL SELECT '{t}', 'out_of_range', CAST(count(*) FILTER (WHERE {_range_failure(spec)}) AS BIGINT) FROM {t}"""


CONSTRAINT_VIOLATIONS_SELECT = "\nUNION ALL\n".join(_constraint_rows(s) for s in SERIES)


def _key_text(cols: list[str], dates: set[str]) -> str:
    parts = [f"strftime({c}, '%Y-%m-%d')" if c in dates else f"CAST({c} AS VARCHAR)" for c in cols]
    return "concat_ws('|', " + ", ".join(parts) + ")"


def _not_null_rows() -> str:
    tables = []
    for s in SERIES:
        cols = ["region_code", s.date_column, "source_period", *[m.column for m in s.measures]]
        if s.uses_status:
            cols += ["status", "source_status", "is_provisional"]
        cols += ["source_table_id", "retrieved_at_utc"]
        tables.append((s.staging_table, [c for c in cols if c != "hourly_cao_wage_yoy_pct"], ["region_code", s.date_column]))
    fwp_cols = [
        "region_code", "period", "wage_source_period", "cpi_source_period", "hourly_cao_wage_index_2020",
        "hourly_cao_wage_yoy_pct", "cpi_index_2025", "cpi_inflation_yoy_pct", "real_wage_growth_pct",
        "nominal_minus_inflation_pp", "wage_status", "cpi_status", "is_provisional", "wage_retrieved_at_utc",
        "cpi_retrieved_at_utc",
    ]
    tables.append(("fct_wages_prices", fwp_cols, ["region_code", "period"]))
    tables.append((
        "fct_vacancies",
        ["region_code", "quarter_end", "vacancy_source_period", "unfilled_vacancies_thousands", "status",
         "is_provisional", "tightness_direction_qoq"],
        ["region_code", "quarter_end"],
    ))
    tables.append(("dashboard_kpis", ["region_code", "unemployment_period", "vacancy_period", "wage_price_period"], ["region_code"]))
    dates = {"period", "quarter_end"}
    parts = []
    for t, cols, keys in tables:
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_key_text(keys, dates)} AS key_value FROM {t} WHERE {c} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


def _unique_rows() -> str:
    tables = []
    for s in SERIES:
        tables.append((s.staging_table, ["region_code", s.date_column]))
        tables.append((s.staging_table, ["region_code", "source_period"]))
    tables += [
        ("dim_month", ["region_code", "month_start"]),
        ("fct_wages_prices", ["region_code", "period"]),
        ("fct_labour_market_periodic", ["region_code", "period"]),
        ("fct_vacancies", ["region_code", "quarter_end"]),
        ("dashboard_monthly_trends", ["region_code", "period"]),
        ("dashboard_quarterly_tightness", ["region_code", "quarter_end"]),
        ("dashboard_kpis", ["region_code"]),
    ]
    dates = {"period", "quarter_end", "month_start"}
    parts = []
    for t, keys in tables:
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        key_list = ", ".join(keys)
        parts.append(
            f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, {_key_text(keys, dates)} AS key_value, "
            f"count(*) AS occurrences FROM {t} WHERE {not_null} GROUP BY {key_list} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


DATA_TEST_SELECTS = {
    "assert_not_null": _not_null_rows(),
    "assert_unique": _unique_rows(),
    "assert_accepted_values": """
SELECT 'fct_wages_prices' AS table_name, 'wage_status' AS column_name, region_code, period, wage_status AS bad_value
  FROM fct_wages_prices WHERE wage_status NOT IN ('final', 'provisional')
UNION ALL SELECT 'fct_wages_prices', 'cpi_status', region_code, period, cpi_status
  FROM fct_wages_prices WHERE cpi_status NOT IN ('final', 'provisional')
UNION ALL SELECT 'fct_vacancies', 'status', region_code, quarter_end, status
  FROM fct_vacancies WHERE status NOT IN ('final', 'provisional')
UNION ALL SELECT 'fct_vacancies', 'tightness_direction_qoq', region_code, quarter_end, tightness_direction_qoq
  FROM fct_vacancies WHERE tightness_direction_qoq NOT IN ('tighter', 'looser', 'unchanged', 'not_available')
UNION ALL SELECT 'dashboard_quarterly_tightness', 'tightness_direction_qoq', region_code, quarter_end, tightness_direction_qoq
  FROM dashboard_quarterly_tightness WHERE tightness_direction_qoq NOT IN ('tighter', 'looser', 'unchanged', 'not_available')""",
    "assert_single_row": """
SELECT coalesce(e.region_code, k.region_code) AS region_code, CAST(coalesce(k.n, 0) AS BIGINT) AS row_count
FROM (SELECT DISTINCT region_code FROM unemployment_monthly) e
FULL JOIN (SELECT region_code, count(*) AS n FROM dashboard_kpis GROUP BY region_code) k USING (region_code)
WHERE coalesce(k.n, 0) <> 1 OR e.region_code IS NULL""",
    "assert_monthly_continuity": """
SELECT * FROM (
  SELECT 'dim_month' AS table_name, region_code, max(year(month_start) * 12 + month(month_start)) - min(year(month_start) * 12 + month(month_start)) + 1 AS months_spanned, count(*) AS row_count FROM dim_month GROUP BY region_code
  UNION ALL SELECT 'fct_labour_market_periodic', region_code, max(year(period) * 12 + month(period)) - min(year(period) * 12 + month(period)) + 1, count(*) FROM fct_labour_market_periodic GROUP BY region_code
  UNION ALL SELECT 'dashboard_monthly_trends', region_code, max(year(period) * 12 + month(period)) - min(year(period) * 12 + month(period)) + 1, count(*) FROM dashboard_monthly_trends GROUP BY region_code
) WHERE months_spanned <> row_count""",
    "assert_quarterly_continuity": """
SELECT region_code, quarters_spanned, row_count FROM (
  SELECT region_code, max(year(quarter_end) * 4 + quarter(quarter_end)) - min(year(quarter_end) * 4 + quarter(quarter_end)) + 1 AS quarters_spanned,
         count(*) AS row_count FROM fct_vacancies GROUP BY region_code
) WHERE quarters_spanned <> row_count""",
    "list_missing_months": """
SELECT region_code, CAST(m AS DATE) AS missing_month FROM (
  SELECT region_code, unnest(generate_series(CAST(min(period) AS TIMESTAMP), CAST(max(period) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
  FROM fct_wages_prices GROUP BY region_code
) s WHERE NOT EXISTS (SELECT 1 FROM fct_wages_prices f WHERE f.region_code = s.region_code AND f.period = CAST(s.m AS DATE))""",
    "assert_complete_alignment": """
SELECT coalesce(e.region_code, f.region_code) AS region_code, coalesce(e.period, f.period) AS period,
       CASE WHEN f.region_code IS NULL THEN 'missing_from_mart' ELSE 'unexpected_in_mart' END AS problem
FROM (SELECT DISTINCT w.region_code, w.period FROM wages_monthly w JOIN cpi_monthly c USING (region_code, period)
      WHERE w.hourly_cao_wage_yoy_pct IS NOT NULL) e
FULL JOIN (SELECT DISTINCT region_code, period FROM fct_wages_prices) f USING (region_code, period)
WHERE e.region_code IS NULL OR f.region_code IS NULL""",
    "assert_real_wage_formula": """
SELECT region_code, period, real_wage_growth_pct, expected FROM (
  SELECT region_code, period, real_wage_growth_pct,
    ((1 + hourly_cao_wage_yoy_pct / 100) / nullif(1 + cpi_inflation_yoy_pct / 100, 0) - 1) * 100 AS expected
  FROM fct_wages_prices
) WHERE coalesce(abs(real_wage_growth_pct - expected) > 0.0001 OR ((real_wage_growth_pct IS NULL) <> (expected IS NULL)), false)""",
    "assert_tightness_formula": """
SELECT region_code, quarter_end, vacancies_per_100_unemployed, expected FROM (
  SELECT region_code, quarter_end, vacancies_per_100_unemployed,
    unfilled_vacancies_thousands / nullif(unemployed_thousands, 0) * 100 AS expected
  FROM fct_vacancies
) WHERE abs(vacancies_per_100_unemployed - expected) > 0.01""",
    "assert_quarter_ends": """
SELECT region_code, quarter_end FROM fct_vacancies
WHERE NOT coalesce(month(quarter_end) % 3 = 0 AND quarter_end = last_day(quarter_end), false)""",
}

CHECKS_SQL = {
    **{name: mart_query(sql) for name, sql in SUITES.items()},
    "quality_gate": mart_query(QUALITY_GATE_SELECT),
    "constraint_violations": mart_query(CONSTRAINT_VIOLATIONS_SELECT),
    **{name: mart_query(sql) for name, sql in DATA_TEST_SELECTS.items()},
}
