"""Reference SQL (DuckDB dialect) for report measures, audits and envelope reads."""

from __future__ import annotations

from wagepulse.operators.marts_sql import mart_query
from wagepulse.spec import SERIES

SEP = " · "

REPORT_SELECTS = {
    "headline_measures": """
SELECT region_code, unemployment_rate_pct / 100 AS latest_unemployment_rate,
  unemployed_thousands AS latest_unemployed_thousands,
  vacancies_per_100_unemployed AS latest_vacancies_per_100_unemployed,
  unfilled_vacancies_thousands AS latest_unfilled_vacancies_thousands,
  hourly_cao_wage_yoy_pct / 100 AS latest_nominal_wage_growth,
  cpi_inflation_yoy_pct / 100 AS latest_cpi_inflation, real_wage_growth_pct / 100 AS latest_real_wage_growth
FROM dashboard_kpis""",
    "headline_labels": f"""
SELECT region_code, ul AS unemployment_period_label, vl AS vacancy_period_label, wl AS wage_price_period_label,
  'Vacancies: ' || vs || '{SEP}' || vl AS vacancy_status_label,
  'Wages: ' || ws || '{SEP}CPI: ' || cs || '{SEP}' || wl AS wage_price_status_label,
  coalesce(tightness_direction_qoq, 'not available') AS latest_tightness_direction,
  'Unemployment ' || ul || ' | ' || 'Vacancies: ' || vs || '{SEP}' || vl || ' | ' ||
    'Wages: ' || ws || '{SEP}CPI: ' || cs || '{SEP}' || wl AS report_status_note
FROM (
  SELECT *, coalesce(strftime(unemployment_period, '%b %Y'), 'not available') AS ul,
    coalesce(strftime(vacancy_period, '%b %Y'), 'not available') AS vl,
    coalesce(strftime(wage_price_period, '%b %Y'), 'not available') AS wl,
    coalesce(vacancy_status, 'not available') AS vs, coalesce(wage_status, 'not available') AS ws,
    coalesce(cpi_status, 'not available') AS cs
  FROM dashboard_kpis
)""",
    "real_wage_direction": "SELECT * FROM real_wage_direction",
    "calendar_labels": """
SELECT region_code, 'year' AS label_kind, month_start, CAST(calendar_year AS VARCHAR) AS label, month_start AS sort_date FROM dim_month
UNION ALL
SELECT region_code, 'quarter', quarter_end, CAST(year(quarter_end) AS VARCHAR) || ' Q' || CAST(quarter(quarter_end) AS VARCHAR), quarter_end
FROM dashboard_quarterly_tightness""",
    "apply_selection": """
SELECT 'monthly_trends' AS table_name, region_code, period, real_wage_growth_pct AS measure FROM real_wage_direction
WHERE calendar_year IN (2022, 2023) AND real_wage_direction = 'Negative'
UNION ALL
SELECT 'quarterly_tightness', region_code, quarter_end, vacancies_per_100_unemployed FROM dashboard_quarterly_tightness
WHERE year(quarter_end) IN (2022, 2023)""",
    "monthly_measures": """
SELECT region_code, avg(unemployment_rate_pct) / 100 AS unemployment_rate, avg(unemployed_thousands) AS unemployed_thousands,
  avg(hourly_cao_wage_yoy_pct) / 100 AS nominal_wage_growth, avg(cpi_inflation_yoy_pct) / 100 AS cpi_inflation,
  avg(real_wage_growth_pct) / 100 AS real_wage_growth
FROM dashboard_monthly_trends GROUP BY region_code""",
    "quarterly_measures": """
SELECT region_code, avg(vacancies_per_100_unemployed) AS vacancies_per_100_unemployed,
  avg(unfilled_vacancies_thousands) AS unfilled_vacancies_thousands, avg(tightness_change_qoq) AS tightness_change_qoq
FROM dashboard_quarterly_tightness GROUP BY region_code""",
    "real_wage_outcomes": """
SELECT region_code, real_wage_direction, count(*) AS months,
  count(*) / sum(count(*)) OVER (PARTITION BY region_code) AS share
FROM real_wage_direction WHERE real_wage_direction IS NOT NULL GROUP BY region_code, real_wage_direction""",
    "coverage_notes": f"""
SELECT region_code,
  CASE WHEN r = 0 THEN 'No data for this selection'
       ELSE 'Coverage: ' || strftime(first_real, '%b %Y') || ' onward{SEP}Months with available data only' END AS real_wage_note,
  CASE WHEN w + c + r = 0 THEN 'No data for this selection'
       WHEN w + r = 0 THEN 'CPI only for this selection'
       ELSE 'Coverage: CPI from ' || strftime(first_cpi, '%b %Y') || '{SEP}Wage growth from ' || strftime(first_wage, '%b %Y') END AS wage_inflation_note
FROM (
  SELECT region_code, count(hourly_cao_wage_yoy_pct) AS w, count(cpi_inflation_yoy_pct) AS c, count(real_wage_growth_pct) AS r,
    min(period) FILTER (WHERE real_wage_growth_pct IS NOT NULL) AS first_real,
    min(period) FILTER (WHERE cpi_inflation_yoy_pct IS NOT NULL) AS first_cpi,
    min(period) FILTER (WHERE hourly_cao_wage_yoy_pct IS NOT NULL) AS first_wage
  FROM dashboard_monthly_trends GROUP BY region_code
)""",
    "series_findings": """
SELECT region_code, measure,
  arg_min(d, d) AS first_period, arg_min(v, d) AS first_value,
  arg_max(d, (v, -epoch(d))) AS peak_period, max(v) AS peak_value,
  max(d) AS latest_period, arg_max(v, d) AS latest_value
FROM (
  SELECT region_code, 'unemployment_rate_pct' AS measure, period AS d, unemployment_rate_pct AS v FROM dashboard_monthly_trends
  UNION ALL SELECT region_code, 'real_wage_growth_pct', period, real_wage_growth_pct FROM dashboard_monthly_trends
  UNION ALL SELECT region_code, 'vacancies_per_100_unemployed', quarter_end, vacancies_per_100_unemployed FROM dashboard_quarterly_tightness
) WHERE v IS NOT NULL GROUP BY ALL""",
    "series_freshness": "\nUNION ALL\n".join(
        f"""SELECT '{s.staging_table}' AS table_name, region_code, {s.date_column} AS last_period, retrieved_at_utc,
  CAST((SELECT {"year(max(" + s.date_column + ")) * 4 + quarter(max(" + s.date_column + "))" if s.frequency == "quarterly" else "year(max(" + s.date_column + ")) * 12 + month(max(" + s.date_column + "))"} FROM {s.staging_table})
       - {"(year(" + s.date_column + ") * 4 + quarter(" + s.date_column + "))" if s.frequency == "quarterly" else "(year(" + s.date_column + ") * 12 + month(" + s.date_column + "))"} AS BIGINT) AS periods_behind
FROM {s.staging_table} QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY {s.date_column} DESC) = 1"""
        for s in SERIES
    ),
    "regional_tightness_ranking": """
SELECT quarter_end, CAST(rank AS INT) AS rank, region_code, vacancies_per_100_unemployed, tightness_direction_qoq FROM (
  SELECT *, row_number() OVER (PARTITION BY quarter_end ORDER BY vacancies_per_100_unemployed DESC, region_code) AS rank
  FROM fct_vacancies WHERE region_code <> 'NT00' AND vacancies_per_100_unemployed IS NOT NULL
) WHERE rank <= 10""",
    "real_wage_regional_share": """
SELECT period, count(*) AS regions_with_data, count(*) FILTER (WHERE real_wage_growth_pct < 0) AS regions_negative,
  count(*) FILTER (WHERE real_wage_growth_pct < 0) / count(*) AS share_negative,
  avg(real_wage_growth_pct) AS mean_real_wage_growth_pct, bool_or(is_provisional) AS any_provisional
FROM fct_wages_prices WHERE region_code <> 'NT00' AND real_wage_growth_pct IS NOT NULL GROUP BY period""",
    "year_over_year_change": """
SELECT 'wages' AS series, c.region_code, c.period, c.hourly_cao_wage_index_2020 AS index_value,
  p.hourly_cao_wage_index_2020 AS prior_index,
  (c.hourly_cao_wage_index_2020 / nullif(p.hourly_cao_wage_index_2020, 0) - 1) * 100 AS computed_yoy_pct,
  c.hourly_cao_wage_yoy_pct AS published_yoy_pct,
  (round((c.hourly_cao_wage_index_2020 / nullif(p.hourly_cao_wage_index_2020, 0) - 1) * 100 * 10.0) / 10.0 + 0.0) - c.hourly_cao_wage_yoy_pct AS difference_pp
FROM wages_monthly c JOIN wages_monthly p ON p.region_code = c.region_code AND p.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)
UNION ALL
SELECT 'cpi', c.region_code, c.period, c.cpi_index_2025, p.cpi_index_2025,
  (c.cpi_index_2025 / nullif(p.cpi_index_2025, 0) - 1) * 100, c.cpi_inflation_yoy_pct,
  (round((c.cpi_index_2025 / nullif(p.cpi_index_2025, 0) - 1) * 100 * 10.0) / 10.0 + 0.0) - c.cpi_inflation_yoy_pct
FROM cpi_monthly c JOIN cpi_monthly p ON p.region_code = c.region_code AND p.period = CAST(c.period - INTERVAL 12 MONTH AS DATE)""",
    "series_length_check": """
SELECT coalesce(w.region_code, c.region_code) AS region_code, coalesce(w.n, 0) AS wage_observations,
  coalesce(c.n, 0) AS cpi_observations, coalesce(w.n, 0) = coalesce(c.n, 0) AS same_length
FROM (SELECT region_code, count(*) AS n FROM wages_monthly GROUP BY 1) w
FULL JOIN (SELECT region_code, count(*) AS n FROM cpi_monthly GROUP BY 1) c USING (region_code)""",
    "provisional_revisions": "\nUNION ALL\n".join(
        [
            f"""SELECT * FROM (
  SELECT table_id, region_code, source_period, measure, count(DISTINCT snapshot_id) AS retrievals,
    CAST(arg_min(retrieved_at, (retrieved_at, snapshot_id)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_retrieved_at,
    arg_min(value, (retrieved_at, snapshot_id)) AS first_value,
    CAST(arg_max(retrieved_at, (retrieved_at, snapshot_id)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS latest_retrieved_at,
    arg_max(value, (retrieved_at, snapshot_id)) AS latest_value,
    arg_max(value, (retrieved_at, snapshot_id)) - arg_min(value, (retrieved_at, snapshot_id)) AS revision,
    min(value) <> max(value) AS revised
  FROM (
    {" UNION ALL ".join(f"SELECT table_id, region_code, periods AS source_period, '{m.column}' AS measure, {m.raw} AS value, retrieved_at, snapshot_id FROM {s.name}_b WHERE basic_rule IS NULL AND post_cutoff AND NOT repeated AND {m.raw} IS NOT NULL" for m in s.measures)}
  ) GROUP BY ALL
) WHERE retrievals >= 2"""
            for s in SERIES
        ]
    ),
}

LANDING_SELECTS = {
    "read_snapshot": """
SELECT r.snapshot_id, r.position, r.source_table, e.table_id, CAST(e.retrieved_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS retrieved_at_utc,
  r.region_code, r.periods
FROM (
  SELECT DISTINCT snapshot_id, position, 'unemployment_rows' AS source_table, region_code, periods FROM unemployment_rows
  UNION ALL SELECT DISTINCT snapshot_id, position, 'vacancy_rows', region_code, periods FROM vacancy_rows
  UNION ALL SELECT DISTINCT snapshot_id, position, 'wage_rows', region_code, periods FROM wage_rows
  UNION ALL SELECT DISTINCT snapshot_id, position, 'cpi_rows', region_code, periods FROM cpi_rows
) r JOIN envr e ON e.snapshot_id = r.snapshot_id
WHERE e.readable AND e.resource = 'TypedDataSet'""",
    "envelope_audit": """
SELECT e.snapshot_id, e.table_id, e.resource, e.readable, e.row_count AS declared_rows,
  CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows, e.row_count = coalesce(a.n, 0) AS count_matches,
  CASE WHEN e.readable THEN CAST(trunc((epoch_us(e.landed_at) - epoch_us(e.retrieved_at)) / 1000000) AS BIGINT) END AS landing_delay_seconds
FROM envr e LEFT JOIN (
  SELECT snapshot_id, count(*) AS n FROM (
    SELECT snapshot_id, position FROM unemployment_rows UNION SELECT snapshot_id, position FROM vacancy_rows
    UNION SELECT snapshot_id, position FROM wage_rows UNION SELECT snapshot_id, position FROM cpi_rows
    UNION SELECT snapshot_id, position FROM period_status
  ) GROUP BY snapshot_id
) a USING (snapshot_id)""",
    "period_status_history": """
SELECT table_id, period_key, count(DISTINCT snapshot_id) AS retrievals,
  CAST(min(retrieved_at) FILTER (WHERE status = 'Voorlopig') AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_provisional_at,
  CAST(min(retrieved_at) FILTER (WHERE status = 'Definitief') AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_final_at,
  coalesce(max(retrieved_at) FILTER (WHERE status = 'Voorlopig') > min(retrieved_at) FILTER (WHERE status = 'Definitief'), false) AS reverted,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Voorlopig', 'Definitief')) AS other_statuses
FROM ps_distinct p JOIN envr e USING (snapshot_id)
WHERE e.readable AND e.resource = 'Periods' AND e.table_id IN ('84545ENG', '85663ENG', '86141ENG')
GROUP BY ALL""",
    "duplicate_landings": """
SELECT * FROM (
  SELECT 'unemployment_rows' AS table_name, snapshot_id || '/' || position AS landing_key, count(*) AS copies, count(DISTINCT to_json(x)) = 1 AS identical FROM unemployment_rows x GROUP BY snapshot_id, position
  UNION ALL SELECT 'vacancy_rows', snapshot_id || '/' || position, count(*), count(DISTINCT to_json(x)) = 1 FROM vacancy_rows x GROUP BY snapshot_id, position
  UNION ALL SELECT 'wage_rows', snapshot_id || '/' || position, count(*), count(DISTINCT to_json(x)) = 1 FROM wage_rows x GROUP BY snapshot_id, position
  UNION ALL SELECT 'cpi_rows', snapshot_id || '/' || position, count(*), count(DISTINCT to_json(x)) = 1 FROM cpi_rows x GROUP BY snapshot_id, position
  UNION ALL SELECT 'period_status', snapshot_id || '/' || position, count(*), count(DISTINCT to_json(x)) = 1 FROM period_status x GROUP BY snapshot_id, position
  UNION ALL SELECT 'odata_pages', fetch_id || '/' || page_no, count(*), count(DISTINCT to_json({'t': table_id, 'b': body})) = 1 FROM odata_pages GROUP BY fetch_id, page_no
) WHERE copies > 1""",
}

REPORT_SQL = {name: mart_query(sql) for name, sql in {**REPORT_SELECTS, **LANDING_SELECTS}.items()}
