"""Reference SQL (DuckDB dialect) for the validated staging tables.

An independent statement of the row rules and envelope choice, used by the
tests to check the DataFrame jobs. Views named like the landed tables must
exist. ``with_staging(names, select)`` prefixes a final SELECT with the CTEs
that define the staging tables it reads.
"""

from __future__ import annotations

from wagepulse.functions.periods import cutoff_date
from wagepulse.functions.timestamps import ISO_INSTANT_PATTERN
from wagepulse.spec import CPI, SERIES, STATUS_FINAL, STATUS_PROVISIONAL, UNEMPLOYMENT, VACANCIES, WAGES, SeriesSpec

_INSTANT_RE = ISO_INSTANT_PATTERN.replace(r"\A", "").replace(r"\z", "")

# Envelopes with parsed instants and readability.
ENVELOPES_SQL = f"""
env AS MATERIALIZED (
  SELECT snapshot_id, run_id, source, table_id, resource, row_count, landed_at,
         CASE WHEN regexp_full_match(retrieved_at_utc, '{_INSTANT_RE}')
              THEN try_cast(retrieved_at_utc AS TIMESTAMPTZ) END AS retrieved_at
  FROM snapshots
),
envr AS (
  SELECT *, coalesce(table_id IS NOT NULL AND table_id <> '' AND retrieved_at IS NOT NULL, false) AS readable
  FROM env
),
ps_distinct AS (SELECT DISTINCT ON (snapshot_id, position) * FROM period_status),
ps_repeated AS (
  SELECT DISTINCT snapshot_id FROM ps_distinct GROUP BY snapshot_id, period_key HAVING count(*) > 1
)"""


def _period_sql(spec: SeriesSpec) -> tuple[str, str]:
    if spec.frequency == "monthly":
        fmt = "[0-9]{4}MM(0[1-9]|1[0-2])"
        date = "make_date(CAST(substr(periods,1,4) AS INT), CAST(substr(periods,7,2) AS INT), 1)"
    else:
        fmt = "[0-9]{4}KW0[1-4]"
        date = "last_day(make_date(CAST(substr(periods,1,4) AS INT), CAST(substr(periods,8,1) AS INT) * 3, 1))"
    ok = f"coalesce(regexp_full_match(periods, '{fmt}') AND substr(periods,1,4) <> '0000', false)"
    return ok, date


def _range_sql(m) -> str:
    v = m.raw
    low = f"{v} >= {m.low}" if m.low_inclusive else f"{v} > {m.low}"
    ok = f"(isfinite({v}) AND {low}"
    if m.high is not None:
        ok += f" AND {v} <= {m.high}" if m.high_inclusive else f" AND {v} < {m.high}"
    return ok + ")"


def evaluated_cte(spec: SeriesSpec) -> str:
    """CTEs ``<name>_ev``: every distinct row with its first failing rule."""
    n = spec.name
    fmt_ok, date = _period_sql(spec)
    dims = " AND ".join(f"{c} IS NOT DISTINCT FROM '{code}'" for c, code in spec.dimensions) or "true"
    missing = " OR ".join(f"{m.raw} IS NULL" for m in spec.measures if m.required) or "false"
    bad = " OR ".join(
        f"NOT {_range_sql(m)}" if m.required else f"({m.raw} IS NOT NULL AND NOT {_range_sql(m)})"
        for m in spec.measures
    )
    cutoff = cutoff_date(spec.cutoff, spec.frequency)
    if spec.uses_status:
        meta = f"""
{n}_meta AS (
  SELECT e.run_id, max(e.snapshot_id) AS meta_snapshot_id
  FROM envr e LEFT JOIN ps_repeated r ON r.snapshot_id = e.snapshot_id
  WHERE e.readable AND e.resource = 'Periods'
  GROUP BY e.run_id
  HAVING count(*) = 1 AND bool_and(e.table_id = '{spec.table_id}' AND r.snapshot_id IS NULL)
),"""
        meta_join = f"LEFT JOIN {n}_meta m ON m.run_id = e.run_id"
        meta_col = "m.meta_snapshot_id"
    else:
        meta, meta_join, meta_col = "", "", "CAST(NULL AS BIGINT)"
    status_part = ""
    if spec.uses_status:
        status_part = f"""
{n}_s AS (
  SELECT b.*, ps.status AS source_status, ps.period_key IS NOT NULL AS status_found
  FROM {n}_b b
  LEFT JOIN ps_distinct ps
    ON b.basic_rule IS NULL AND b.post_cutoff AND ps.snapshot_id = b.meta_snapshot_id AND ps.period_key = b.periods
),
{n}_ev AS MATERIALIZED (
  SELECT *,
    CASE WHEN NOT envelope_ok OR meta_snapshot_id IS NULL THEN 'envelope'
         WHEN basic_rule IS NOT NULL THEN basic_rule
         WHEN NOT post_cutoff THEN NULL
         WHEN NOT status_found THEN 'status_missing'
         WHEN source_status IS NULL OR source_status NOT IN ('{STATUS_FINAL}', '{STATUS_PROVISIONAL}') THEN 'status_unknown'
    END AS rule
  FROM {n}_s
)"""
    else:
        status_part = f"""
{n}_ev AS MATERIALIZED (SELECT *, CAST(NULL AS VARCHAR) AS source_status, basic_rule AS rule FROM {n}_b)"""
    return f"""{meta}
{n}_distinct AS (SELECT DISTINCT ON (snapshot_id, position) * FROM {spec.row_table}),
{n}_r1 AS (
  SELECT *, ({dims}) AS dim_ok, (periods IS NULL OR periods = '') AS pmiss, {fmt_ok} AS fmt_ok
  FROM {n}_distinct
),
{n}_r2 AS (
  SELECT *, CASE WHEN fmt_ok THEN {date} END AS date FROM {n}_r1
),
{n}_r3 AS (
  SELECT *, coalesce(date >= DATE '{cutoff}', false) AS post_cutoff FROM {n}_r2
),
{n}_r4 AS (
  SELECT *, CASE WHEN dim_ok AND fmt_ok AND post_cutoff THEN periods END AS dup_key FROM {n}_r3
),
{n}_spans AS (
  SELECT snapshot_id, region_code, dup_key, min(position) AS first_position, max(position) AS last_position
  FROM {n}_r4 WHERE dup_key IS NOT NULL GROUP BY ALL
),
{n}_b AS MATERIALIZED (
  SELECT r.*, e.table_id, e.retrieved_at, {meta_col} AS meta_snapshot_id,
    coalesce(e.readable AND e.resource = 'TypedDataSet' AND e.table_id = '{spec.table_id}', false) AS envelope_ok,
    coalesce(s.first_position < r.position, false) AS duplicate,
    coalesce(s.first_position < s.last_position, false) AS repeated,
    CASE WHEN NOT coalesce(e.readable AND e.resource = 'TypedDataSet' AND e.table_id = '{spec.table_id}', false) THEN 'envelope'
         WHEN NOT dim_ok THEN 'dimension'
         WHEN pmiss THEN 'period_missing'
         WHEN NOT fmt_ok THEN 'period_format'
         WHEN NOT post_cutoff THEN NULL
         WHEN coalesce(s.first_position < r.position, false) THEN 'duplicate_period'
         WHEN {missing} THEN 'measure_missing'
         WHEN {bad} THEN 'measure_range'
    END AS basic_rule
  FROM {n}_r4 r
  LEFT JOIN {n}_spans s USING (snapshot_id, region_code, dup_key)
  LEFT JOIN envr e ON e.snapshot_id = r.snapshot_id
  {meta_join}
),{status_part}"""


def staging_cte(spec: SeriesSpec) -> str:
    """CTE named like the staging table, from the newest passing envelope per region."""
    n = spec.name
    measures = ", ".join(f"{m.raw} AS {m.column}" for m in spec.measures)
    status = ""
    if spec.uses_status:
        status = (
            f", CASE WHEN source_status = '{STATUS_PROVISIONAL}' THEN 'provisional' ELSE 'final' END AS status,"
            f" source_status, source_status = '{STATUS_PROVISIONAL}' AS is_provisional"
        )
    return f"""{evaluated_cte(spec)},
{n}_cand AS (
  SELECT snapshot_id, region_code, max(retrieved_at) AS retrieved_at
  FROM {n}_ev GROUP BY ALL
  HAVING bool_and(rule IS NULL) AND count(*) FILTER (WHERE rule IS NULL AND post_cutoff) > 0
),
{n}_chosen AS (
  SELECT region_code, snapshot_id FROM {n}_cand
  QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY retrieved_at DESC, snapshot_id DESC) = 1
),
{spec.staging_table} AS MATERIALIZED (
  SELECT ev.region_code, ev.date AS {spec.date_column}, ev.periods AS source_period, {measures}{status},
         ev.table_id AS source_table_id, (ev.retrieved_at AT TIME ZONE 'UTC') AS retrieved_at_utc
  FROM {n}_ev ev JOIN {n}_chosen c USING (region_code, snapshot_id)
  WHERE ev.rule IS NULL AND ev.post_cutoff
)"""


def with_staging(specs: tuple[SeriesSpec, ...] | list[SeriesSpec], select: str, extra: str = "") -> str:
    """``WITH`` the envelope and staging CTEs of ``specs`` (plus ``extra`` CTEs), then ``select``."""
    ctes = [ENVELOPES_SQL] + [staging_cte(s) for s in specs]
    if extra:
        ctes.append(extra)
    return "WITH " + ",\n".join(ctes) + "\n" + select


def rejected_rows_sql() -> str:
    """Reference SQL for the quarantine of failing rows over the four tables."""
    parts = [
        f"SELECT '{s.row_table}' AS source_table, snapshot_id, position, region_code, periods, rule "
        f"FROM {s.name}_ev WHERE rule IS NOT NULL"
        for s in SERIES
    ]
    ctes = [ENVELOPES_SQL] + [evaluated_cte(s) for s in SERIES]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


def normalize_sql(spec: SeriesSpec) -> str:
    """Reference SQL for one staging table."""
    return with_staging([spec], f"SELECT * FROM {spec.staging_table}")


NORMALIZE_SQL = {
    "normalize_unemployment": normalize_sql(UNEMPLOYMENT),
    "normalize_vacancies": normalize_sql(VACANCIES),
    "normalize_wages": normalize_sql(WAGES),
    "normalize_cpi": normalize_sql(CPI),
}
