"""Reference SQL (DuckDB dialect) for raw page acceptance and strict field decoding."""

from __future__ import annotations

from wagepulse.sources.odata import TABLE_FIELDS

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

PAGE_VERDICTS_CTES = f"""
pg AS (
  SELECT fetch_id, page_no, any_value(table_id) AS table_id, any_value(body) AS body
  FROM odata_pages GROUP BY fetch_id, page_no
),
pg_parsed AS (
  SELECT fetch_id, page_no, table_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM pg
),
pg_fields AS (
  SELECT fetch_id, page_no, table_id, j,
    coalesce(json_type(j) = 'OBJECT', false) AS is_object,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.value') = 'ARRAY', false) AS value_is_list,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$."@odata.nextLink"') END AS l1,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$."odata.nextLink"') END AS l2
  FROM pg_parsed
),
pg_link AS (
  SELECT *,
    CASE WHEN l1 IS NOT NULL AND json_type(l1) <> 'NULL'
              AND NOT (CAST(l1 AS VARCHAR) IN ('false', '0', '""', '[]', '{{}}')
                       OR (json_type(l1) IN {_NUMERIC} AND TRY_CAST(l1 AS DOUBLE) = 0))
         THEN l1 ELSE l2 END AS link,
    CASE WHEN value_is_list THEN json_extract(j, '$.value[*]') END AS items
  FROM pg_fields
),
pg_flags AS (
  SELECT *,
    coalesce(link IS NOT NULL AND json_type(link) <> 'NULL', false) AS link_present,
    coalesce(json_type(link) = 'VARCHAR' AND json_extract_string(link, '$') <> '', false) AS has_link,
    coalesce(list_bool_or(list_transform(items, lambda x: json_type(x) <> 'OBJECT')), false) AS row_not_object,
    max(page_no) OVER (PARTITION BY fetch_id) AS last_page,
    lag(page_no) OVER (PARTITION BY fetch_id ORDER BY page_no) AS prev_page
  FROM pg_link
),
pg_rule AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'invalid_json'
         WHEN NOT value_is_list THEN 'value_not_list'
         WHEN row_not_object THEN 'row_not_object'
         WHEN link_present AND json_type(link) <> 'VARCHAR' THEN 'bad_next_link'
         WHEN (page_no <> 0 AND (prev_page IS NULL OR prev_page <> page_no - 1))
              OR (has_link AND page_no = last_page) OR (NOT has_link AND page_no <> last_page) THEN 'missing_page'
    END AS rule
  FROM pg_flags
),
fetches AS (
  SELECT fetch_id, any_value(table_id) AS table_id, CAST(count(*) AS INT) AS pages,
    CAST(CASE WHEN count(rule) = 0 THEN sum(len(items)) END AS BIGINT) AS row_count,
    count(rule) = 0 AS accepted,
    arg_min(rule, page_no) FILTER (WHERE rule IS NOT NULL) AS reason
  FROM pg_rule GROUP BY fetch_id
)"""

INGEST_ODATA_PAGES_SQL = f"WITH {PAGE_VERDICTS_CTES.strip()}\nSELECT * FROM fetches"

_FIELD_LISTS = " ".join(
    f"WHEN table_id = '{table_id}' THEN [{', '.join(repr(f) for f in fields)}]" for table_id, fields in TABLE_FIELDS.items()
)

EXTRACT_TYPED_FIELDS_SQL = f"""WITH {PAGE_VERDICTS_CTES.strip()},
good AS (
  SELECT p.fetch_id, p.page_no, p.table_id, p.items,
    coalesce(sum(len(p.items)) OVER (PARTITION BY p.fetch_id ORDER BY p.page_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS item_offset
  FROM pg_rule p JOIN fetches f USING (fetch_id) WHERE f.accepted
),
items AS (
  SELECT fetch_id, table_id, CAST(item_offset + i AS INT) AS item, items[i + 1] AS row_json
  FROM good, unnest(range(len(items))) AS t(i)
),
fields AS (
  SELECT fetch_id, item, row_json, unnest(CASE {_FIELD_LISTS} ELSE ['RegionS', 'Periods'] END) AS field FROM items
),
typed AS (
  SELECT fetch_id, item, field, json_extract(row_json, '$."' || field || '"') AS v FROM fields
)
SELECT fetch_id, item, field,
  CASE WHEN v IS NULL THEN 'absent' WHEN json_type(v) = 'NULL' THEN 'null'
       WHEN json_type(v) IN {_NUMERIC} THEN 'number' WHEN json_type(v) = 'VARCHAR' THEN 'string' ELSE 'other' END AS kind,
  CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END AS text_value,
  CASE WHEN json_type(v) IN {_NUMERIC} THEN TRY_CAST(v AS DOUBLE) END AS number_value
FROM typed"""

ODATA_SQL = {
    "ingest_odata_pages": INGEST_ODATA_PAGES_SQL,
    "extract_typed_fields": EXTRACT_TYPED_FIELDS_SQL,
}
