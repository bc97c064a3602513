"""Compare a DataFrame job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = (
    "snapshots",
    "unemployment_rows",
    "vacancy_rows",
    "wage_rows",
    "cpi_rows",
    "period_status",
    "odata_pages",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item())
    try:
        import decimal

        if isinstance(value, decimal.Decimal):
            return round(float(value), 6) + 0.0
    except Exception:
        pass
    return value


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def _sort_key(row):
    out = []
    for v in row:
        c = _canon(v)
        if isinstance(c, float):
            c = round(c, 3)
        out.append((c is None, str(type(c)), c if c is not None else 0))
    return out


def _close(x, y) -> bool:
    if hasattr(x, "item"):
        x = x.item()
    if hasattr(y, "item"):
        y = y.item()
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _canon(x) == _canon(y)


def _close_after_sort(a_rows, b_rows) -> bool:
    """Rows equal pairwise after sorting, floats within a small tolerance (summation order)."""
    a = sorted(a_rows, key=_sort_key)
    b = sorted(b_rows, key=_sort_key)
    return all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def compare(df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same rows (as a multiset unless ordered)."""
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = rel.fetchall()
    if list(df.columns) != list(duck_cols):
        return False, f"columns differ: {df.columns} vs {duck_cols}"
    if ordered:
        a = [tuple(_canon(v) for v in r) for r in spark_rows]
        b = [tuple(_canon(v) for v in r) for r in duck_rows]
        if a != b:
            first = next(i for i, (x, y) in enumerate(zip(a, b)) if x != y) if len(a) == len(b) else -1
            return False, f"order or rows differ at {first}: {len(a)} vs {len(b)}"
        return True, f"{len(a)} rows"
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    if a == b:
        return True, f"{sum(a.values())} rows"
    if len(spark_rows) == len(duck_rows) and _close_after_sort(spark_rows, duck_rows):
        return True, f"{len(spark_rows)} rows (within float tolerance)"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
