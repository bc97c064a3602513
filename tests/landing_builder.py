"""Write small landing folders for tests, one Parquet file per landed table."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from wagepulse.sources.landing import LANDING_SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def _schema(name: str) -> pa.Schema:
    fields = []
    for part in LANDING_SCHEMAS[name].split(","):
        col, typ = part.strip().split(" ")
        fields.append(pa.field(col, _TYPES[typ]))
    return pa.schema(fields)


def write_landing(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every landed table (missing ones empty) into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name in LANDING_SCHEMAS:
        schema = _schema(name)
        rows = tables.get(name, [])
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


LANDED = dt.datetime(2026, 9, 9, 12, 5, tzinfo=dt.timezone.utc)


def envelope(snapshot_id: int, run_id: int, table_id: str, resource: str = "TypedDataSet",
             retrieved: str | None = "2026-09-09T12:00:00+00:00", row_count: int = 0, landed=LANDED) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "run_id": run_id,
        "source": "stat-office-odata",
        "table_id": table_id,
        "resource": resource,
        "retrieved_at_utc": retrieved,
        "row_count": row_count,
        "landed_at": landed,
    }


def metadata(snapshot_id: int, statuses: dict[str, str | None]) -> list[dict]:
    return [
        {"snapshot_id": snapshot_id, "position": i, "period_key": key, "title": key, "status": status}
        for i, (key, status) in enumerate(statuses.items())
    ]
