"""CSV sinks and sources: staging round trips, report exports and analyst exports.

Text is written and read exactly: no whitespace trimming, nulls as empty
fields, booleans as true or false, instants with microseconds and offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    # Text may hold line breaks and quotes; a quote inside text is doubled.
    "multiLine": "true",
    "escape": '"',
}

# Stands for quoted empty text while reading, which would else turn into null.
_EMPTY = "\u0001empty"


def write_csv(df: DataFrame, path: str, allow_empty: bool = True, sort_by: list[str] | None = None) -> int:
    """Write ``df`` as CSV with a header under ``path`` (a new folder) and return its row count.

    The count is observed during the write, so the data is read once.
    Zero rows are an error unless ``allow_empty``; zero columns always are.
    """
    if not df.columns:
        raise ValueError("cannot export a result without columns")
    if not allow_empty and df.isEmpty():
        raise ValueError("refusing to write an empty table")
    from pyspark.sql import Observation

    receipt = Observation("receipt")
    out = df.orderBy(*sort_by) if sort_by else df
    out.observe(receipt, F.count(F.lit(1)).alias("rows")).write.options(**CSV_OPTIONS).mode(
        "errorifexists"
    ).csv(path)
    return int(receipt.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv`` with declared types; a malformed record fails."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").option("emptyValue", _EMPTY).csv(path)
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_staging_csv(staged: DataFrame, path: str) -> int:
    """Staging table to CSV in its column order; an empty table is an error."""
    return write_csv(staged, path, allow_empty=False)


def staging_csv_round_trip(staged: DataFrame, path: str) -> DataFrame:
    """Write a staging table to CSV and read it back with its declared types."""
    spark = staged.sparkSession
    write_staging_csv(staged, path)
    return read_csv(spark, path, staged.schema)


@dataclass(frozen=True)
class ExportReceipt:
    export_name: str
    row_count: int
    column_count: int


def export_table(name: str, df: DataFrame, path: str, sort_by: list[str]) -> ExportReceipt:
    """Export one report table sorted by ``sort_by``; zero rows are allowed."""
    rows = write_csv(df, path, allow_empty=True, sort_by=sort_by)
    return ExportReceipt(name, rows, len(df.columns))


def receipts_frame(spark: SparkSession, receipts: list[ExportReceipt]) -> DataFrame:
    """Receipts as a DataFrame (a handful of rows, one per exported file)."""
    return spark.createDataFrame(
        [(r.export_name, r.row_count, r.column_count) for r in receipts],
        "export_name string, row_count bigint, column_count int",
    )
