"""Quality suites on staging tables, the quality gate and load constraints.

Each suite reads its table once: rows are counted per region and date, then per
region, then in total, and the totals become ``(check_name, failed_rows,
passed)`` rows. A predicate that is null does not count as a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepulse.functions.periods import is_quarter_end, month_ordinal, quarter_ordinal
from wagepulse.spec import CPI, SERIES, UNEMPLOYMENT, VACANCIES, WAGES, SeriesSpec

BASELINE_YEAR = 2020


def _count(predicate: Column) -> Column:
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def _invalid_status() -> Column:
    return ~F.col("status").isin("final", "provisional") | (
        F.col("is_provisional") != (F.col("status") == "provisional")
    )


def _suite(df: DataFrame, date: str, ordinal: Callable, duplicates: str, gaps: str, row_checks: dict[str, Column]) -> DataFrame:
    """Count the rows that fail each row check, surplus rows per region and date, and periods missing in a region's span."""
    checks = list(row_checks)
    per_date = df.groupBy("region_code", date).agg(F.count("*").alias("n"), *[_count(pred).alias(name) for name, pred in row_checks.items()])
    place = ordinal(F.col(date))
    per_region = per_date.groupBy("region_code").agg(
        F.sum(F.col("n") - 1).alias(duplicates),
        F.greatest(F.max(place) - F.min(place) + 1 - F.count(date), F.lit(0)).alias(gaps),
        *[F.sum(name).alias(name) for name in checks],
    )
    names = sorted([duplicates, gaps, *checks])
    total = per_region.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed_rows")) for name in names]))
    result = total.select(each.alias("check")).select("check.*")
    return result.withColumn("passed", F.col("failed_rows") == 0).orderBy("check_name")


def unemployment_quality(staged: DataFrame) -> DataFrame:
    """duplicate_periods, invalid_values, missing_months, unexpected_source_ids."""
    return _suite(
        staged,
        "period",
        month_ordinal,
        "duplicate_periods",
        "missing_months",
        {
            "invalid_values": (F.col("unemployed_thousands") < 0)
            | (F.col("unemployment_rate_pct") < 0)
            | (F.col("unemployment_rate_pct") > 100),
            "unexpected_source_ids": F.col("source_table_id") != UNEMPLOYMENT.table_id,
        },
    )


def vacancy_quality(staged: DataFrame) -> DataFrame:
    """Duplicates, values, source IDs, missing quarters, status and quarter-end anchors."""
    return _suite(
        staged,
        "quarter_end",
        quarter_ordinal,
        "duplicate_quarters",
        "missing_quarters",
        {
            "invalid_quarter_ends": ~is_quarter_end(F.col("quarter_end")),
            "invalid_status": _invalid_status(),
            "invalid_values": F.col("unfilled_vacancies_thousands") < 0,
            "unexpected_source_ids": F.col("source_table_id") != VACANCIES.table_id,
        },
    )


def wage_quality(staged: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """As the CPI suite, with null growth allowed only in the baseline year."""
    growth = F.col("hourly_cao_wage_yoy_pct")
    return _suite(
        staged,
        "period",
        month_ordinal,
        "duplicate_periods",
        "missing_months",
        {
            "invalid_month_starts": F.dayofmonth("period") != 1,
            "invalid_status": _invalid_status(),
            "invalid_values": (F.col("hourly_cao_wage_index_2020") <= 0) | (growth <= -100) | (growth > 100),
            "unexpected_null_growth": growth.isNull() & (F.year("period") != baseline_year),
            "unexpected_source_ids": F.col("source_table_id") != WAGES.table_id,
        },
    )


def cpi_quality(staged: DataFrame) -> DataFrame:
    """Duplicates, anchors, status, values, gaps, nulls and source IDs."""
    inflation = F.col("cpi_inflation_yoy_pct")
    return _suite(
        staged,
        "period",
        month_ordinal,
        "duplicate_periods",
        "missing_months",
        {
            "invalid_month_starts": F.dayofmonth("period") != 1,
            "invalid_status": _invalid_status(),
            "invalid_values": (F.col("cpi_index_2025") <= 0) | (inflation <= -100) | (inflation > 100),
            "unexpected_nulls": F.col("cpi_index_2025").isNull() | inflation.isNull(),
            "unexpected_source_ids": F.col("source_table_id") != CPI.table_id,
        },
    )


SUITE_NAMES = ("unemployment", "vacancies", "wages", "cpi")


def suite_problems(result: DataFrame) -> tuple[list[str], list[tuple]]:
    """Evaluate a check result; return (problems, rows).

    A result is usable when its columns are exactly check_name and
    failed_rows (a passed column may follow), names are non-empty and unique,
    counts are non-negative integers, and there is at least one row. A check
    result holds one row per check, so it is read on the driver.
    """
    cols = [c for c in result.columns if c != "passed"]
    if cols != ["check_name", "failed_rows"]:
        return ["columns"], []
    if dict(result.dtypes)["failed_rows"] not in ("bigint", "int", "smallint", "tinyint"):
        return ["failed_rows_type"], []
    rows = [(r["check_name"], r["failed_rows"]) for r in result.select("check_name", "failed_rows").collect()]
    problems = []
    names = [n for n, _ in rows]
    if not rows:
        problems.append("no_rows")
    if len(set(names)) != len(names):
        problems.append("repeated_name")
    if any(n is None or n == "" for n in names):
        problems.append("empty_name")
    if any(c is None or c < 0 for _, c in rows):
        problems.append("bad_count")
    return problems, rows


def quality_gate(suites: dict[str, DataFrame]) -> DataFrame:
    """All checks of the named suites with one verdict on every row.

    ``gate_passed`` is true only when every suite result is valid and every
    check counts zero failing rows. Suites hold a handful of rows each, so
    they are evaluated once and the verdict is computed on the driver.
    """
    spark = next(iter(suites.values())).sparkSession
    rows, valid = [], True
    for suite, result in suites.items():
        problems, checks = suite_problems(result)
        valid = valid and not problems
        rows += [(suite, name, count) for name, count in checks]
    gate = valid and bool(rows) and all(count == 0 for _, _, count in rows)
    data = [(suite, name, count, count == 0, gate) for suite, name, count in sorted(rows, key=lambda r: (r[0], r[1] or ""))]
    return spark.createDataFrame(
        data, "suite string, check_name string, failed_rows bigint, passed boolean, gate_passed boolean"
    )


def _in_ranges(spec: SeriesSpec) -> Column:
    """A row breaks the series' value ranges; a null comparison is not a failure."""
    parts = []
    for m in spec.measures:
        v = F.col(m.column)
        low = v < m.low if m.low_inclusive else v <= m.low
        bad = low | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
        if m.high is not None:
            bad = bad | (v > m.high if m.high_inclusive else v >= m.high)
        parts.append(F.coalesce(bad, F.lit(False)))
    return reduce(lambda a, b: a | b, parts)


def _any_null(spec: SeriesSpec, columns: list[str]) -> Column:
    optional = {m.column for m in spec.measures if not m.required}
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns if c not in optional])


def count_by_keys(df: DataFrame, key_sets: Sequence[Sequence[str]], *measures: Column) -> DataFrame:
    """Rows per key of several key sets, counted in one pass: ``key_set`` (its place), the key columns, ``n`` and ``measures``.

    Columns outside a key set are null in its rows. Keys with nulls are counted too.
    """
    columns = list(dict.fromkeys(c for keys in key_sets for c in keys))
    # A grouping ID has a bit for every column that its key set leaves out, the first column highest.
    ids = [sum(1 << at for at, c in enumerate(reversed(columns)) if c not in keys) for keys in key_sets]
    counted = df.groupingSets(key_sets, *columns).agg(F.count("*").alias("n"), *measures, F.grouping_id().alias("_id"))
    return counted.withColumn("key_set", F.array_position(F.array(*[F.lit(i).cast("bigint") for i in ids]), F.col("_id")) - 1).drop("_id")


def has_key(key_sets: Sequence[Sequence[str]]) -> Column:
    """Whether a row of ``count_by_keys`` has no null in its key."""
    filled = [reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys]) for keys in key_sets]
    return reduce(lambda a, b: a | b, [(F.col("key_set") == at) & whole for at, whole in enumerate(filled)])


def constraint_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """Rows per staging table and constraint that would block a load.

    duplicate_key, duplicate_source_period, null_value and out_of_range; all
    sixteen rows are always present. Each table is read once.
    """
    parts = []
    for spec in SERIES:
        df = staged[spec.name]
        key_sets = [["region_code", spec.date_column], ["region_code", "source_period"]]
        nulls, ranges = _count(_any_null(spec, df.columns)).alias("nulls"), _count(_in_ranges(spec)).alias("ranges")
        counted = count_by_keys(df, key_sets, nulls, ranges)
        first = F.col("key_set") == 0
        surplus = F.when(has_key(key_sets), F.col("n") - 1)
        counts = {
            "duplicate_key": F.when(first, surplus),
            "duplicate_source_period": F.when(~first, surplus),
            "null_value": F.when(first, F.col("nulls")),
            "out_of_range": F.when(first, F.col("ranges")),
        }
        total = counted.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in counts.items()])
        each = F.explode(F.array(*[F.struct(F.lit(name).alias("constraint_name"), F.col(name).alias("failed_rows")) for name in counts]))
        parts.append(total.select(F.lit(spec.staging_table).alias("table_name"), each.alias("c")).select("table_name", "c.*"))
    return reduce(DataFrame.unionByName, parts)
