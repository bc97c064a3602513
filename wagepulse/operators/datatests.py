"""Data tests on staging, mart and dashboard tables.

Each returns the offending rows; an empty result passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepulse.functions.formulas import real_wage_growth
from wagepulse.functions.numeric import safe_divide
from wagepulse.functions.periods import is_quarter_end, month_ordinal, quarter_ordinal
from wagepulse.operators.quality import count_by_keys, has_key

STATUS_VALUES = ("final", "provisional")
DIRECTION_VALUES = ("tighter", "looser", "unchanged", "not_available")


def _as_text(col: str, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return F.col(col).cast("string")


def _key_text(df: DataFrame, columns: list[str]) -> Column:
    types = dict(df.dtypes)
    return F.concat_ws("|", *[_as_text(c, types[c]) for c in columns])


def assert_not_null(tables: dict[str, tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """Rows with a null in a required column.

    ``tables`` maps a table name to (table, required columns, key columns).
    One row per (table, column, offending row) with the row's key as text.
    """
    parts = []
    for name, (df, required, keys) in tables.items():
        missing = F.array_compact(F.array(*[F.when(F.col(column).isNull(), F.lit(column)) for column in required]))
        parts.append(df.select(F.lit(name).alias("table_name"), F.explode(missing).alias("column_name"), _key_text(df, keys).alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def assert_unique(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Non-null keys that occur more than once, with their count; a table is read once for all its keys."""
    key_sets: dict[str, list[list[str]]] = {}
    for name, _, keys in tables:
        key_sets.setdefault(name, []).append(keys)
    parts = []
    for name, df in {name: df for name, df, _ in tables}.items():
        sets = key_sets[name]
        counted = count_by_keys(df, sets).where(has_key(sets) & (F.col("n") > 1))
        columns = F.array(*[F.lit(",".join(keys)) for keys in sets])
        values = F.array(*[_key_text(counted, keys) for keys in sets])
        place = F.col("key_set").cast("int")
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                columns[place].alias("key_columns"),
                values[place].alias("key_value"),
                F.col("n").alias("occurrences"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assert_accepted_values(checks: list[tuple[str, DataFrame, str, str, tuple[str, ...]]]) -> DataFrame:
    """Non-null values outside a fixed vocabulary.

    ``checks``: (table name, table, column, date column, accepted values).
    """
    parts = [
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "region_code",
            F.col(date).alias("period"),
            F.col(column).alias("bad_value"),
        )
        for name, df, column, date, accepted in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def assert_single_row(kpis: DataFrame, expected_regions: DataFrame) -> DataFrame:
    """Regions whose headline row count is not exactly one, or that are not expected."""
    counts = kpis.groupBy("region_code").agg(F.count(F.lit(1)).alias("row_count"))
    expected = expected_regions.select("region_code").distinct().withColumn("expected", F.lit(True))
    return (
        expected.join(counts, "region_code", "full")
        .select(
            "region_code",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("expected", F.lit(False)).alias("expected"),
        )
        .where((F.col("row_count") != 1) | ~F.col("expected"))
        .drop("expected")
    )


def _continuity(df: DataFrame, date: str, ordinal, spanned: str) -> DataFrame:
    return (
        df.groupBy("region_code")
        .agg(
            (F.max(ordinal(F.col(date))) - F.min(ordinal(F.col(date))) + 1).alias(spanned),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col(spanned) != F.col("row_count"))
    )


def assert_monthly_continuity(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and region: months spanned differ from the row count."""
    parts = [
        _continuity(df, date, month_ordinal, "months_spanned").select(
            F.lit(name).alias("table_name"), "region_code", "months_spanned", F.col("row_count").cast("bigint")
        )
        for name, (df, date) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def assert_quarterly_continuity(vacancies_mart: DataFrame) -> DataFrame:
    """Regions whose quarters spanned differ from their row count."""
    return _continuity(vacancies_mart, "quarter_end", quarter_ordinal, "quarters_spanned").select(
        "region_code", "quarters_spanned", F.col("row_count").cast("bigint")
    )


def list_missing_months(wages_prices: DataFrame) -> DataFrame:
    """Month starts inside each region's span of the wage-price table without a row."""
    bounds = wages_prices.groupBy("region_code").agg(
        F.min("period").alias("lo"), F.max("period").alias("hi")
    )
    spine = bounds.select(
        "region_code", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("missing_month")
    )
    present = wages_prices.select("region_code", F.col("period").alias("missing_month"))
    return spine.join(present, ["region_code", "missing_month"], "left_anti")


def assert_complete_alignment(wages: DataFrame, cpi: DataFrame, wages_prices: DataFrame) -> DataFrame:
    """Months in exactly one of: staged on both sides with wage growth, or the mart."""
    keys = ["region_code", "period"]
    expected = (
        wages.where(F.col("hourly_cao_wage_yoy_pct").isNotNull())
        .select(*keys)
        .join(cpi.select(*keys), keys, "left_semi")
        .distinct()
        .withColumn("in_expected", F.lit(True))
    )
    mart = wages_prices.select(*keys).distinct().withColumn("in_mart", F.lit(True))
    both = expected.join(mart, keys, "full")
    return both.where(F.col("in_expected").isNull() | F.col("in_mart").isNull()).select(
        *keys,
        F.when(F.col("in_mart").isNull(), "missing_from_mart").otherwise("unexpected_in_mart").alias("problem"),
    )


def assert_real_wage_formula(wages_prices: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Stored real growth further than ``tolerance`` from the exact formula."""
    expected = real_wage_growth(F.col("hourly_cao_wage_yoy_pct"), F.col("cpi_inflation_yoy_pct"))
    df = wages_prices.select("region_code", "period", "real_wage_growth_pct", expected.alias("expected"))
    stored, exp = F.col("real_wage_growth_pct"), F.col("expected")
    bad = (F.abs(stored - exp) > tolerance) | (stored.isNull() != exp.isNull())
    return df.where(F.coalesce(bad, F.lit(False)))


def assert_tightness_formula(vacancies_mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Stored vacancies per 100 unemployed further than ``tolerance`` from v / u * 100."""
    expected = safe_divide(F.col("unfilled_vacancies_thousands"), F.col("unemployed_thousands")) * 100
    df = vacancies_mart.select("region_code", "quarter_end", "vacancies_per_100_unemployed", expected.alias("expected"))
    return df.where(F.abs(F.col("vacancies_per_100_unemployed") - F.col("expected")) > tolerance)


def assert_quarter_ends(vacancies_mart: DataFrame) -> DataFrame:
    """Quarterly rows dated on something other than a calendar quarter end."""
    return vacancies_mart.where(~F.coalesce(is_quarter_end(F.col("quarter_end")), F.lit(False))).select(
        "region_code", "quarter_end"
    )
