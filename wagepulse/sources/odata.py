"""Raw OData result pages: acceptance of each retrieval and strict field decoding.

A retrieval (``fetch_id``) lands as numbered pages of JSON text. Pages are
parsed with Spark's VARIANT functions, so JSON kinds stay exact: the text
"8.3" is a string and ``true`` is a boolean, never a number.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagepulse.session import exists, remove, written
from wagepulse.sources.envelopes import OBSERVATIONS
from wagepulse.spec import SERIES, SeriesSpec

# Page rules in the order they are checked on each page.
PAGE_RULES = ("invalid_json", "value_not_list", "row_not_object", "bad_next_link", "missing_page")

# Field names of the source rows: the region and period of every table, then
# each table's measures.
COMMON_FIELDS = ("RegionS", "Periods")
TABLE_FIELDS = {s.table_id: (*COMMON_FIELDS, *[m.field for m in s.measures]) for s in SERIES}
# Source field of each pinned dimension column.
DIMENSION_FIELDS = {
    "cao_sector": "CaoSector",
    "sector_branches_sic2008": "SectorBranchesSIC2008",
    "version": "Version",
    "expenditure_categories": "ExpenditureCategories",
}
# Spark parses no larger JSON value; whether such a page is complete cannot be told.
LARGEST_PAGE_BYTES = 16 << 20


def _truthy(value: Column) -> Column:
    """JSON truthiness of a present value: false, 0, "", [] and {} are falsy."""
    kind = F.schema_of_variant(value)
    as_text = F.to_json(value)
    falsy = (
        F.is_variant_null(value)
        | (as_text.isin("false", "0", "0.0", '""', "[]", "{}"))
        | ((kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & (value.try_cast("double") == 0))
    )
    return value.isNotNull() & ~falsy


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct (fetch_id, page_no) with the page's parse results.

    Columns: fetch_id, table_id, page_no, page_id, n_items (null unless
    ``value`` is a list), page_rule (first failing rule other than
    missing_page, or null) and has_link. The rows themselves are left behind;
    ``accepted_items`` reads them where they are wanted. A page too large to be
    parsed is an error.
    """
    # A page landed twice keeps its first landing; only the small keys are
    # aggregated, and the bodies pass through a semi-join untouched.
    first_landing = pages.groupBy("fetch_id", "page_no").agg(F.min("page_id").alias("page_id"))
    return page_results(pages.join(first_landing, ["fetch_id", "page_no", "page_id"], "left_semi"))


def page_results(pages: DataFrame, *extra: str) -> DataFrame:
    """The parse results of every landed page on its own, as in ``parsed_pages``, followed by ``extra`` columns."""
    doc = F.try_parse_json(F.col("body"))
    # The parser stops after the first value. A body that is one value and
    # nothing else also parses as the only item of a list and as a field.
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"d":'), "body", F.lit("}")))
    whole = F.coalesce((F.size(alone) == 1) & field.isNotNull(), F.lit(False))
    too_large = F.octet_length("body") > LARGEST_PAGE_BYTES
    parsed = pages.select("fetch_id", "table_id", "page_no", "page_id", *extra, doc.alias("doc"), whole.alias("whole"), too_large.alias("too_large"))
    value = F.try_variant_get(F.col("doc"), "$.value", "variant")
    primary = F.try_variant_get(F.col("doc"), '$["@odata.nextLink"]', "variant")
    secondary = F.try_variant_get(F.col("doc"), '$["odata.nextLink"]', "variant")
    parsed = parsed.select(
        "fetch_id",
        "table_id",
        "page_no",
        "page_id",
        *extra,
        "too_large",
        (F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)) & F.col("whole")).alias("is_object"),
        F.coalesce(F.schema_of_variant(value).startswith("ARRAY"), F.lit(False)).alias("value_is_list"),
        F.try_variant_get(F.col("doc"), "$.value", "array<variant>").alias("items"),
        # The first link key wins when it holds a truthy value, else the second.
        F.when(_truthy(primary), primary).otherwise(secondary).alias("link"),
    )
    link = F.col("link")
    link_present = link.isNotNull() & ~F.coalesce(F.is_variant_null(link), F.lit(False))
    link_is_text = F.schema_of_variant(link) == "STRING"
    has_link = link_present & link_is_text & (F.try_variant_get(link, "$", "string") != "")
    row_not_object = F.exists("items", lambda x: ~F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
    page_rule = (
        F.when(~F.col("is_object") & F.col("too_large"), F.raise_error(F.concat(F.lit("page too large to parse: "), "page_id")))
        .when(~F.col("is_object"), "invalid_json")
        .when(~F.col("value_is_list"), "value_not_list")
        .when(row_not_object, "row_not_object")
        .when(link_present & ~link_is_text, "bad_next_link")
    )
    return parsed.select(
        "fetch_id",
        "table_id",
        "page_no",
        "page_id",
        F.when(F.col("value_is_list"), F.size("items")).alias("n_items"),
        page_rule.alias("page_rule"),
        F.coalesce(has_link, F.lit(False)).alias("has_link"),
        *extra,
    )


def page_verdicts(parsed: DataFrame) -> DataFrame:
    """Adds ``rule``, the page's first failing rule including page-sequence checks.

    A page fails missing_page when the page before it is absent (a gap, or a
    first page other than 0), when it is the last page yet links onward, or
    when it is an earlier page without a link.
    """
    per_fetch = parsed.groupBy("fetch_id").agg(F.max("page_no").alias("last_page"))
    previous = parsed.select("fetch_id", (F.col("page_no") + 1).alias("page_no"), F.lit(True).alias("has_previous"))
    pages = parsed.join(per_fetch, "fetch_id").join(previous, ["fetch_id", "page_no"], "left")
    is_last = F.col("page_no") == F.col("last_page")
    gap = (F.col("page_no") != 0) & F.col("has_previous").isNull()
    missing = gap | (F.col("has_link") & is_last) | (~F.col("has_link") & ~is_last)
    return pages.withColumn("rule", F.coalesce(F.col("page_rule"), F.when(missing, F.lit("missing_page"))))


def fetch_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per retrieval from its page verdicts."""
    per_fetch = verdicts.groupBy("fetch_id").agg(
        F.first("table_id").alias("table_id"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_items").alias("items"),
        # The first failing page in page order decides the reason.
        F.min_by("rule", F.when(F.col("rule").isNotNull(), F.col("page_no"))).alias("reason"),
    )
    accepted = F.col("reason").isNull()
    return per_fetch.select(
        "fetch_id",
        "table_id",
        "pages",
        F.when(accepted, F.col("items")).cast("bigint").alias("row_count"),
        accepted.alias("accepted"),
        "reason",
    )


def ingest_odata_pages(pages: DataFrame) -> DataFrame:
    """One row per retrieval: pages, row count, acceptance and first failing rule."""
    return fetch_verdicts(page_verdicts(parsed_pages(pages)))


def accepted_items(pages: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Row objects of accepted retrievals: fetch_id, table_id, item (0-based over the fetch), row.

    Items are numbered in page then list order; page offsets come from a
    running sum over the (small) page summaries of each fetch. Pages of other
    retrievals are dropped before their rows are read.
    """
    verdicts = verdicts if verdicts is not None else page_verdicts(parsed_pages(pages))
    fetches = fetch_verdicts(verdicts).where("accepted").select("fetch_id")
    before = Window.partitionBy("fetch_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = verdicts.join(fetches, "fetch_id", "left_semi").select(
        "page_id", F.coalesce(F.sum("n_items").over(before), F.lit(0)).alias("offset")
    )
    items = F.try_variant_get(F.try_parse_json("body"), "$.value", "array<variant>")
    rows = pages.join(offsets, "page_id").select("fetch_id", "table_id", "offset", F.posexplode(items).alias("pos", "row"))
    return rows.select("fetch_id", "table_id", (F.col("offset") + F.col("pos")).cast("int").alias("item"), "row")


def _field_list(tables: Mapping[str, Sequence[str]]) -> Column:
    chosen = None
    for table_id, fields in tables.items():
        arr = F.array(*[F.lit(f) for f in fields])
        chosen = F.when(F.col("table_id") == table_id, arr) if chosen is None else chosen.when(
            F.col("table_id") == table_id, arr
        )
    return chosen.otherwise(F.array(*[F.lit(f) for f in COMMON_FIELDS]))


def as_text(value: Column) -> Column:
    """The value of a JSON string, null for every other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_number(value: Column) -> Column:
    """Whether a JSON value is an integer or a decimal number."""
    schema = F.schema_of_variant(value)
    return schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")


def as_number(value: Column) -> Column:
    """The value of a JSON number, null for every other kind."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def extract_typed_fields(pages: DataFrame) -> DataFrame:
    """One row per (fetch_id, item, field) with its JSON kind and typed value.

    kind: number (JSON integer or decimal), string, null, absent or other.
    """
    return typed_fields(accepted_items(pages), TABLE_FIELDS).drop("table_id")


def typed_fields(items: DataFrame, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """The fields that ``tables`` lists for each row's table, typed as in ``extract_typed_fields``."""
    items = items.select("fetch_id", "table_id", "item", "row", F.explode(_field_list(tables)).alias("field"))
    value = F.expr("try_variant_get(row, concat('$[\"', field, '\"]'), 'variant')")
    typed = items.select("fetch_id", "table_id", "item", "field", value.alias("value"))
    kind = (
        F.when(F.col("value").isNull(), "absent")
        .when(F.is_variant_null("value"), "null")
        .when(is_number(F.col("value")), "number")
        .when(F.schema_of_variant("value") == "STRING", "string")
        .otherwise("other")
    )
    return typed.select(
        "fetch_id",
        "table_id",
        "item",
        "field",
        kind.alias("kind"),
        as_text(F.col("value")).alias("text_value"),
        as_number(F.col("value")).alias("number_value"),
    )


def typed_rows(items: DataFrame) -> DataFrame:
    """Accepted row objects with the columns of all landed row tables.

    ``position`` counts rows in page, then list order. Codes must be JSON text,
    else they are null. A measure that is neither a number, null nor absent
    becomes NaN, which no valid range holds, so validation rejects the row.
    """

    def text(name: str) -> Column:
        value = F.try_variant_get("row", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("row", f"$.{name}", "string"))

    def number(name: str) -> Column:
        value = F.try_variant_get("row", f"$.{name}", "variant")
        given = value.isNotNull() & ~F.is_variant_null(value)
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
        return F.when(given & is_number, F.try_variant_get("row", f"$.{name}", "double")).when(given, F.lit(float("nan")))

    return items.select(
        F.col("fetch_id").alias("snapshot_id"),
        "table_id",
        F.col("item").alias("position"),
        F.coalesce(text("RegionS"), F.lit("")).alias("region_code"),
        text("Periods").alias("periods"),
        *[text(field).alias(column) for column, field in DIMENSION_FIELDS.items()],
        *[number(m.field).alias(m.raw) for spec in SERIES for m in spec.measures],
    )


def write_envelopes(pages: DataFrame, folder: str, source: str = "stat-office-odata") -> DataFrame:
    """Land every accepted retrieval under ``folder`` as an envelope with its rows, and return all verdicts.

    The folder gets the form of the landing zone, so validation and staging
    read it as they read other retrievals. A retrieval is dated by the first
    landing of its last page. Rejected retrievals write nothing. A rerun looks
    only at retrievals without an envelope: new ones, and those whose missing
    pages may have landed since.
    """
    spark = pages.sparkSession
    run = uuid.uuid4().hex
    work, log, target = f"{folder}/_work-{run}", f"{folder}/verdicts", f"{folder}/snapshots.parquet"
    landed = exists(spark, target)
    if landed:
        pages = pages.join(spark.read.parquet(target).select(F.col("snapshot_id").alias("fetch_id")), "fetch_id", "left_anti")
    verdicts = written(page_verdicts(parsed_pages(pages)), f"{work}/pages")
    fetches = written(fetch_verdicts(verdicts), f"{log}/run={run}")
    accepted = fetches.where("accepted")
    if not landed or not accepted.isEmpty():
        rows = written(typed_rows(accepted_items(pages, verdicts)), f"{work}/rows")
        for spec in SERIES:
            columns = ["snapshot_id", "position", "region_code", "periods", *[c for c, _ in spec.dimensions], *[m.raw for m in spec.measures]]
            rows.where(F.col("table_id") == spec.table_id).select(*columns).write.mode("append").parquet(f"{folder}/{spec.row_table}.parquet")
        last_page = F.max(F.struct("page_no", -F.unix_micros("landed_at"), "landed_at"))
        retrieved = pages.groupBy("fetch_id").agg(last_page["landed_at"].alias("landed_at"))
        envelopes = accepted.join(retrieved, "fetch_id").select(
            F.col("fetch_id").alias("snapshot_id"),
            F.col("fetch_id").alias("run_id"),
            F.lit(source).alias("source"),
            "table_id",
            F.lit(OBSERVATIONS).alias("resource"),
            F.date_format("landed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("retrieved_at_utc"),
            "row_count",
            "landed_at",
        )
        # Envelopes come last: rows of a run that stopped before are not read, and equal copies of them count once.
        envelopes.write.mode("append").parquet(target)
    remove(spark, work)
    verdicts = spark.read.schema(fetches.schema.add("run", "string")).parquet(log)
    return verdicts.where(F.col("accepted") | (F.col("run") == run)).drop("run").dropDuplicates(["fetch_id"])
