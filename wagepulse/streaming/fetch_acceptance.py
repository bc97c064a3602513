"""Accepting retrievals while their pages arrive.

Spark keeps, per retrieval, the parse results of the pages seen so far; the page
texts are not kept. Each micro-batch judges the retrievals that got new pages,
so one is accepted in the batch that brings its last missing page. The verdict
is a function of the set of pages, hence the order of arrival, repeated
deliveries and restarts do not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepulse.session import exists
from wagepulse.sources.odata import page_results
from wagepulse.streaming.landed import stream_landed

VERDICT = (
    "fetch_id bigint, table_id string, pages int, repeated_pages bigint, row_count bigint, accepted boolean, "
    "reason string, first_landed_at timestamp, accepted_at timestamp"
)


def fetch_states(pages: DataFrame) -> DataFrame:
    """One row per retrieval with its verdict on the pages at hand; works on tables and on streams.

    Applies the page rules of batch ingestion. ``accepted_at`` is when the last
    missing page number had landed. No watermark ends a retrieval, as its pages
    may land any time apart; what is kept grows with the number of pages.
    """
    page = F.struct("page_no", "page_id", "table_id", "page_rule", "n_items", "has_link")
    landing = F.struct("page_no", "landed_at")
    fetches = page_results(pages, "landed_at").groupBy("fetch_id").agg(
        F.array_sort(F.collect_set(page)).alias("landed"),
        F.array_sort(F.collect_set(landing)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
    )

    def first_of_each_page(name: str) -> F.Column:
        """The first entry of each page number in a sorted array."""
        return F.filter(name, lambda p, i: (i == 0) | (p["page_no"] != F.get(name, i - 1)["page_no"]))

    fetches = fetches.withColumns({"pages": first_of_each_page("landed"), "landings": first_of_each_page("landings")})
    last = F.size("pages") - 1

    def rule(p: F.Column, i: F.Column) -> F.Column:
        """The first rule that a page breaks: its own, or that a page before or after it is missing."""
        follows = F.coalesce(F.get("pages", i - 1)["page_no"] == p["page_no"] - 1, F.lit(False))
        missing = ((p["page_no"] != 0) & ~follows) | (p["has_link"] == (i == last))
        return F.coalesce(p["page_rule"], F.when(missing, "missing_page"))

    reason = F.get(F.filter(F.transform("pages", rule), lambda r: r.isNotNull()), F.lit(0))
    items = F.aggregate("pages", F.lit(0).cast("bigint"), lambda total, p: total + p["n_items"])
    accepted = F.col("reason").isNull()
    return fetches.withColumn("reason", reason).select(
        "fetch_id",
        F.col("pages")[0]["table_id"].alias("table_id"),
        F.size("pages").alias("pages"),
        (F.size(F.array_distinct("landed.page_id")) - F.size("pages")).cast("bigint").alias("repeated_pages"),
        F.when(accepted, items).alias("row_count"),
        accepted.alias("accepted"),
        "reason",
        "first_landed_at",
        F.when(accepted, F.array_max("landings.landed_at")).alias("accepted_at"),
    )


def track_fetches(spark: SparkSession, landing_folder: str, state_folder: str, max_files_per_trigger: int = 1000) -> None:
    """Judge every retrieval whose pages have landed since the last run, then stop.

    Each batch's verdicts go to a folder named by its number, so a batch that is
    repeated after a stop replaces its own.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_folder}/verdicts/batch={batch_id}")

    stream_landed(spark, landing_folder, "odata_pages", state_folder, write_batch, fetch_states, "update", max_files_per_trigger)


def tracked_fetches(spark: SparkSession, state_folder: str) -> DataFrame:
    """The latest verdict on every retrieval."""
    verdicts = f"{state_folder}/verdicts"
    if not exists(spark, verdicts):
        return spark.createDataFrame([], VERDICT)
    judged = spark.read.schema(f"{VERDICT}, batch int").parquet(verdicts)
    latest = F.max_by(F.struct(*[c for c in judged.columns if c != "batch"]), "batch")
    return judged.groupBy("fetch_id").agg(latest.alias("latest")).select("latest.*")
