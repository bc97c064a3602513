"""Landed tables read as streams: each file once, in the order in which files land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagepulse.session import exists, is_folder
from wagepulse.sources.landing import LANDING_SCHEMAS, landed_files

SEEN = "path string, modificationTime timestamp"


def _check_unchanged(spark: SparkSession, landing_folder: str, name: str, seen_dir: str) -> None:
    """Fail if a file that was already streamed has changed: a stream reads each file once."""
    files = landed_files(spark, landing_folder, [name]).select("path", "modificationTime")
    if exists(spark, seen_dir):
        seen = spark.read.schema(SEEN).parquet(seen_dir).withColumnRenamed("modificationTime", "seen_time")
        changed = seen.join(files, "path").groupBy("path").agg(
            F.max("seen_time").alias("seen_time"), F.max("modificationTime").alias("now")
        )
        first = changed.where("seen_time <> now").first()
        if first is not None:
            raise RuntimeError(f"{first['path']} was rewritten after it was streamed; land new rows as new files")
    files.write.mode("append").parquet(seen_dir)


def _stream(spark: SparkSession, landing_folder: str, name: str, max_files_per_trigger: int) -> DataFrame:
    """A landed table, a file or a folder of files, as a stream."""
    stream = spark.readStream.schema(LANDING_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{landing_folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return stream.parquet(table)
    # A stream reads folders only, so a single file is picked from its folder.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(landing_folder)


def stream_landed(
    spark: SparkSession,
    landing_folder: str,
    name: str,
    state_folder: str,
    write_batch: Callable[[DataFrame, int], None],
    plan: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    output_mode: str = "append",
    max_files_per_trigger: int = 1000,
) -> None:
    """Pass everything landed so far through ``plan`` to ``write_batch``, then stop; resumable.

    ``state_folder`` holds the checkpoint. After a stop, finished batches are
    skipped and an unfinished one is passed again under its old number.
    """
    _check_unchanged(spark, landing_folder, name, f"{state_folder}/files")
    query = (
        plan(_stream(spark, landing_folder, name, max_files_per_trigger))
        .writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
