"""Tables written between the steps of an operator, in the folder the cluster shares."""

from __future__ import annotations

import atexit
import os
import uuid

from pyspark.sql import DataFrame

from wagepulse.session import stored, work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: dict[str, tuple] = {}


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage, so a lost executor costs at most the
    step at hand. The shuffle files of the step go as soon as it is written.
    """
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex}"
    path = work_dir(spark, f"corpus-steps/{folder}")
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    # The store outlives the session, so tables can be deleted after it has stopped.
    _written[folder] = stored(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the tables that ``staged`` wrote and ``df`` reads; nothing may read them afterwards."""
    for folder in {os.path.basename(os.path.dirname(file)) for file in df.inputFiles()}:
        if folder in _written:
            store, path = _written.pop(folder)
            store.delete(path, True)


def drop_staged() -> None:
    """Delete all tables that ``staged`` wrote in this process; results that read them end with them."""
    while _written:
        _, (store, path) = _written.popitem()
        store.delete(path, True)


atexit.register(drop_staged)
