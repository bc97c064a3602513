"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC instants, ANSI arithmetic, adaptive execution.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Columns of regions, dates and statuses shrink about thirtyfold in Parquet.
    # Counted as they are in memory, large tables are not taken for broadcast size.
    "spark.sql.sources.fileCompressionFactor": "30",
    # For the same reason a task reads 16 MB of files or shuffled rows at most, so
    # that what it counts or sorts fits in memory however large the tables are.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Tables stored by region are joined by region and period where they lie.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # JSON pages may repeat a key; the last value wins, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "wagepulse", cores: int | str = "*") -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        # Small local files: split them by row group so scans use every core.
        .config("spark.sql.files.openCostInBytes", str(256 * 1024))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local session that leaves it
    unset (local runs and tests) gets a fresh temporary folder; a cluster
    session without it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        # Executors on other machines cannot see a folder on this one.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="wagepulse-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


def stored(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its form."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    store, target = stored(spark, path)
    return store.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    store, target = stored(spark, path)
    return store.getFileStatus(target).isDirectory()


def _write_once(spark: SparkSession, path: str, write) -> None:
    """Let ``write`` fill a folder beside ``path`` and rename it, unless a finished copy exists.

    So readers never see half of it. Of two sessions that write at once, one wins.
    """
    if exists(spark, path):
        return
    parent, name = os.path.split(path)
    own = os.path.join(parent, f"_{name}-{uuid.uuid4().hex}")
    write(own)
    store, target = stored(spark, path)
    _, source = stored(spark, own)
    if store.exists(target) or not store.rename(source, target):
        store.delete(source, True)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """Read ``df`` from ``path``, writing it there first unless a finished copy exists."""
    _write_once(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_once(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Like ``written_once``, with all rows of a ``key`` in one of ``buckets`` files.

    Tables with equally many buckets are joined and grouped by the key where
    their files are read, without moving rows. Spark knows buckets of catalog
    tables only, so the files are entered there as an external table.
    """
    spark = df.sparkSession
    path = f"{path}-{buckets}"

    def write(folder: str) -> None:
        draft = f"wagepulse_{uuid.uuid4().hex}"
        dealt = df.repartition(buckets, key)
        dealt.write.format("parquet").bucketBy(buckets, key).option("path", folder).saveAsTable(draft)
        # The files of an external table stay.
        spark.sql(f"DROP TABLE {draft}")

    _write_once(spark, path, write)
    table = f"wagepulse_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps don't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written."""
    store, target = stored(spark, path)
    store.delete(target, True)
