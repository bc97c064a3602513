"""Session settings that joins rely on, and tables stored once."""

from pyspark.sql import functions as F

from wagepulse.session import bucketed_once


def test_well_compressed_tables_are_not_broadcast(spark, tmp_path):
    for name in "ab":
        spark.range(400_000).write.parquet(str(tmp_path / name))
    a, b = (spark.read.parquet(str(tmp_path / name)) for name in "ab")
    assert "BroadcastHashJoin" not in a.join(b, "id")._jdf.queryExecution().sparkPlan().toString()


def test_a_task_reads_a_bounded_share_of_large_files(spark, tmp_path):
    path = str(tmp_path / "values")
    spark.range(0, 5_000_000, 1, 1).selectExpr("rand(1) value").write.parquet(path)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_a_bucketed_table_is_written_once_and_keeps_every_row(spark, tmp_path):
    rows = spark.range(1000).selectExpr("if(id < 10, null, concat('r', id % 37)) region_code", "id", "date'2024-01-31' day")
    path = f"{tmp_path}/it's by region"
    first = bucketed_once(rows, path, "region_code", 5)
    assert sorted(first.collect(), key=lambda r: r["id"]) == rows.collect()
    places = first.select("region_code", F.input_file_name().alias("file")).distinct().collect()
    assert len(places) == len({r["region_code"] for r in places}) == 38
    assert bucketed_once(rows.where("id < 0"), path, "region_code", 5).count() == 1000
    assert bucketed_once(rows.where("id < 0"), f"{tmp_path}/empty", "region_code", 5).count() == 0
