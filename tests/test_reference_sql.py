"""Every job against its reference SQL, run by DuckDB over the same landed tables."""

import os

import pytest

from tests.oracle import compare, duck_connection
from wagepulse import jobs
from wagepulse.reference_sql import MARTS_AS_TABLES, REFERENCE_SQL

ORDERED = {"real_wage_annual_summary"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(spark, folder, tmp_path_factory):
    con = duck_connection(folder)
    for name in MARTS_AS_TABLES:
        path = str(tmp_path_factory.mktemp("marts") / name)
        getattr(jobs, name)(spark, folder).write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    ok, message = compare(df, con, REFERENCE_SQL[name], ordered=name in ORDERED)
    assert ok, message
