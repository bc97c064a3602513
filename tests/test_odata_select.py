"""Field lists and filter texts answered from landed pages that the test makes up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wagepulse.sources.landing import LANDING_SCHEMAS
from wagepulse.sources.odata_select import Request, row_condition, select_landed_rows

ROWS = [
    {"Code": "A  ", "Value": 6.5, "Periods": "2025MM01"},
    {"Code": "A", "Value": 7, "Periods": "2025KW01"},
    {"Code": "it's", "Value": "7", "Periods": None},
    {"Value": None, "Periods": "2024MM12"},
]


@pytest.fixture(scope="module")
def rows(spark):
    texts = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(ROWS)], "i int, text string")
    return texts.select("i", F.parse_json("text").alias("row"))


@pytest.mark.parametrize("text, met", [
    ("Code eq 'A  '", [0]),
    ("Code eq 'A'", [1]),
    ("code eq 'A'", []),
    ("'it''s' eq Code", [2]),
    ("Code ne 'A'", [0, 2, 3]),
    ("Value eq 7", [1]),
    ("Value ge 6.5", [0, 1]),
    ("Value gt 6.5", [1]),
    ("Value le 6.5", [0]),
    ("Value lt 65e-1", []),
    ("Value lt '8'", [2]),
    ("not (Value lt 7 or Code eq 'A')", [2, 3]),
    ("not Value lt 7 and Code eq 'A'", [1]),
    ("substringof('MM', Periods)", [0, 3]),
    ("not substringof('MM',Periods)", [1, 2]),
    # ``and`` binds before ``or``.
    ("Code eq 'A' or Value eq 6.5 and Code eq 'no'", [1]),
    ("(Code eq 'A' or Value eq 6.5) and Code eq 'A  '", [0]),
    ("Absent eq 1 or Absent lt 1", []),
])
def test_filters(rows, text, met):
    assert [r.i for r in rows.where(row_condition(text)).orderBy("i").collect()] == met


@pytest.mark.parametrize("text", [
    "", "Code", "Code eq", "Code eq 'A", "Code eq 'A' and", "Code eq 'A' Code eq 'B'", "(Code eq 'A'", "Code eq 'A')",
    "not", "Code = 'A'", "Code eq 'A' xor Code eq 'B'", "startswith(Code, 'A')", "Value eq 1.2.3", "Code eq 'A') or (Code eq 'B'", "()", "Code eq eq",
])
def test_unreadable_filters_are_refused(spark, text):
    with pytest.raises(ValueError):
        row_condition(text)


def test_requests_per_table(spark):
    landed = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    body = json.dumps({"value": ROWS})
    cut_off = json.dumps({"value": ROWS, "odata.nextLink": "more"})
    pages = spark.createDataFrame(
        [(1, 1, "T1", 0, landed, body), (2, 2, "T2", 0, landed, body), (3, 3, "T3", 0, landed, body), (4, 4, "T1", 0, landed, cut_off)],
        LANDING_SCHEMAS["odata_pages"],
    )
    requests = {"T1": Request(["Value", "Code", "Value"], "Value eq 7 or Code eq 'it''s'"), "T2": Request(["Periods"])}
    got = {tuple(r) for r in select_landed_rows(pages, requests).collect()}
    assert got == {
        (1, "T1", 1, "Value", None, 7.0), (1, "T1", 1, "Code", "A", None), (1, "T1", 2, "Value", "7", None), (1, "T1", 2, "Code", "it's", None),
        (2, "T2", 0, "Periods", "2025MM01", None), (2, "T2", 1, "Periods", "2025KW01", None),
        (2, "T2", 2, "Periods", None, None), (2, "T2", 3, "Periods", "2024MM12", None),
    }
