"""Raw page acceptance and strict field typing on pages built in the test."""

import datetime as dt
import json

from wagepulse.operators.normalize import normalize_unemployment
from wagepulse.sources import odata
from wagepulse.sources.landing import Landing

T = dt.datetime(2026, 9, 9, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = "page_id bigint, fetch_id bigint, table_id string, page_no int, landed_at timestamp, body string"


def _page(page_id, fetch_id, page_no, body, table_id="80590ENG"):
    text = body if isinstance(body, str) else json.dumps(body)
    return (page_id, fetch_id, table_id, page_no, T, text)


def _row(i, **fields):
    return {"ID": i, "RegionS": "NT00", "Periods": "2015MM01", **fields}


def _pages(spark):
    rows = [
        # Fetch 1: two pages linked by the first key; the second page landed twice.
        _page(1, 1, 0, {"value": [_row(0, SeasonallyAdjusted_6=760, SeasonallyAdjusted_8=8.3)], "@odata.nextLink": "p2"}),
        _page(2, 1, 1, {"value": [_row(1, SeasonallyAdjusted_6="8.3", SeasonallyAdjusted_8=True)]}),
        _page(3, 1, 1, {"value": [_row(1, SeasonallyAdjusted_6="8.3", SeasonallyAdjusted_8=True)]}),
        # Fetch 2: second key, the last page lacks its predecessor (gap).
        _page(4, 2, 0, {"value": [_row(0)], "odata.nextLink": "p2"}),
        _page(5, 2, 2, {"value": [_row(1)]}),
        # Fetch 3: a numeric next link.
        _page(6, 3, 0, {"value": [_row(0)], "@odata.nextLink": 5}),
        # Fetch 4: a row that is a list, and a later page cut off mid-text.
        _page(7, 4, 0, {"value": [[1, 2]], "@odata.nextLink": "p2"}),
        _page(8, 4, 1, '{"value": [{"ID": 1'),
        # Fetch 5: value is an object.
        _page(9, 5, 0, {"value": {"ID": 1}}),
        # Fetch 6: a link on the last page.
        _page(10, 6, 0, {"value": [_row(0)], "@odata.nextLink": "more"}),
        # Fetch 7: not an object at all.
        _page(11, 7, 0, "[1, 2, 3]"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_acceptance_and_reasons(spark):
    out = {r["fetch_id"]: r for r in odata.ingest_odata_pages(_pages(spark)).collect()}
    assert out[1]["accepted"] and out[1]["pages"] == 2 and out[1]["row_count"] == 2
    assert out[2]["reason"] == "missing_page" and out[2]["row_count"] is None
    assert out[3]["reason"] == "bad_next_link"
    assert out[4]["reason"] == "row_not_object"
    assert out[5]["reason"] == "value_not_list"
    assert out[6]["reason"] == "missing_page"
    assert out[7]["reason"] == "invalid_json"


def test_strict_field_kinds(spark):
    rows = {(r["fetch_id"], r["item"], r["field"]): r for r in odata.extract_typed_fields(_pages(spark)).collect()}
    assert {k[0] for k in rows} == {1}
    assert rows[(1, 0, "SeasonallyAdjusted_6")]["kind"] == "number"
    assert rows[(1, 0, "SeasonallyAdjusted_6")]["number_value"] == 760.0
    assert rows[(1, 1, "SeasonallyAdjusted_6")]["kind"] == "string"
    assert rows[(1, 1, "SeasonallyAdjusted_6")]["number_value"] is None
    assert rows[(1, 1, "SeasonallyAdjusted_6")]["text_value"] == "8.3"
    assert rows[(1, 1, "SeasonallyAdjusted_8")]["kind"] == "other"
    assert rows[(1, 1, "RegionS")]["text_value"] == "NT00"
    assert len(rows) == 2 * 4


def test_accepted_pages_reach_staging(spark, tmp_path):
    good = {"SeasonallyAdjusted_6": 760, "SeasonallyAdjusted_8": 8.3}
    second = {"value": [_row(1, **good) | {"Periods": "2015MM02"}]}
    pages = _pages(spark).where("fetch_id <> 1").union(spark.createDataFrame([
        _page(1, 1, 0, {"value": [_row(0, **good)], "@odata.nextLink": "p2"}),
        _page(2, 1, 1, second),
        _page(3, 1, 1, second),
        # A later retrieval of the same region whose rate is text, not a number.
        _page(20, 20, 0, {"value": [_row(0, SeasonallyAdjusted_6=1, SeasonallyAdjusted_8="8.3")]}),
    ], SCHEMA))
    folder = str(tmp_path / "landed")
    verdicts = odata.write_envelopes(pages, folder)
    assert verdicts.count() == 8
    landing = Landing(spark, folder)
    assert sorted((r["snapshot_id"], r["row_count"], r["resource"]) for r in landing.snapshots.collect()) == [
        (1, 2, "TypedDataSet"), (20, 1, "TypedDataSet")]
    staged = normalize_unemployment(landing).orderBy("period").collect()
    assert [(r["source_period"], r["unemployed_thousands"], r["unemployment_rate_pct"]) for r in staged] == [
        ("2015MM01", 760.0, 8.3), ("2015MM02", 760.0, 8.3)]
    # A rerun finds the landing finished and adds nothing.
    odata.write_envelopes(pages, folder)
    assert Landing(spark, folder).snapshots.count() == 2


def test_text_after_the_json_is_invalid(spark):
    bodies = ['{"value":[]}', '{"value":[]} garbage', '{"value":[]}{"x":1}', '{"value":[]}]', '{"value":[]},{}', ' {"value":[]}\n', '{"value":[']
    rows = [(i, i, "80590ENG", 0, T, body) for i, body in enumerate(bodies)]
    got = {r["fetch_id"]: r["reason"] for r in odata.ingest_odata_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(7)] == [None, *["invalid_json"] * 4, None, "invalid_json"]
