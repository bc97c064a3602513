"""From raw pages to staged measures. All pages are made up for the test."""

import datetime as dt
import json

from tests.landing_builder import metadata
from wagepulse.plans.landed_pages import following_metadata, stage_landed_pages

T = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
WAGE = {"CaoSector": "T001020", "SectorBranchesSIC2008": "T001081", "Version": "A045600   "}


def _wages(region, code, index, growth=None):
    row = {"RegionS": region, "Periods": code, **WAGE, "HourlyCaoWagesInclSpecialPayments_4": index}
    return row if growth is None else row | {"HourlyCaoWagesInclSpecialPayments_11": growth}


def _page(page_id, fetch_id, rows, table_id="85663ENG", page_no=0, more=False, minutes=0):
    body = {"value": rows} | ({"@odata.nextLink": "next"} if more else {})
    return {"page_id": page_id, "fetch_id": fetch_id, "table_id": table_id, "page_no": page_no, "landed_at": T + dt.timedelta(minutes=minutes), "body": json.dumps(body)}


def _staged(result):
    return sorted((r.fetch_id, r.region_code, r.source_period, r.measure, r.value, r.is_provisional) for r in result.collect())


def test_following_metadata_of_an_instant_an_hour_and_later(spark):
    def at(*rows):
        df = spark.createDataFrame([(i, t, T + dt.timedelta(minutes=m)) for i, t, m in rows], "snapshot_id long, table_id string, at timestamp")
        return df.withColumnRenamed("at", "retrieved_at")

    found = following_metadata(at((1, "w", 5), (2, "w", 6), (3, "w", 300), (4, "w", 2000), (5, "c", 0)), at((13, "w", 5), (12, "w", 5), (11, "w", 7), (10, "w", 1500), (9, "v", 9)))
    assert dict(map(tuple, found.select("run_id", "meta_snapshot_id").collect())) == {1: 12, 2: 11, 3: 10, 4: None, 5: None}
