"""Retrievals judged page by page against batch ingestion. All pages are made up for the test."""

import datetime as dt
import itertools
import json
import random

import pytest

from tests.landing_builder import write_landing
from wagepulse.sources.landing import LANDING_SCHEMAS, read_table
from wagepulse.sources.odata import ingest_odata_pages
from wagepulse.streaming import track_fetches, tracked_fetches
from wagepulse.streaming.fetch_acceptance import fetch_states

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def landed_pages():
    """Retrievals of up to four pages: complete ones, and ones with gaps, wrong links, cut-off texts and repeated pages."""
    rng, ids, pages = random.Random(8), itertools.count(1), []
    for fetch in range(60):
        count = rng.randint(1, 4)
        for no in range(count):
            if rng.random() < 0.08:
                continue
            body = {"value": [{"ID": i} for i in range(rng.randint(0, 3))]}
            if (no < count - 1) != (rng.random() < 0.05):
                body["odata.nextLink"] = rng.choice(["next", "next", "next", "next", 5])
            text = json.dumps(body)
            text = text[:-3] if rng.random() < 0.05 else text
            for _ in range(rng.choice([1, 1, 1, 2])):
                pages.append({"page_id": next(ids), "fetch_id": fetch, "table_id": "80590ENG", "page_no": no,
                              "landed_at": START + dt.timedelta(hours=rng.randint(0, 2000)), "body": text})
    return pages


def by_fetch(df):
    return {r.fetch_id: r for r in df.collect()}


def test_verdicts_equal_batch_ingestion(spark, tmp_path):
    pages = landed_pages()
    table = read_table(spark, write_landing(str(tmp_path / "landing"), {"odata_pages": pages}), "odata_pages")
    expected, got = by_fetch(ingest_odata_pages(table)), by_fetch(fetch_states(table.union(table)))
    assert got.keys() == expected.keys()
    for fetch, verdict in expected.items():
        own = [p for p in pages if p["fetch_id"] == fetch]
        first = {}
        for p in own:
            first[p["page_no"]] = min(p["landed_at"], first.get(p["page_no"], p["landed_at"]))
        r = got[fetch]
        assert (r.table_id, r.pages, r.row_count, r.accepted, r.reason) == (verdict.table_id, verdict.pages, verdict.row_count, verdict.accepted, verdict.reason)
        assert r.repeated_pages == len(own) - len(first)
        stamps = [t and t.replace(tzinfo=dt.timezone.utc) for t in (r.first_landed_at, r.accepted_at)]
        assert stamps == [min(first.values()), max(first.values()) if r.accepted else None]
    assert {r.reason for r in got.values()} >= {None, "missing_page", "invalid_json", "bad_next_link"}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_split_ends_the_same(spark, tmp_path, seed):
    pages = landed_pages()
    random.Random(seed).shuffle(pages)
    folder, state = write_landing(str(tmp_path / "landing"), {}), str(tmp_path / "state")
    (tmp_path / "landing" / "odata_pages.parquet").rename(tmp_path / "unused.parquet")
    target, accepted = f"{folder}/odata_pages.parquet", 0
    deliveries = [pages[:40], pages[30:90], pages[90:]]
    for delivery in deliveries:
        small = write_landing(str(tmp_path / "delivery"), {"odata_pages": delivery})
        read_table(spark, small, "odata_pages").write.mode("append").parquet(target)
        # Each run stops and the next one goes on from its checkpoint, one file per batch.
        track_fetches(spark, folder, state, max_files_per_trigger=1)
        now = tracked_fetches(spark, state).where("accepted").count()
        assert now > accepted
        accepted = now
    whole = write_landing(str(tmp_path / "whole"), {"odata_pages": pages})
    assert by_fetch(tracked_fetches(spark, state)) == by_fetch(fetch_states(read_table(spark, whole, "odata_pages")))


def test_no_pages(spark, tmp_path):
    assert tracked_fetches(spark, str(tmp_path / "state")).count() == 0
    assert fetch_states(spark.createDataFrame([], LANDING_SCHEMAS["odata_pages"])).count() == 0
