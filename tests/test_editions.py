"""Loads by month and editions against full rebuilds of every month, on a small landing made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.landing_builder import envelope, metadata, write_landing
from wagepulse.operators.editions import real_wage_verdict_revisions, unbroken
from wagepulse.operators.marts import fct_wages_prices
from wagepulse.operators.normalize import normalize
from wagepulse.plans.build import StatsBuild
from wagepulse.sources.landing import Landing
from wagepulse.spec import CPI, SERIES, VACANCIES, WAGES

MONTHS = [dt.date(2024, m, 1) for m in range(1, 6)]
DIMS = {
    "wage_rows": {"cao_sector": "T001020", "sector_branches_sic2008": "T001081", "version": "A045600   "},
    "cpi_rows": {"expenditure_categories": "T001112  "},
}


def _made_up_landing(folder):
    """Revisions, rejected rows, late and repeated metadata, and retrievals that land after newer ones."""
    rng = random.Random(11)
    tables = {"snapshots": [], "period_status": [], **{s.row_table: [] for s in SERIES}}
    snapshot = 0
    for run, (month, spec) in enumerate((m, s) for m in MONTHS for s in SERIES for _ in range(3)):
        landed = dt.datetime(month.year, month.month, rng.randint(1, 28), tzinfo=dt.timezone.utc)
        late = rng.choice([0, 0, 0, 40])
        retrieved = (landed - dt.timedelta(days=late)).isoformat()
        snapshot += 1
        tables["snapshots"].append(envelope(snapshot, run, spec.table_id, retrieved=retrieved, landed=landed))
        start = rng.randint(0, 2)
        codes = [f"2022KW0{q}" for q in (1, 2, 3, 4)] if spec is VACANCIES else [f"2022MM0{m}" for m in range(1, 7)]
        codes = codes[: len(codes) - start]
        for region in rng.sample(["NT00", "A", "B"], 2):
            for at, code in enumerate(codes):
                measures = {m.raw: float(rng.randint(1, 3)) for m in spec.measures}
                if rng.random() < 0.02:
                    measures[spec.measures[0].raw] = None
                position = at + 100 * "ABN".index(region[0])
                tables[spec.row_table].append({"snapshot_id": snapshot, "position": position, "region_code": region, "periods": code} | DIMS.get(spec.row_table, {}) | measures)
        for _ in range(rng.choice([1, 1, 1, 1, 2]) if spec.uses_status else 0):
            snapshot += 1
            arrives = landed + dt.timedelta(days=rng.choice([0, 0, 35, 65]))
            if arrives.date() < dt.date(2024, 6, 1):
                tables["snapshots"].append(envelope(snapshot, run, spec.table_id, "Periods", retrieved, landed=arrives))
                tables["period_status"] += metadata(snapshot, {c: rng.choice(["Definitief", "Voorlopig"]) for c in codes})
    return write_landing(folder, tables)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return Landing(spark, _made_up_landing(str(tmp_path_factory.mktemp("landing") / "zone")))


def _until(landing, month):
    """The landing as it was at the end of a month."""
    return landing.replaced(snapshots=landing.snapshots.where(F.trunc("landed_at", "month") <= F.lit(month)))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def rebuilt(landing):
    """Staging of every month and series, each built from all that had landed."""
    return {(m, s.name): normalize(_until(landing, m), s).collect() for m in MONTHS for s in SERIES}


def test_revisions_equal_the_editions_one_by_one(landing, rebuilt, spark):
    editions = {}
    for month in MONTHS:
        sides = [spark.createDataFrame(rebuilt[month, s.name], normalize(landing, s).schema) for s in (WAGES, CPI)]
        for r in fct_wages_prices(*sides).where("real_wage_growth_pct is not null").collect():
            editions.setdefault((r.region_code, r.period), []).append((month, r.real_wage_growth_pct, r.is_provisional))
    expected = [
        (*key, *held[0], *held[-1], sum(a[1] != b[1] for a, b in zip(held, held[1:])), (held[0][1] < 0) != (held[-1][1] < 0))
        for key, held in editions.items()
    ]
    got = _rows(real_wage_verdict_revisions(landing))
    assert got == sorted(expected, key=repr)
    assert any(r[-1] for r in got) and any(r[-2] > 1 for r in got)


def test_headline_versions_equal_the_editions_one_by_one(spark, landing, rebuilt):
    schemas = {s.name: normalize(landing, s).schema for s in SERIES}
    editions = {}
    for month in MONTHS:
        staging = {s.name: spark.createDataFrame(rebuilt[month, s.name], schemas[s.name]) for s in SERIES}
        for r in StatsBuild(spark, landing.folder, staging, materialize=False).dashboard_kpis().collect():
            editions[r.region_code, month] = tuple(r)[1:]
    versions = sorted(map(tuple, StatsBuild(spark, landing.folder, materialize=False).headline_history().collect()))
    held = {(v[0], m): v[3:] for v in versions for m in MONTHS if v[1] <= m and (v[2] is None or m < v[2])}
    assert held == editions and len(versions) > 3
    # Versions that touch differ, so none is split.
    assert all(a[3:] != b[3:] for a, b in zip(versions, versions[1:]) if (a[0], a[2]) == (b[0], b[1]))


def test_changed_back_or_interrupted_rows_are_versions_of_their_own(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 8)]
    values = ["a", "a", "b", "a", None, None, "a"]
    spans = spark.createDataFrame([("R", m, m, v) for m, v in zip(months, values) if m.month != 2], "region_code string, first_month date, last_month date, value string")
    got = [(r.value, r.first_month.month, r.last_month.month) for r in unbroken(spans, "value").orderBy("first_month").collect()]
    assert got == [("a", 1, 1), ("b", 3, 3), ("a", 4, 4), (None, 5, 6), ("a", 7, 7)]
