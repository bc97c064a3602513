"""A region's results do not depend on other regions: a run over one region's
landings equals that region's slice of the run over all regions."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import canon_rows
from wagepulse.plans.build import StatsBuild
from wagepulse.sources.landing import LANDING_SCHEMAS, ROW_TABLES

OUTPUTS = ["fct_wages_prices", "fct_vacancies", "dim_month", "agg_wages_prices_annual", "rejected_rows"]


def _slice_landing(source: str, target: str, region: str) -> str:
    os.makedirs(target, exist_ok=True)
    for name in LANDING_SCHEMAS:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name in ROW_TABLES:
            table = table.filter(pc.equal(table["region_code"], region))
        pq.write_table(table, os.path.join(target, f"{name}.parquet"))
    return target


@pytest.mark.parametrize("region", ["NT00", "LM0000002"])
def test_single_region_equals_slice(spark, data_dir, tmp_path, region):
    folder = os.path.join(data_dir, "sf0.001")
    everything = StatsBuild(spark, folder)
    alone = StatsBuild(spark, _slice_landing(folder, str(tmp_path / region), region))
    for name in OUTPUTS:
        full = getattr(everything, name)().where(f"region_code = '{region}'")
        single = getattr(alone, name)()
        assert canon_rows(full.collect()) == canon_rows(single.collect()), name
