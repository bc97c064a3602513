"""Turning points and forecasts on small series built in the test."""

import datetime as dt
import random

from wagepulse.operators.cycles import turning_points
from wagepulse.operators.forecast import unemployment_forecast

SERIES = "region_code string, measure string, period date, value double"


def month(n):
    return dt.date(2015 + n // 12, n % 12 + 1, 1)


def turns(spark, series):
    rows = [(region, "rate", month(n), v) for region, values in series.items() for n, v in values.items()]
    out = {region: [] for region in series}
    for r in turning_points(spark.createDataFrame(rows, SERIES)).orderBy("region_code", "period").collect():
        out[r.region_code].append((r.period, r.kind, r.value, r.confirmed_period))
    return out


def expected(values, least=6):
    """The rule applied anew to the whole stretch since the last confirmation, date by date."""
    dated = sorted((n, v) for n, v in values.items() if v is not None)
    found, start, seeks = [], 0, {"peak", "trough"}
    at = 0
    while at < len(dated):
        for kind in sorted(seeks):
            sign = 1 if kind == "peak" else -1
            before = dated[start:at]
            if not before:
                continue
            best = max(before, key=lambda p: (sign * p[1], -p[0]))
            since = [sign * v for n, v in before if n >= best[0]]
            if dated[at][0] - best[0] >= least and sign * dated[at][1] < min(since):
                found.append((month(best[0]), kind, best[1], month(dated[at][0])))
                start, seeks = at, {"trough" if kind == "peak" else "peak"}
                break
        at += 1
    return [f for f in found if f[0] != month(dated[0][0])] if dated else []


def test_peaks_and_troughs_with_ties_gaps_and_nulls(spark):
    # Rises to 5 in months 2 and 3 (the earlier counts), falls, and turns up again from month 12.
    hill = dict(enumerate([3, 4, 5, 5, 4, 4, 4, 4, 3, 2, 2, 2, 1, 2, 3, 3, 3, 3, 3, 4]))
    gaps = {0: 1.0, 2: 4.0, 5: None, 7: 3.0, 8: 2.0, 20: 3.0}
    out = turns(spark, {"hill": {n: float(v) for n, v in hill.items()}, "gaps": gaps, "flat": dict.fromkeys(range(20), 1.0), "none": {0: None}})
    assert out["hill"] == [(month(2), "peak", 5.0, month(8)), (month(12), "trough", 1.0, month(19))]
    # Month 7 is only five months after the peak; month 8 confirms it.
    assert out["gaps"] == [(month(2), "peak", 4.0, month(8)), (month(8), "trough", 2.0, month(20))]
    assert out["flat"] == out["none"] == []


def test_turning_points_equal_the_rule_applied_date_by_date(spark):
    rng = random.Random(5)
    series = {}
    for s in range(40):
        value, series[f"S{s:02}"] = 50, {}
        for n in range(90):
            value += rng.choice([-2, -1, 0, 0, 1, 2])
            if rng.random() < 0.9:
                series[f"S{s:02}"][n] = float(value)
    out = turns(spark, series)
    assert out == {name: expected(values) for name, values in series.items()}
    assert sum(map(len, out.values())) > 100


def test_forecast_origins_and_ranges(spark):
    rates = [5.0 + n % 2 for n in range(44)]
    rows = [("A", month(n), r) for n, r in enumerate(rates)] + [("B", month(n), 1.0) for n in range(35)]
    out = unemployment_forecast(spark.createDataFrame(rows, "region_code string, period date, unemployment_rate_pct double")).collect()
    got = {(r.region_code, r.origin, r.period): tuple(r)[3:] for r in out}
    # The latest month is 43; months 37 and 43 have 36 months of history, and B has too few.
    assert {k[:2] for k in got} == {("A", month(37)), ("A", month(43))}
    assert len(out) == len(got) == 12
    # Odd months are at 6. One month on, the rate has moved by 1 both ways; two months on, never.
    assert got["A", month(43), month(44)] == (6.0, 5.0, 7.0, None)
    assert got["A", month(37), month(39)] == (6.0, 6.0, 6.0, 6.0)
    assert got["A", month(37), month(38)][3] == 5.0


def test_forecast_uses_nothing_after_its_origin(spark):
    rng = random.Random(3)
    rates = [("A", month(n), float(rng.randint(0, 100))) for n in range(60)]
    schema = "region_code string, period date, unemployment_rate_pct double"

    def forecasts(rows):
        out = unemployment_forecast(spark.createDataFrame(rows, schema)).collect()
        assert all(0 <= r.low_pct <= r.forecast_pct <= r.high_pct <= 100 for r in out)
        return {(r.origin, r.period): (r.forecast_pct, r.low_pct, r.high_pct) for r in out}

    everything, earlier = forecasts(rates), forecasts(rates[:-12])
    assert earlier and earlier.items() <= everything.items()
