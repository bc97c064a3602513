import pytest
from pyspark.sql import functions as F

from wagepulse.functions import real_wage_growth, round_half_away, vacancy_rate, year_over_year_change
from wagepulse.functions.periods import cutoff_date, decode_period


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_year_over_year_change(spark):
    assert _one(spark, year_over_year_change(F.lit(108.0), F.lit(100.0))) == pytest.approx(8.0)
    assert _one(spark, year_over_year_change(F.lit(108.0), F.lit(0.0))) is None


def test_real_wage_growth(spark):
    assert _one(spark, real_wage_growth(F.lit(5.0), F.lit(3.0))) == pytest.approx(1.9417475728)
    assert _one(spark, real_wage_growth(F.lit(5.0), F.lit(-100.0))) is None


def test_vacancy_rate(spark):
    assert _one(spark, vacancy_rate(F.lit(5.0), F.lit(95.0))) == pytest.approx(5.0)
    assert _one(spark, vacancy_rate(F.lit(-1.0), F.lit(95.0))) is None
    assert _one(spark, vacancy_rate(F.lit(0.0), F.lit(0.0))) is None


def test_round_half_away_from_zero(spark):
    assert _one(spark, round_half_away(F.lit(0.125), 2)) == 0.13
    assert _one(spark, round_half_away(F.lit(-0.125), 2)) == -0.13
    assert _one(spark, round_half_away(F.lit(-0.001), 2)) == 0.0
    assert str(_one(spark, round_half_away(F.lit(-0.001), 2))) == "0.0"


@pytest.mark.parametrize(
    "code,freq,expected",
    [
        ("2015MM01", "monthly", "2015-01-01"),
        ("2015MM12", "monthly", "2015-12-01"),
        ("2015MM13", "monthly", None),
        ("2015MM00", "monthly", None),
        ("2015mm01", "monthly", None),
        (" 2015MM01", "monthly", None),
        ("2015MM01\n", "monthly", None),
        ("0000MM01", "monthly", None),
        ("2015JJ00", "monthly", None),
        ("", "monthly", None),
        (None, "monthly", None),
        ("2015KW01", "quarterly", "2015-03-31"),
        ("2026KW02", "quarterly", "2026-06-30"),
        ("2014KW05", "quarterly", None),
        ("2015KW1", "quarterly", None),
    ],
)
def test_decode_period(spark, code, freq, expected):
    value = _one(spark, decode_period(F.lit(code).cast("string"), freq))
    assert (value.isoformat() if value else None) == expected


def test_cutoff_must_be_valid():
    assert cutoff_date("2015KW01", "quarterly") == "2015-03-31"
    with pytest.raises(ValueError):
        cutoff_date("2015MM13", "monthly")
