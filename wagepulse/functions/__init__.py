"""Column expressions shared by the jobs: periods, rounding, formulas, labels.

All are built from native Spark functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from wagepulse.functions.formulas import (
    real_wage_growth,
    vacancies_per_100_unemployed,
    vacancy_rate,
    year_over_year_change,
)
from wagepulse.functions.numeric import exact_mean, is_finite, round_half_away
from wagepulse.functions.periods import (
    decode_period,
    month_label,
    month_ordinal,
    quarter_ordinal,
)
from wagepulse.functions.timestamps import parse_instant

__all__ = [
    "decode_period",
    "exact_mean",
    "is_finite",
    "month_label",
    "month_ordinal",
    "parse_instant",
    "quarter_ordinal",
    "real_wage_growth",
    "round_half_away",
    "vacancies_per_100_unemployed",
    "vacancy_rate",
    "year_over_year_change",
]
