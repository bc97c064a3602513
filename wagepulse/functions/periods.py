"""Statistical period codes and calendar helpers.

Monthly codes are ``YYYYMMmm`` (2015MM01), quarterly codes ``YYYYKW0q``
(2015KW01). Monthly periods are dated on the first of the month, quarters on
their last day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY_PATTERN = r"\A[0-9]{4}MM(0[1-9]|1[0-2])\z"
QUARTERLY_PATTERN = r"\A[0-9]{4}KW0[1-4]\z"


def period_is_valid(code: Column, frequency: str) -> Column:
    """Full match of the frequency's code, ASCII digits, year at least 1.

    Never null: a null code is simply not valid.
    """
    pattern = MONTHLY_PATTERN if frequency == "monthly" else QUARTERLY_PATTERN
    ok = code.rlike(pattern) & (F.substring(code, 1, 4) != F.lit("0000"))
    return F.coalesce(ok, F.lit(False))


def period_date(code: Column, frequency: str) -> Column:
    """Date of a code already known to be valid; use under a validity guard."""
    year = F.substring(code, 1, 4).cast("int")
    number = F.substring(code, 7, 2).cast("int")
    if frequency == "monthly":
        return F.make_date(year, number, F.lit(1))
    return F.last_day(F.make_date(year, number * 3, F.lit(1)))


def decode_period(code: Column, frequency: str) -> Column:
    """Date of a valid code (first day of month, or last day of quarter), else null."""
    return F.when(period_is_valid(code, frequency), period_date(code, frequency))


def cutoff_date(cutoff: str, frequency: str) -> str:
    """ISO date of a cutoff code, checked to be a valid code itself."""
    import re

    pattern = MONTHLY_PATTERN if frequency == "monthly" else QUARTERLY_PATTERN
    py_pattern = pattern.replace(r"\A", "^").replace(r"\z", r"\Z")
    if not re.match(py_pattern, cutoff) or cutoff[:4] == "0000":
        raise ValueError(f"invalid cutoff period code: {cutoff!r}")
    year, number = int(cutoff[:4]), int(cutoff[6:8])
    if frequency == "monthly":
        return f"{year:04d}-{number:02d}-01"
    month = number * 3
    last = {3: 31, 6: 30, 9: 30, 12: 31}[month]
    return f"{year:04d}-{month:02d}-{last:02d}"


def month_ordinal(date: Column) -> Column:
    """year * 12 + month, so month differences never depend on day counts."""
    return F.year(date).cast("bigint") * 12 + F.month(date).cast("bigint")


def quarter_ordinal(date: Column) -> Column:
    """year * 4 + quarter."""
    return F.year(date).cast("bigint") * 4 + F.quarter(date).cast("bigint")


def month_label(date: Column) -> Column:
    """English three-letter month and four-digit year, e.g. ``Aug 2026``."""
    return F.date_format(date, "MMM yyyy")


def is_quarter_end(date: Column) -> Column:
    """True for the last day of March, June, September or December."""
    return (F.month(date) % 3 == 0) & (date == F.last_day(date))
