"""Rounding and numeric guards that behave the same on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale for exact sums: measures carry at most a few decimals.
EXACT_DECIMAL = "decimal(38,10)"


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Scales first and rounds to a whole number, so the result depends only on
    the IEEE product and not on how an engine prints the double.
    """
    factor = float(10**digits)
    return F.round(col * F.lit(factor), 0) / F.lit(factor) + F.lit(0.0)


def exact_mean(col: Column, digits: int) -> Column:
    """Mean of the non-null values, summed exactly as decimals, then rounded.

    A mean of one-decimal values can land on an exact half; summing doubles
    would push it to either side at random.
    """
    return F.round(F.avg(col.cast(EXACT_DECIMAL)), digits).cast("double")


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that yields null for a zero or null denominator."""
    return F.when(denominator != 0, numerator / denominator)


def block_of(number: Column) -> Column:
    """Numbers dealt into blocks of 64."""
    return F.shiftright(number, 6)


def bit_of(number: Column) -> Column:
    """The number's place in its block of 64, as one bit."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(F.lit(63)).cast("int"))
