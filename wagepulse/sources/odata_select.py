"""Selecting fields and filtering rows of landed pages, as the remote service would.

A request has a field list and a filter text, such as
``Periods ge '2020MM01' and not (RegionS eq 'NT00')``. The text becomes a Spark
condition on each row object, so rows are dropped where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagepulse.sources.odata import accepted_items, as_number, as_text, typed_fields


class Request(NamedTuple):
    """The fields wanted of a table, and the filter its rows must meet; an empty filter takes all."""

    fields: Sequence[str]
    filter: str = ""


_OPERAND = r"'(?:[^']|'')*'|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![\w.])|(?!(?:and|or|not|eq|ne|gt|ge|lt|le)\b)[A-Za-z_]\w*"
_PARTS = re.compile(
    rf"\s*(?:(?P<left>{_OPERAND})\s+(?P<compare>eq|ne|gt|ge|lt|le)\s+(?P<right>{_OPERAND})"
    rf"|substringof\(\s*(?P<part>{_OPERAND})\s*,\s*(?P<whole>{_OPERAND})\s*\)"
    r"|(?P<word>and\b|or\b|not\b|\(|\)))",
    re.ASCII,
)
_COMPARE = {
    "eq": lambda a, b: a == b,
    "gt": lambda a, b: a > b,
    "ge": lambda a, b: a >= b,
    "lt": lambda a, b: a < b,
    "le": lambda a, b: a <= b,
}


def _typed(operand: str) -> tuple[Column, Column]:
    """An operand as text and as number; the one it is not is null."""
    if operand.startswith("'"):
        return F.lit(operand[1:-1].replace("''", "'")), F.lit(None).cast("double")
    if operand[0] in "-0123456789":
        return F.lit(None).cast("string"), F.lit(float(operand))
    value = F.try_variant_get("row", f'$["{operand}"]', "variant")
    return as_text(value), as_number(value)


def _test(part: re.Match) -> Column:
    """A comparison or substringof; false where a value is absent, null or of another type."""
    if part["part"]:
        return F.coalesce(F.contains(_typed(part["whole"])[0], _typed(part["part"])[0]), F.lit(False))
    if part["compare"] == "ne":
        return ~_compared("eq", part)
    return _compared(part["compare"], part)


def _compared(name: str, part: re.Match) -> Column:
    pairs = zip(_typed(part["left"]), _typed(part["right"]))
    return F.coalesce(*[_COMPARE[name](a, b) for a, b in pairs], F.lit(False))


def row_condition(text: str) -> Column:
    """The condition that a filter text states on the column ``row``.

    Knows eq, ne, gt, ge, lt, le, substringof, not, and, or (which binds last)
    and parentheses. A text that cannot be read in full is a ValueError.
    """
    parts, end = [], 0
    while text[end:].strip():
        part = _PARTS.match(text, end)
        if part is None:
            raise ValueError(f"cannot read filter at {text[end:]!r}")
        parts.append(part)
        end = part.end()

    def take(word: str) -> bool:
        found = bool(parts) and parts[0]["word"] == word
        if found:
            parts.pop(0)
        return found

    def any_of() -> Column:
        condition = all_of()
        while take("or"):
            condition = condition | all_of()
        return condition

    def all_of() -> Column:
        condition = single()
        while take("and"):
            condition = condition & single()
        return condition

    def single() -> Column:
        if take("not"):
            return ~single()
        if take("("):
            condition = any_of()
            if not take(")"):
                raise ValueError(f"filter lacks a closing parenthesis: {text!r}")
            return condition
        if not parts or parts[0]["word"]:
            raise ValueError(f"filter lacks a comparison: {text!r}")
        return _test(parts.pop(0))

    condition = any_of()
    if parts:
        raise ValueError(f"cannot read filter at {text[parts[0].start():]!r}")
    return condition


def select_landed_rows(pages: DataFrame, requests: Mapping[str, Request]) -> DataFrame:
    """Answer one request per table ID from the accepted retrievals among ``pages``.

    One row per row object that meets its table's filter and listed field; both
    values are null where the field is absent, null or neither text nor number.
    Pages of other tables are not parsed.
    """
    if not requests:
        raise ValueError("no table is requested")
    met = [(F.col("table_id") == table) & (row_condition(r.filter) if r.filter.strip() else F.lit(True)) for table, r in requests.items()]
    items = accepted_items(pages.where(F.col("table_id").isin(*requests))).where(reduce(or_, met))
    fields = {table: list(dict.fromkeys(r.fields)) for table, r in requests.items()}
    return typed_fields(items, fields).drop("kind")
