"""Retrieval instants stored as ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time with optional fraction, then Z or a numeric offset.
ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_instant(text: Column) -> Column:
    """The UTC instant of an ISO-8601 date-time with a zone, else null.

    Text without a zone, with an impossible date or anything else is null,
    never an error.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
