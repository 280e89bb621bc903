"""Event time parsing.

``created_at`` stays the text it was delivered as; ``event_ts`` is derived from
it. Only RFC 3339 text is accepted: date, 'T', time, an optional 1-9 digit
fraction and 'Z' or a numeric offset. Digits beyond microseconds are dropped,
not rounded. Anything else gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def event_ts(created_at: Column) -> Column:
    """Timestamp of an RFC 3339 string in UTC, or null."""
    return F.when(created_at.rlike(RFC3339), F.try_to_timestamp(created_at))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
