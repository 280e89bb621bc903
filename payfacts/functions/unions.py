"""Tagged-union helpers: which arm is set, and dotted composite ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def union_tag(union: Column, arms: Iterable[str]) -> Column:
    """Name of the first set arm of ``union``, tested in the given order; null if none."""
    return F.coalesce(*[F.when(union[arm].isNotNull(), F.lit(arm)) for arm in arms], F.lit(None).cast("string"))


def composite_id(*parts: Column) -> Column:
    """Join id parts with '.'; null when any part is null (unlike concat_ws)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("."))
        pieces.append(part)
    return F.concat(*pieces)
