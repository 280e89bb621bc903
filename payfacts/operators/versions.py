"""Rows of a history table as they stood at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfacts.operators.asof import asof

# Microseconds per block of the as-of lookup: a busy id is spread over one task a month.
BLOCK_MICROS = 30 * 86_400 * 1_000_000


def version_in_force(
    probes: DataFrame,
    key: str,
    at: str,
    versions: DataFrame,
    version_key: str,
    content: Sequence[str],
    strictly_before: bool = False,
) -> DataFrame:
    """Distinct ``(key, at)`` of ``probes`` with ``version``: its ``valid_from`` and ``content``, or null.

    The version is the latest of that id whose ``valid_from`` is at or before
    ``at`` (before it, with ``strictly_before``). Copies of a version count once.
    """
    states = versions.select(F.col(version_key).alias(key), "valid_from", *content).withColumn(
        "_from", F.unix_micros("valid_from")
    )
    micros = F.unix_micros(at) - F.lit(int(strictly_before))
    wanted = probes.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at).distinct()
    found = asof(
        wanted.withColumn("_until", micros),
        states.where(F.col("valid_from").isNotNull()),
        [key],
        "_until",
        "_from",
        {"version": F.struct("valid_from", *content)},
        block_size=BLOCK_MICROS,
    )
    return found.select(key, at, "version")
