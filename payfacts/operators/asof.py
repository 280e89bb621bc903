"""As-of lookup: for each probe row, the state as it stood at its sequence number.

``asof(probes, states, keys, ...)`` attaches to every probe the running
aggregate (``max`` or ``min``) of each state value column over the state rows
of the same key whose sequence number is at or before the probe's. With a value
struct whose leading fields are the state's position, ``max`` is "the latest
state at or before"; with a position-last struct, ``min`` is "the first".

Plan shape (no join, so rows can never multiply):

1. States (``side 0``) and probes (``side 1``) are unioned and one window,
   partitioned by ``(keys, block)`` and ordered by ``(seq, side)``, takes the
   running aggregate. ``block = seq div block_size`` (clamped at 0), so one
   entity with a huge history (a long-polled payment holding a tenth of the log)
   is spread over many tasks instead of one.
2. A probe in block ``b > 0`` also needs the state from earlier blocks. For the
   ``(key, block)`` pairs that have probes past block 0, per-block state
   aggregates are scanned in block order (one small window per key, over at
   most one row per block) and the result enters step 1 as a synthetic state
   row at the start of block ``b``. Keys with no probe past block 0 (nearly all
   of them) skip this: a semi join against the probed keys, which AQE runs as a
   broadcast when that key set is small, prunes the state rows first.

One hash exchange carries the data; the carry path only moves block-level rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfacts.session import store

# Sequence numbers per block; a key spans several tasks once it exceeds this.
DEFAULT_BLOCK_SIZE = 1 << 16

_SEQ = "__asof_seq"
_SIDE = "__asof_side"
_BLK = "__asof_blk"

_AGGS = {"max": F.max, "min": F.min}


def _block(seq: Column, block_size: int) -> Column:
    return F.greatest(F.floor(seq / F.lit(block_size)).cast("bigint"), F.lit(0).cast("bigint"))


def asof(
    probes: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    probe_seq: str,
    state_seq: str,
    values: Mapping[str, Column],
    agg: str = "max",
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_seq: int | None = None,
) -> DataFrame:
    """Probes with one column per ``values`` entry: the running ``agg`` of that
    state value over states with the same ``keys`` and ``state_seq <= probe_seq``.

    ``values`` maps output names to expressions over ``states``; state rows where
    an expression is null do not contribute to it. Output has exactly the probe
    rows. Null keys never match a state.

    ``max_seq``, when given, is an upper bound on every sequence number (a
    statistic the caller computed once). When it falls inside the first block,
    no key can span blocks and the carry branch is left out of the plan.
    """
    keys = list(keys)
    fn = _AGGS[agg]
    names = list(values)
    key_present = F.lit(True)
    for k in keys:
        key_present = key_present & F.col(k).isNotNull()
    state_rows = (
        states.where(key_present)
        .select(
            *keys,
            F.col(state_seq).cast("bigint").alias(_SEQ),
            *[expr.alias(name) for name, expr in values.items()],
        )
        .withColumn(_BLK, _block(F.col(_SEQ), block_size))
    )
    probe_rows = probes.withColumn(_SEQ, F.col(probe_seq).cast("bigint")).withColumn(
        _BLK, _block(F.col(_SEQ), block_size)
    )

    if max_seq is not None and max_seq < block_size:
        return _in_block(probes, probe_rows, state_rows, keys, names, fn)

    # The probe frame feeds both the carry branch and the main window; store it
    # once so chained lookups do not re-plan their inputs per branch.
    probe_rows = store(probe_rows)

    # Carry-in rows for probe blocks past 0.
    probe_blocks = probe_rows.where(F.col(_BLK) > 0).select(*keys, _BLK).distinct()
    probed_keys = probe_blocks.select(*keys).distinct()
    block_states = (
        state_rows.join(probed_keys, keys, "left_semi")
        .groupBy(*keys, _BLK)
        .agg(*[fn(name).alias(name) for name in names])
    )
    # At equal blocks the probe block sorts first, so a block's own states are
    # excluded from its carry (they are handled inside the block).
    by_block = Window.partitionBy(*keys).orderBy(F.col(_BLK), F.col(_SIDE)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = (
        probe_blocks.withColumn(_SIDE, F.lit(0))
        .unionByName(block_states.withColumn(_SIDE, F.lit(1)), allowMissingColumns=True)
        .select(*keys, _BLK, _SIDE, *[fn(name).over(by_block).alias(name) for name in names])
        .where(F.col(_SIDE) == 0)
        .select(
            *keys,
            _BLK,
            (F.col(_BLK) * F.lit(block_size) - F.lit(1)).alias(_SEQ),
            *names,
        )
    )

    return _in_block(probes, probe_rows, state_rows.unionByName(carry), keys, names, fn)


def _in_block(probes, probe_rows, state_rows, keys, names, fn) -> DataFrame:
    stacked = state_rows.withColumn(_SIDE, F.lit(0)).unionByName(
        probe_rows.withColumn(_SIDE, F.lit(1)), allowMissingColumns=True
    )
    in_block = Window.partitionBy(*keys, _BLK).orderBy(F.col(_SEQ), F.col(_SIDE)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out_cols = [c for c in probes.columns if c not in names]
    return (
        stacked.select(
            *out_cols,
            _SIDE,
            *[fn(name).over(in_block).alias(name) for name in names],
        )
        .where(F.col(_SIDE) == 1)
        .select(*out_cols, *names)
    )
