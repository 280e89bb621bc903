"""The as-of lookup against a brute-force scan, across block boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payfacts.operators.asof import asof


def _brute(probes, states, agg):
    out = {}
    for pid, key, seq in probes:
        seen = [v for k, s, v in states if k is not None and k == key and s <= seq and v is not None]
        out[pid] = (max(seen) if agg == "max" else min(seen)) if seen else None
    return out


def _case(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    states = [(rng.choice(keys), rng.randint(0, 40), rng.choice([None, *range(100)])) for _ in range(150)]
    probes = [(i, rng.choice(keys + ["missing"]), rng.randint(-2, 45)) for i in range(120)]
    return probes, states


@pytest.mark.parametrize("agg", ["max", "min"])
@pytest.mark.parametrize("block_size,max_seq", [(4, None), (1 << 16, 45), (7, None)])
def test_asof_matches_brute_force(spark, agg, block_size, max_seq):
    probes, states = _case(block_size * 10 + (agg == "max"))
    p = spark.createDataFrame(probes, "pid int, k string, seq int")
    s = spark.createDataFrame(states, "k string, seq int, v int")
    got = asof(p, s, ["k"], "seq", "seq", {"v": F.col("v")}, agg=agg, block_size=block_size, max_seq=max_seq)
    rows = got.collect()
    assert len(rows) == len(probes)
    assert {r.pid: r.v for r in rows} == _brute(probes, states, agg)


def test_asof_keeps_repeated_probe_rows(spark):
    p = spark.createDataFrame([(1, "x", 5), (1, "x", 5), (2, None, 5)], "pid int, k string, seq int")
    s = spark.createDataFrame([("x", 1, 10), ("x", 5, 20), ("x", 6, 30)], "k string, seq int, v int")
    got = sorted((r.pid, r.v) for r in asof(p, s, ["k"], "seq", "seq", {"v": F.col("v")}, block_size=2).collect())
    assert got == [(1, 20), (1, 20), (2, None)]
