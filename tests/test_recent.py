"""Counts over the time before a moment, against a count by brute force."""

from __future__ import annotations

import random

import pytest

from payfacts.operators.recent import HOUR, distinct_before


@pytest.mark.parametrize("period", [None, 2 * HOUR])
def test_distinct_before_counts_items_like_brute_force(spark, period):
    draw = random.Random(5)
    # Times on a coarse grid, so that events fall on moments and on both ends of the period.
    times = [i * HOUR // 2 for i in range(20)]
    events = [(draw.choice(["a", "b", None]), draw.choice(["x", "y", "z", None]), draw.choice([*times, None])) for _ in range(90)]
    moments = [(key, at) for key in ("a", "b", "unseen", None) for at in times]
    got = distinct_before(
        spark.createDataFrame(moments * 2, "key string, at long"),
        spark.createDataFrame(events, "key string, item string, at long"),
        period,
    )

    def count(key, at):
        start = min(times) if period is None else at - period
        return len({i for k, i, t in events if k == key and i is not None and t is not None and start <= t < at})

    assert sorted(map(tuple, got.collect())) == sorted((k, at, count(k, at)) for k, at in moments if k is not None)
