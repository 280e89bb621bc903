"""Whitening against numpy and whole-number sums on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from payfacts.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def test_whitening_matches_direct_covariances(spark):
    draw = random.Random(3)
    vectors = [[draw.gauss(0, 1), draw.gauss(2, 3), draw.uniform(-1, 1), 0.0] for _ in range(300)]
    vectors = [np.float32([a, b, a + 2 * b + c, 5]).tolist() for a, b, c, _ in vectors] + [[1.0, 2.0, 3.0, 5.0]] * 40
    left_out = [None, [], [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [1.0, 2.0]]
    rows = [(i, v, "x", "y") for i, v in enumerate([*vectors, *left_out])]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors])
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {r.component for r in found} == {1, 2, 3}  # the fourth dimension never varies
    assert len(found) == 3 * n
    deviations = ((n * x - total) ** 2).sum(axis=1)
    for k in (1, 2, 3):
        rows = {r.vec_id: r for r in found if r.component == k}
        expected = (x - total / n) @ axes[:, k - 1] / math.sqrt(values[k - 1])
        whitened = np.array([rows[i].whitened for i in range(n)])
        assert min(np.abs(whitened - expected).max(), np.abs(whitened + expected).max()) < 1e-6
        assert [rows[i].deviation for i in range(n)] == deviations.tolist()
        assert all(r.explained == pytest.approx(values[k - 1] / values.sum()) and r.n == n for r in rows.values())
    assert {r.identity_error for r in found} == {found[0].identity_error}
    assert found[0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e9, 1.0], "", ""), (2, [-3e9, 2.0], "", ""), (3, [0.0, 0.0], "", "")]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in found if r.deviation is None} == {1, 2}
    assert {r.deviation for r in found if r.vec_id == 3} == {(3 * 64) ** 2}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    table = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)
    assert whiten(table).collect() == []
