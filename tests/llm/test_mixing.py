"""Mixing: targets and apportionment against plain loops, and the properties of the mix."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payfacts.llm import mixing


def looped_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share, cut what is above its limit, share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_sources = dict.fromkeys(names, 0.0), set(names)
    left = share * sum(sizes.values())
    while left > 1e-9 and open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in list(open_sources):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_sources.discard(s)
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 5000, "c": 70, "d": 3, None: 900, "é": 10, "Z": 0},
        {"only": 12},
        {"a": 0, "b": 0},
        {f"s{i}": (i * 37) % 101 + 1 for i in range(30)},
    ],
)
def test_targets_match_loop(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(looped_targets(sizes))


def test_quotas_match_highest_quotients(spark):
    cells = [(shard, no, 400 * no + 37 * shard, (400.0 * no + 37 * shard) * (0.3 * (no % 5) + 0.1)) for shard in range(6) for no in range(1, 25)]
    frame = spark.createDataFrame(cells, "shard long, source_no int, cell_size long, wanted double")
    got = {(r.shard, r.source_no): r.quota for r in mixing.block_quotas(frame, 128).collect()}
    for shard in range(6):
        own = [c for c in cells if c[0] == shard]
        seats = defaultdict(int)
        for _ in range(round(sum(c[3] for c in own) / 128)):
            winner = max(own, key=lambda c: (c[3] / (2 * seats[c[1]] + 1), -c[1]))
            seats[winner[1]] += 1
        assert {no: got[shard, no] for _, no, *_ in own} == {no: seats[no] for _, no, *_ in own}


def test_mix_comes_near_its_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = mixing.mixing_report(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    for size, goal in target.items():
        assert taken[size] == pytest.approx(goal, rel=0.03, abs=130)
    again = mixing.mixing_report(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    def source(name, docs, fewest, most):
        size = (fewest + F.pmod(F.xxhash64("id", F.lit(name)), F.lit(most - fewest + 1))).cast("long")
        columns = F.struct("id").alias("record"), F.lit(name).alias("source"), size.alias("size")
        return spark.range(docs).select(*columns, F.xxhash64(F.lit(name), "id").alias("mark"))

    rows = source("large", 20_000, 50, 150)
    for small in (("thousands", 2_000, 50, 150), ("dozens", 40, 10, 50), ("one", 1, 130, 130), ("short", 1, 20, 20)):
        rows = rows.union(source(*small))
    mix = mixing.mixed(rows, shard_words=4_000).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(mix) == 5
    for r in mix:
        assert r.taken == pytest.approx(r.target, rel=0.02)


def test_source_without_words(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, "w " * 100, "b")], "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mixing.mixing_report(docs).collect()}
    assert taken == {1: 0, 2: pytest.approx(150, rel=0.02)}


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", "a", 2), (None, "w " * 900, "a", 3), (4, "w " * 900, None, 4), (4, "w " * 900, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    report = mixing.mixing_report(docs)
    assert report.count() == 5
    assert {(r.size, r.source_size) for r in report.collect()} == {(0, 1800), (0, 900), (900, 900), (900, 1800)}
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns
    assert all(r.doc_id in (None, 4) for r in mix.collect())
    assert mixing.mixing_report(docs.limit(0)).count() == mixing.mix_sources(docs.limit(0)).count() == 0
