"""Exact deduplication against a plain dictionary; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

from payfacts.llm import exact_dedup as dedup

SCHEMA = "doc_id long, text string, copies string, record long"
ROWS = [
    (1, "a b", "x", 1),
    (5, "a b", "y", None),
    (3, "a b ", None, 2),
    (7, None, "x", 3),
    (8, "", "x", 3),
    (None, "a b", "z", 4),
    (None, "only null id", "z", 4),
    (9, "long " * 50_000, "z", 4),
    (10, "long " * 50_000, "z", 4),
    (11, "twice", "p", 5),
    (11, "twice", "p", 5),
    (11, "twice", "q", 5),
]


def test_groups_match_dictionary(spark):
    expected, groups = Counter(), {}
    for row in ROWS:
        groups.setdefault(row[1] or "", []).append(row[0])
    for row in ROWS:
        ids = groups[row[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256((row[1] or "").encode()).hexdigest()
        expected[row[0], keep, len(ids), row[0] == keep, digest] += 1
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    assert Counter(tuple(r) for r in dedup.exact_copy_groups(docs).collect()) == expected


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    kept = dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    rows = {r.text or "": tuple(r) for r in kept.collect()}
    assert len(rows) == kept.count() == 6
    assert rows["a b"] == (5, "a b", "y", None)
    assert rows["twice"] == (11, "twice", "q", 5)


def test_small_table_spills_and_agrees(spark):
    rows = [(i, f"text {i % 700} " * 5) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = dedup.distinct_texts(docs, table_bytes=2_000).select("record.doc_id", "copies").collect()
    assert sorted(r.doc_id for r in kept) == [max(i for i in range(k, 3000, 700)) for k in sorted(range(700), key=lambda k: max(range(k, 3000, 700)))]
    assert sum(r.copies for r in kept) == 3000


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert dedup.exact_copy_groups(docs).count() == dedup.drop_exact_copies(docs).count() == 0
