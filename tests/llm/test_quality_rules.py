"""Quality rules against a per-text Python version, and the verdicts against labels."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from payfacts.llm import quality_rules as rules

# Made up for the test.
ODD = [
    None,
    "",
    " \n\t ",
    "a b c a b c a b c",
    "x y",
    "one\n two \none\n\n\nONE\none",
    "a b c\x0bd #$ <b> |",
    "w " * 30_000,
    "a a a a b a a a",
]


def expected_features(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_features_match_python(spark, small_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for row in rules.quality_report(docs).collect():
        expected = expected_features(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.kept and row.base_failed)


def test_verdict_follows_labels(spark, data_root):
    folder = data_root / "sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    joined = rules.quality_report(docs).join(labels, "doc_id").where(~F.col("base_failed")).collect()
    good = [r.kept for r in joined if r.quality == 1]
    bad = [r.kept for r in joined if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_filter_keeps_columns_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(None, text, 1), (1, text, 2), (1, text, 2), (2, "short", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    assert sorted(map(tuple, rules.drop_low_quality(docs).collect()), key=repr) == sorted(rows[:3], key=repr)
    assert rules.drop_low_quality(docs.limit(0)).count() == rules.quality_report(docs.limit(0)).count() == 0
