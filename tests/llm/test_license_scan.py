"""License scan against a plain search for the phrases; the texts are made up for the tests."""

from __future__ import annotations

import re

from payfacts.llm import license_scan as scan

TEXTS = [
    None,
    "",
    "MIT",
    "mit license mit license",
    "Released under the MIT\n-License. The GNU General  Public License",
    "submit license, apache 2 license; MİT license; mit licensed",
    "x " * 40_000 + "Apache License",
    "Permission is hereby granted, free of charge, to any new person obtaining a copy of this software",
    "general public general public license",
]


def expected(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for label, phrase in scan.PHRASES:
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    at = [i for i, _ in places] or [None]
    return len(words), len(places), min(at), max(at), ",".join(sorted({label for _, label in places}))


def test_phrases_match_plain_search(spark, small_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label long")
    rows = scan.license_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == expected(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        if r.doc_id == 7:
            assert (r.base_labels, r.labels) == ("", "mit")


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "mit license"), (1, "mit license"), (1, "mit license")], "doc_id long, text string")
    assert [r.n_base for r in scan.license_report(docs).collect()] == [1, 1, 1]
    assert scan.license_report(docs.limit(0)).count() == 0
