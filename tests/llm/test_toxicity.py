"""Toxicity scores by accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np

from payfacts.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.toxicity_report(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    predicted = {r.doc_id: r.predicted for r in rows if r.held_out}
    known = [(predicted[r.doc_id], r.toxic) for r in labels.collect() if r.doc_id in predicted]
    caught = np.mean([p for p, toxic in known if toxic])
    wrong = np.mean([p for p, toxic in known if not toxic])
    assert caught >= 0.85
    assert wrong <= 0.04


def test_risk_finds_the_telling_feature():
    rng = np.random.default_rng(1)
    toxic = rng.random(4000) < 0.2
    noise = rng.random((4000, 20)) < 0.3
    unlabelled = np.hstack([toxic[:, None], noise]).astype(np.float32)
    positive = np.hstack([np.ones((300, 1)), rng.random((300, 20)) < 0.3]).astype(np.float32)
    w = toxicity.fit_nn_pu(positive, unlabelled, 0.2)
    predicted = np.hstack([unlabelled, np.ones((4000, 1))]) @ w > 0
    assert (predicted == toxic).mean() > 0.97


def test_odd_rows(spark):
    # Made up for the test.
    rows = [(None, None, 1), (1, "", 0), (2, "vile " * 9, 1), (2, "vile " * 9, 1), (3, "x" * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(2, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.toxicity_report(docs, labels).count() == 5
    assert {r.score for r in toxicity.toxicity_report(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0
