"""Repeated bytes and words against a count of every window; odd texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from payfacts.llm import byte_repeats, repeats, word_repeats


def _texts(spark, folder):
    rng = random.Random(2)
    passage = " ".join(rng.choices("alpha beta gamma delta eps zeta eta é".split(), k=90))
    texts = [None, "", "short", " \n ", "ab" * 400, "x" * 199, "y" * 200, "z" * 201, "one " * 34, "two " * 35, "few " * 36]
    texts += [passage, f"start {passage} end", passage[7:260], passage[3:], f"{passage[:230]}! {passage[240:]}"]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 900))) for _ in range(30)]
    texts += [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    return texts


def _cover(sequences, width):
    """For each sequence, which items lie in a window that also begins elsewhere."""
    counts = Counter(hash(s[i : i + width]) for s in sequences for i in range(len(s) - width + 1))
    masks = []
    for s in sequences:
        mask = np.zeros(len(s), bool)
        for i in range(len(s) - width + 1):
            if counts[hash(s[i : i + width])] > 1:
                mask[i : i + width] = True
        masks.append(mask)
    return masks


def _sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(params=[1 << 21, 3_000])
def chunk_bytes(request, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", request.param)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 100_000)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk long")


def test_bytes_match_all_windows(spark, small_dir, chunk_bytes):
    texts = _texts(spark, small_dir)
    data = [(t or "").encode() for t in texts]
    expected = []
    for i, (d, mask) in enumerate(zip(data, _cover(data, 200), strict=True)):
        runs = int((np.diff(mask, prepend=False) & mask).sum())
        expected.append((i, len(d), int(mask.sum()), runs, _sha(np.frombuffer(d, np.uint8)[~mask].tobytes())))
    got = byte_repeats.byte_repeat_report(_docs(spark, texts).repartition(4)).collect()
    assert sorted(map(tuple, got)) == expected


def test_words_match_all_windows(spark, small_dir, chunk_bytes):
    texts = _texts(spark, small_dir)
    words = [tuple((t or "").encode().split()) for t in texts]
    expected = []
    for i, (w, mask) in enumerate(zip(words, _cover(words, 35), strict=True)):
        expected.append((i, len(w), int(mask.sum()), _sha(b" ".join(x for x, gone in zip(w, mask, strict=True) if not gone))))
    got = word_repeats.word_repeat_report(_docs(spark, texts).repartition(4)).collect()
    assert sorted(map(tuple, got)) == expected


def test_cover_has_every_difference():
    differences = {(a - b) % word_repeats.PERIOD for a in word_repeats.COVER for b in word_repeats.COVER}
    assert differences == set(range(word_repeats.PERIOD))


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "long text " * 30), (1, "long text " * 30), (1, None)], "doc_id long, text string")
    for report in (byte_repeats.byte_repeat_report, word_repeats.word_repeat_report):
        assert sorted(r.n_removed for r in report(docs).collect())[0] == 0
        assert report(docs).count() == 3
        assert report(docs.limit(0)).count() == 0


def alternating(n, one="a", other="b"):
    """Letters whose pattern hashes modulo a power of two cannot tell from its complement."""
    return "".join((other if i.bit_count() % 2 else one) for i in range(n))


def test_names_are_exact_residues():
    rng = random.Random(5)
    values = np.array([0, 1, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))], np.uint64)
    names = repeats.RollingNames(values)
    for begin, end in ((0, 3), (1, 203), (50, 51), (7, 7)):
        terms = (int(v) * pow(repeats.BASE, i, repeats.PRIME) for i, v in enumerate(values[begin:end]))
        expected = repeats.mix(np.array([sum(terms) % repeats.PRIME + end - begin], np.uint64))
        assert names.between(np.array([begin]), np.array([end])) == expected


def test_regular_texts_are_no_repeats_of_each_other(spark):
    first, second = alternating(1024), alternating(1024, "b", "a")
    words = [f"{word} " + " ".join(f"w{i}" for i in range(34)) for word in (first, second)]
    assert [r.n_removed for r in word_repeats.word_repeat_report(_docs(spark, words)).collect()] == [0, 0]
    texts = [f"{i}{word}" for i, word in enumerate((first * 2, second * 2))]
    masks = _cover([t.encode() for t in texts], 200)
    found = byte_repeats.byte_repeat_report(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [int(m.sum()) for m in masks]
