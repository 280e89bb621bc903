"""Phrases against a plain count of every phrase; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from payfacts.llm import phrases


def plain_collocations(rows, least, reported):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = [b for q, b in candidates.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if not any(100 * b >= 80 * a for b in longer):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:reported], 1):
            result.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(result)


def made_up_rows():
    draw = random.Random(7)
    words = ["a", "b", "É", "é", "New", "York", "#1", " ", "x" * 50]
    rows = [("en", None), (None, "A b a b a b. a b"), ("en", ""), ("xx", " \t.\n"), ("en", "new york " * 400)]
    for lang in ("en", "fr", None):
        for _ in range(60):
            joins = draw.choices([" ", "  ", "\t", ", ", ".", "\r\n"], [12, 1, 1, 1, 1, 1], k=40)
            rows.append((lang, "".join(w + j for w, j in zip(draw.choices(words, k=40), joins, strict=True))))
    return rows


@pytest.mark.parametrize(("group", "chunk"), [(phrases.GROUP_SUFFIXES, phrases.CHUNK_BYTES), (60, 300)])
def test_phrases_match_a_plain_count(spark, monkeypatch, group, chunk):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, count int")
    found = phrases.collocations(docs, least=5, reported=50)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 5, 50)


def test_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
