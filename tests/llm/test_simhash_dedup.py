"""SimHash groups against all pairs compared one by one; odd texts are made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
import xxhash

from payfacts.llm import simhash_dedup as simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            a, b = sorted((find(i), find(j)))
            parent[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_match_all_pairs(spark, data_root):
    texts = [None, "", " \n", "One two", "one TWO", "Été à É", "word " * 70_000]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").orderBy("doc_id").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    rows = simhash.near_duplicate_report(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups, strict=True))
    }
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_links_of_close_fingerprints(spark):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 3, base ^ (1 << 62) ^ 3, base ^ 0xFF, base ^ (1 << 63), 0, 5, 7 << 40]
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert all((a ^ b).bit_count() <= 2 or ((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
    linked = {frozenset(x) for x in links}
    assert frozenset((0, 5)) in linked
    assert any(base ^ (1 << 62) ^ 3 in x for x in linked)


@pytest.mark.parametrize("radius", [1, 3])
def test_other_radius_is_refused(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        simhash.fingerprint_links(spark.createDataFrame([(0,), (7,)], "fingerprint long"), radius)


def test_null_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d", 1), (4, "a b c d", 2), (4, "a b c d", 2), (None, "else entirely", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first long")
    assert sorted((r.component_id for r in simhash.near_duplicate_report(docs).collect()), key=str) == [4, 4, 4, None]
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str) == [rows[1], rows[1], rows[3]]
    assert simhash.near_duplicate_report(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
