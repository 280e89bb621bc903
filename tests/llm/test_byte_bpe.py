"""Byte-level BPE against tiktoken; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken

from payfacts.llm import byte_bpe as bpe

TEXTS = [
    "",
    "it's we're they'll I'd 'twas ''s 's's x'RE don't\n'tis '  's",
    " a  b   c\n\n d \t e f　 g  ",
    "naïve Straße 12345 ½ ²³ x² _a_b - -- --- 日本語 emoji 👩‍👩‍👧 ́",
    "\x00\x1c\x1d\x1e\x1f\x85 end",
    "a" * 5_000 + "!" * 3_000 + " " * 4_000 + "z",
]


@pytest.fixture(scope="module")
def lines() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def encoding(lines):
    return tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(lines), special_tokens={})


def _pieces(text):
    return [p for block in bpe.split_pieces(text) for p in block]


def test_split_agrees_with_the_pattern(monkeypatch):
    rng = random.Random(3)
    alphabet = "ab'strevlmd  \n\t1²é!? "
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(4000)]
    for size in (1 << 20, 16):
        monkeypatch.setattr(bpe, "BLOCK_CHARS", size)
        for text in texts:
            assert _pieces(text) == regex.findall(bpe.SPLIT_PATTERN, text), repr(text)


def test_every_code_point_splits_like_tiktoken(encoding, lines):
    ranks = bpe.read_ranks(lines)
    cache = bpe.PieceCache(ranks)
    for begin in range(0, 0x110000, 512):
        text = "".join(f"a{chr(c)}1{chr(c)}" for c in range(begin, begin + 512) if not 0xD800 <= c < 0xE000)
        ids = np.frombuffer(b"".join(cache[p] for p in _pieces(text)), "<u4").tolist()
        assert ids == encoding.encode_ordinary(text), hex(begin)


def test_documents_round_trip(spark, encoding, lines, small_dir):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, "y"), (3, "again", "z"), (3, "again", "z")]
    rows += [(100 + r.doc_id, r.text, None) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    expected = []
    for doc_id, text, _ in rows:
        ids = encoding.encode_ordinary(text or "")
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in bpe.round_trip_digests(docs, lines).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, lines):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip_digests(docs, lines).count() == 0
