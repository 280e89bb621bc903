"""Finding which keys occur more than once in a corpus, without sending texts.

Documents are packed into chunks of bounded size. A chunk asks about keys: pairs
of 64-bit numbers that stand for pieces of its texts. Each range of keys has one
task that sorts what all chunks ask there and answers with a byte for each key.
Within a chunk every key is asked once, so a passage that a third of all
documents share reaches its task once for each chunk and not for each document.

The number of ranges grows with the corpus, so that each fits in memory. Equal
numbers are taken as equal texts. They are residues of polynomials modulo the
prime 2^61 - 1, which regular texts do not bring to agree as they would modulo a
power of two; chance agreement is far below one pair for billions of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.session import materialize

CHUNK_BYTES = 2 << 20  # text in a chunk; a longer document has a chunk to itself
RANGE_BYTES = 16 << 20  # text of the corpus for each range of keys; a task needs some ten times as much memory
REPEATED, HAS_SIBLINGS = 1, 2  # bits of an answer

PRIME = 2**61 - 1
BLOCK = 1 << 15
BASE = 0x1E3779B97F4A7C15
INVERSE = pow(BASE, -1, PRIME)


@dataclass(frozen=True)
class Chunk:
    """Texts one after the other, as bytes, with the length of each."""

    text: np.ndarray
    sizes: np.ndarray
    answers: tuple[np.ndarray, ...] = ()


Keys = tuple[np.ndarray, np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(61))
    return x - np.uint64(PRIME) * (x >= np.uint64(PRIME))


def _shifted(x: np.ndarray) -> np.ndarray:
    """``x`` times 2^32, close to its residue: below 2^61 + 2^35."""
    return (x >> np.uint64(29)) + ((x & np.uint64(2**29 - 1)) << np.uint64(32))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a * b`` modulo the prime, for residues; in blocks, to keep what comes in between small."""
    half, low = np.uint64(32), np.uint64(2**32 - 1)
    out, b = np.empty(len(a), np.uint64), np.broadcast_to(b, len(a))
    for at in range(0, len(a), BLOCK):
        x, y = a[at : at + BLOCK], b[at : at + BLOCK]
        x_high, y_high, x, y = x >> half, y >> half, x & low, y & low
        ends = x * y
        total = ((x_high * y_high) << np.uint64(3)) + _shifted(x_high * y + x * y_high)
        out[at : at + BLOCK] = _reduced(total + (ends & np.uint64(PRIME)) + (ends >> np.uint64(61)))
    return out


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) <= n:
        powers = np.concatenate([powers, _product(powers, np.uint64(pow(base, len(powers), PRIME)))])
    return powers


class RollingNames:
    """Numbers that stand for stretches of a sequence of 64-bit values; equal stretches have equal names."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(12, len(values).bit_length())
        terms = _product(_reduced(values), _powers(BASE, size)[: len(values)])
        self.sums = np.zeros(len(values) + 1, np.uint64)
        # Two sums of halves, as residues themselves would soon pass 64 bits.
        high = np.cumsum(terms >> np.uint64(32), dtype=np.uint64)
        low = np.cumsum(terms & np.uint64(2**32 - 1), dtype=np.uint64)
        self.sums[1:] = _reduced(_shifted(_reduced(high)) + _reduced(low))
        self.inverse = _powers(INVERSE, size)

    def _moved(self, begins: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The sum of a stretch as if the sequence began with it."""
        return _product(_reduced(self.sums[ends] + np.uint64(PRIME) - self.sums[begins]), self.inverse[begins])

    def all_of(self, length: int) -> np.ndarray:
        """Names of the stretches of ``length`` that begin at each position."""
        n = max(0, len(self.sums) - length)
        return mix(self._moved(slice(n), slice(length, length + n)))

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Names of single stretches."""
        return mix(self._moved(begins, ends) + (ends - begins).astype(np.uint64))


def number_pairs(keys: Keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pairs: the order, where a new pair begins in it, and each key's number among the distinct pairs."""
    first, second = keys
    order = np.lexsort((second, first))
    f, s = first[order], second[order]
    new = np.ones(len(f), bool)
    new[1:] = (f[1:] != f[:-1]) | (s[1:] != s[:-1])
    number = np.empty(len(f), np.int64)
    number[order] = np.cumsum(new) - 1
    return order, new, number


def pack_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(chunk, ids, sizes, text)``: compressed texts, stored so that all later steps see the same chunks."""
    schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("text", T.BinaryType()),
        ]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            number += 1
            columns = [
                pa.array([number], pa.int64()),
                pa.array([ids], pa.list_(id_type)),
                pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                pa.array([pa.Codec("zstd").compress(b"".join(texts), asbytes=True)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = (text or "").encode()
                if ids and size + len(data) > CHUNK_BYTES:
                    yield packed()
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
        if ids:
            yield packed()

    chunks = docs.select(id_col, text_col).mapInArrow(pack, schema)
    return materialize(chunks)


def read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Chunk]]:
    """The rows and unpacked chunks of joined batches."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            sizes = np.array(row["sizes"], np.int64)
            text = pa.Codec("zstd").decompress(row.pop("text"), int(sizes.sum()), asbytes=True) if sizes.sum() else b""
            answers = [
                np.frombuffer(b"".join(a["codes"] for a in sorted(row[k] or (), key=lambda a: a["range"])), np.uint8)
                for k in sorted(row)
                if k.startswith("answers_")
            ]
            yield row, Chunk(np.frombuffer(text, np.uint8), sizes, tuple(answers))


def with_answers(chunks: DataFrame, *answers: DataFrame) -> DataFrame:
    """``chunks`` with a column of answers for each round so far."""
    for i, one in enumerate(answers):
        grouped = one.groupBy("chunk").agg(F.collect_list(F.struct("range", "codes")).alias(f"answers_{i}"))
        chunks = chunks.join(grouped, "chunk", "left")
    return chunks


def ask(chunks: DataFrame, keys_of: Callable[[Chunk], Keys], ranges: int) -> DataFrame:
    """``(chunk, range, codes)``: a byte for each distinct key of each chunk, in sorted order.

    ``REPEATED`` is set if the key occurs more than once in the corpus, and
    ``HAS_SIBLINGS`` if its first number also occurs with another second one.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in read_chunks(batches):
            first, second = keys_of(chunk)
            if not len(first):
                continue
            order, new, number = number_pairs((first, second))
            asked = order[new]
            many = np.bincount(number, minlength=len(asked)) > 1
            where = ((first[asked] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            begins = np.flatnonzero(np.diff(where, prepend=where[:1] + np.uint64(1)))
            columns = [[], [], [], [], []]
            for begin, end in zip(begins, [*begins[1:], len(asked)], strict=True):
                part = asked[begin:end]
                values = row["chunk"], int(where[begin]), first[part], second[part], many[begin:end]
                for column, value in zip(columns, values, strict=True):
                    column.append(value.tobytes() if isinstance(value, np.ndarray) else value)
            types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["chunk", "range", "first", "second", "many"],
            )

    def answer(table: pa.Table) -> pa.Table:
        first, second = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("first", "second"))
        many = np.frombuffer(b"".join(table.column("many").to_pylist()), bool)
        order, new, number = number_pairs((first, second))
        repeated = (np.bincount(number) > 1) | (np.bincount(number, many) > 0)
        values = first[order[new]]
        sibling = np.zeros(len(values), bool)
        sibling[1:] = values[1:] == values[:-1]
        sibling[:-1] |= sibling[1:]
        codes = (repeated * REPEATED + sibling * HAS_SIBLINGS).astype(np.uint8)[number]
        ends = np.cumsum([len(x) // 8 for x in table.column("first").to_pylist()])
        parts = [codes[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        columns = [table.column("chunk"), table.column("range"), pa.array(parts, pa.binary())]
        return pa.table(columns, ["chunk", "range", "codes"])

    asked = chunks.mapInArrow(send, "chunk long, range long, first binary, second binary, many binary")
    return asked.groupBy("range").applyInArrow(answer, "chunk long, range long, codes binary")


def key_ranges(chunks: DataFrame) -> int:
    """How many ranges keep the keys of one in memory."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    return 1 + (chunks.agg(F.sum(size)).first()[0] or 0) // RANGE_BYTES


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a stretch ``[start, end)``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
