"""Removing byte strings that occur elsewhere, by winnowing and rolling hashes.

Every gram of ``GRAM`` bytes has a rolling hash as its identifier, so all tasks
name equal grams alike. A window's lowest gram identifier is the same wherever
the window occurs. Neighbouring windows with the same lowest gram form a run,
and a rolling hash names the whole run. A run that occurs elsewhere as a whole is
repeated throughout, and a run whose lowest gram occurs nowhere else holds no
repeat.

What is left, mostly the edges of repeated passages, is looked at window by
window. Four grams cover the ``WINDOW`` bytes, and a hash of their identifiers
names the window. Windows that share their name with another one are repeated.

Defined results for odd input: a null text counts as empty. Texts shorter than a
window stay whole. Repeated rows are repeats of each other. Ids may be null and
other columns don't matter. A task needs about 60 times the longest document in
memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.llm import repeats
from payfacts.llm.repeats import Chunk, Keys, RollingNames
from payfacts.session import materialize

WINDOW = 200
GRAM = 64


def _byte_values() -> np.ndarray:
    return repeats.mix(np.arange(1, 257, dtype=np.uint64))


class Runs:
    """Windows of a chunk, grouped into runs with the same lowest gram."""

    def __init__(self, chunk: Chunk):
        text = chunk.text
        n = len(text)
        names = RollingNames(_byte_values()[text])
        self.grams = names.all_of(GRAM)
        room = np.repeat(np.cumsum(chunk.sizes), chunk.sizes) - np.arange(n)  # bytes left in the document
        windows = np.flatnonzero(room >= WINDOW)
        if not len(windows):
            self.begins = self.ends = self.lowest = self.whole = np.zeros(0, np.int64)
            self.inner = np.zeros(0, bool)
            return
        # The position fills the low bits, so the minimum also tells where the first lowest gram begins.
        low_bits = np.uint64((1 << n.bit_length()) - 1)
        span = WINDOW - GRAM + 1
        least, width = (self.grams & ~low_bits) | np.arange(len(self.grams), dtype=np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        at = (least[windows] & low_bits).astype(np.int64)
        lowest = self.grams[at]
        new = np.ones(len(windows), bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (np.diff(windows) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(windows)) - 1
        self.begins, self.ends = windows[first], windows[last] + 1
        self.lowest = lowest[first]
        self.whole = names.between(self.begins, self.ends + WINDOW - 1)
        self.inner = at[first] != at[last]  # the gram occurs twice, so the run may repeat itself

    def keys(self) -> Keys:
        """Lowest gram and whole run; lowest identifiers are small numbers, so they are spread over all ranges."""
        return repeats.mix(self.lowest.astype(np.uint64)), self.whole.astype(np.uint64)

    def unclear(self, codes: np.ndarray) -> np.ndarray:
        """Windows to look at one by one."""
        chosen = self.inner | (codes & repeats.HAS_SIBLINGS > 0)
        begins, lengths = self.begins[chosen], (self.ends - self.begins)[chosen]
        return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())

    def buckets(self, at: np.ndarray) -> np.ndarray:
        """Identifiers of the ``WINDOW`` bytes at these positions, from those of grams."""

        def doubled(offset: int) -> np.ndarray:
            return repeats.mix(self.grams[at + offset] * np.uint64(3) + self.grams[at + offset + GRAM])

        return repeats.mix(doubled(0) * np.uint64(3) + doubled(WINDOW - 2 * GRAM))


def _run_keys(chunk: Chunk) -> Keys:
    return Runs(chunk).keys()


def _codes(keys: Keys, answers: np.ndarray) -> np.ndarray:
    return answers[repeats.number_pairs(keys)[2]] if len(answers) else np.zeros(0, np.uint8)


def _window_keys(chunk: Chunk) -> Keys:
    runs = Runs(chunk)
    at = runs.unclear(_codes(runs.keys(), chunk.answers[0]))
    return runs.buckets(at) if len(at) else np.zeros(0, np.uint64), np.zeros(len(at), np.uint64)


def removed_bytes(chunk: Chunk) -> np.ndarray:
    """Which bytes of the chunk lie in a repeated window; both rounds of answers are known."""
    runs = Runs(chunk)
    codes = _codes(runs.keys(), chunk.answers[0])
    whole = codes & repeats.REPEATED > 0
    at = runs.unclear(codes)
    if len(at):
        keys = runs.buckets(at), np.zeros(len(at), np.uint64)
        at = at[_codes(keys, chunk.answers[1]) & repeats.REPEATED > 0]
    starts = np.concatenate([runs.begins[whole], at]).astype(np.int64)
    ends = np.concatenate([runs.ends[whole] + WINDOW - 1, at + WINDOW]).astype(np.int64)
    return repeats.covered(starts, ends, len(chunk.text))


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: removed spans ``(begin, end)`` in bytes, and the bytes that stay."""
    chunks = repeats.pack_chunks(docs, id_col, text_col)
    ranges = repeats.key_ranges(chunks)
    by_run = materialize(repeats.ask(chunks, _run_keys, ranges))
    by_window = repeats.ask(repeats.with_answers(chunks, by_run), _window_keys, ranges)
    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("spans", T.ArrayType(span)),
            T.StructField("kept", T.BinaryType()),
        ]
    )
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for row, chunk in repeats.read_chunks([batch]):
                removed = removed_bytes(chunk)
                spans, kept = [], []
                for end, size in zip(np.cumsum(chunk.sizes), chunk.sizes, strict=True):
                    own = removed[end - size : end]
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                    spans.append([{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                    kept.append(chunk.text[end - size : end][~own].tobytes())
                columns = [
                    pa.array(row["ids"], id_type),
                    pa.array(chunk.sizes, pa.int64()),
                    pa.array(spans, spans_type),
                    pa.array(kept, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return repeats.with_answers(chunks, by_run, by_window).mapInArrow(cut, schema)


def byte_repeat_report(docs: DataFrame) -> DataFrame:
    """Removed bytes and spans of each document, and the SHA-256 of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return drop_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
