"""Removing runs of words that occur elsewhere, by difference-cover anchors.

Only the grams of ``GRAM`` words that begin at cover positions are looked up.
The positions are those whose place in the document, modulo ``PERIOD``, is in
``COVER``. Every difference modulo the period is a difference of two members, so
for any two places of the same window some offset below the period leads to
cover positions in both: they share an anchor there. Where an anchor occurs
elsewhere, the match is extended: the windows around it are compared whole.

Defined results for odd input: a null or empty text has no words. Texts shorter
than a window stay whole, but for white space, which becomes one space between
words. Repeated rows are repeats of each other. Ids may be null and other
columns don't matter. A task needs about 60 times the longest document in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfacts.llm import repeats
from payfacts.llm.repeats import Chunk, Keys, RollingNames
from payfacts.session import materialize

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
GRAM = WINDOW - PERIOD + 1


class Words:
    """The words of a chunk as 64-bit names, with their place and the room left in their document."""

    def __init__(self, chunk: Chunk):
        text = chunk.text
        black = ~(((text >= 9) & (text <= 13)) | (text == 32))
        document_begins = (np.cumsum(chunk.sizes) - chunk.sizes)[chunk.sizes > 0]
        before = np.concatenate([[False], black[:-1]]) if len(text) else black
        before[document_begins] = False
        after = np.concatenate([black[1:], [False]]) if len(text) else black
        after[document_begins[1:] - 1] = False
        begins, ends = np.flatnonzero(black & ~before), np.flatnonzero(black & ~after) + 1
        letters = RollingNames(text.astype(np.uint64) + np.uint64(1))
        self.names = RollingNames(letters.between(begins, ends))
        bounds = np.concatenate([[0], np.cumsum(chunk.sizes)])
        self.counts = np.diff(np.searchsorted(begins, bounds))
        at = np.arange(len(begins))
        last = np.repeat(np.cumsum(self.counts), self.counts)
        self.room = last - at
        self.place = at - last + np.repeat(self.counts, self.counts)

    def anchors(self) -> np.ndarray:
        cover = np.isin(np.arange(PERIOD), COVER)
        return np.flatnonzero(cover[self.place % PERIOD] & (self.room >= GRAM) & (self.place + self.room >= WINDOW))

    def around(self, anchors: np.ndarray) -> np.ndarray:
        """Where windows begin that hold one of these anchors at an offset below the period."""
        begins = anchors - np.minimum(self.place[anchors], PERIOD - 1)
        near = repeats.covered(begins, anchors + 1, len(self.room))
        return np.flatnonzero(near & (self.room >= WINDOW))

    def keys(self, at: np.ndarray, length: int) -> Keys:
        return self.names.between(at, at + length), np.zeros(len(at), np.uint64)


def _repeated(keys: Keys, answers: np.ndarray) -> np.ndarray:
    return answers[repeats.number_pairs(keys)[2]] & repeats.REPEATED > 0 if len(answers) else np.zeros(0, bool)


def _anchor_keys(chunk: Chunk) -> Keys:
    words = Words(chunk)
    return words.keys(words.anchors(), GRAM)


def _candidates(words: Words, chunk: Chunk) -> np.ndarray:
    anchors = words.anchors()
    return words.around(anchors[_repeated(words.keys(anchors, GRAM), chunk.answers[0])])


def _window_keys(chunk: Chunk) -> Keys:
    words = Words(chunk)
    return words.keys(_candidates(words, chunk), WINDOW)


def removed_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a repeated window, and the number of words of each document."""
    words = Words(chunk)
    at = _candidates(words, chunk)
    at = at[_repeated(words.keys(at, WINDOW), chunk.answers[1])]
    return repeats.covered(at, at + WINDOW, len(words.room)), words.counts


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``; ``kept`` is the words that stay, joined by one space."""
    chunks = repeats.pack_chunks(docs, id_col, text_col)
    ranges = repeats.key_ranges(chunks)
    by_anchor = materialize(repeats.ask(chunks, _anchor_keys, ranges))
    by_window = repeats.ask(repeats.with_answers(chunks, by_anchor), _window_keys, ranges)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
        ]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for row, chunk in repeats.read_chunks([batch]):
                removed, counts = removed_words(chunk)
                n_removed, kept = [], []
                ends = np.cumsum(chunk.sizes)
                for begin, end, last, n in zip(ends - chunk.sizes, ends, np.cumsum(counts), counts, strict=True):
                    own = removed[last - n : last]
                    n_removed.append(int(own.sum()))
                    kept.append(b" ".join(compress(chunk.text[begin:end].tobytes().split(), (~own).tolist())).decode())
                columns = [
                    pa.array(row["ids"], id_type),
                    pa.array(counts, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return repeats.with_answers(chunks, by_anchor, by_window).mapInArrow(cut, schema)


def word_repeat_report(docs: DataFrame) -> DataFrame:
    """Words and removed words of each document, and the SHA-256 of what stays."""
    return drop_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
