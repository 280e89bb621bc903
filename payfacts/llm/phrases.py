"""Fixed phrases of each language, from word suffixes partitioned by their prefixes.

A phrase of up to four words is a prefix of the suffixes that begin where it
occurs. All suffixes, cut after four words, are dealt to groups by their first
word. A word that begins more suffixes than ``GROUP_SUFFIXES`` is divided by the
second word, then by the third, so a group stays small however common a word
is. Each group builds its own subtree: the sorted distinct suffixes are the
leaves, and a phrase occurs as often as the leaves below it together.

The too-common prefixes are found level by level and sent to all tasks as eight
bytes each. There are at most three for every ``GROUP_SUFFIXES`` words, less
than a millionth of the text. Tasks count equal suffixes of a megabyte or so of
text before they send them.

Defined results for odd input: a null text is empty, a null language is ``und``.
Repeated rows count each time; ids and other columns don't matter. Texts of any
length are cut at punctuation or line breaks, which no phrase crosses.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfacts.session import materialize

LONGEST = 4  # words in a phrase
CHUNK_BYTES = 6 << 20
GROUP_SUFFIXES = 2_000_000
UNKNOWN_LANGUAGE = "und"

LEAST_COUNT = 30
COVERED_PERCENT = 80  # share of its occurrences in a longer phrase that makes a phrase a mere part of it
REPORTED = 2000
SCORE_SCALE = 2_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
KIND = np.zeros(256, np.uint8)
KIND[list(SPACES)], KIND[list(BREAKS)] = 1, 2
BREAK = re.compile(b"[.,;:!?\n-\r]")


@dataclass(frozen=True)
class Suffixes:
    """Where each word stands, the words from there on as numbers; 0 stands for none within the piece.

    The numbers are places in ``words``, counted from 1, which is sorted by bytes.
    """

    words: pa.Array
    columns: np.ndarray  # LONGEST rows, one column for each suffix


def suffixes_of(text: bytes) -> Suffixes:
    letters = LOWER[np.frombuffer(text, np.uint8)]
    kind = KIND[letters]
    black = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(black[1:] != black[:-1])
    begins, ends = edges[::2], edges[1::2]
    piece = np.cumsum(kind == 2, dtype=np.int32)[begins]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    found = pa.Array.from_buffers(
        pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters[kind == 0])]
    ).dictionary_encode()
    order = pc.array_sort_indices(found.dictionary).to_numpy()
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(1, len(order) + 1)
    columns = np.zeros((LONGEST, len(begins)), np.int32)
    columns[0] = number[found.indices.to_numpy()]
    for depth in range(1, LONGEST):
        n = max(0, len(begins) - depth)
        columns[depth, :n] = np.where(piece[depth:] == piece[:n], columns[0, depth:], 0)
    return Suffixes(found.dictionary.take(pa.array(order)), columns)


def distinct(columns: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct columns and how often each occurs."""
    if not columns.shape[1]:
        return columns, np.zeros(0, np.int64)
    order = np.lexsort(columns[::-1])
    columns = columns[:, order]
    new = np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)]))
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return columns[:, new], np.add.reduceat(counts, new)


def _mixed(names: np.ndarray, following: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + following
    return names ^ (names >> np.uint64(29))


def _name(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode())


def prefix_names(language: str, words: pa.Array, columns: np.ndarray) -> np.ndarray:
    """A 64-bit name for the first one, two, ... words of each suffix."""
    of_word = np.fromiter((_name(w) for w in words.to_pylist()), np.uint64, len(words))
    of_word = np.concatenate([np.zeros(1, np.uint64), of_word])
    names = np.full(columns.shape[1], _name(language), np.uint64)
    rows = []
    for column in columns:
        names = _mixed(names, of_word[column])
        rows.append(names)
    return np.array(rows)


def divided_levels(names: np.ndarray, divided: np.ndarray) -> np.ndarray:
    """How many prefixes of each suffix, from one word on, are too common for a group."""
    levels, above = np.zeros(names.shape[1], np.int32), np.ones(names.shape[1], bool)
    for row in names[: LONGEST - 1]:
        above = above & np.isin(row, divided)
        levels += above
    return levels


def _texts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by line breaks, of about ``CHUNK_BYTES``."""
    waiting, size = {}, 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data, begin = (text.as_py() or "").encode(), 0
            while begin < len(data):
                cut = BREAK.search(data, begin + CHUNK_BYTES) if len(data) - begin > CHUNK_BYTES else None
                end = cut.end() if cut else len(data)
                waiting.setdefault(language, []).append(data[begin:end])
                size += end - begin
                begin = end
                if size >= CHUNK_BYTES:
                    yield from ((own, b"\n".join(parts)) for own, parts in waiting.items())
                    waiting, size = {}, 0
    yield from ((own, b"\n".join(parts)) for own, parts in waiting.items())


def _joined(words: pa.Array, columns: np.ndarray) -> pa.Array:
    """The words of each column as one string."""
    parts = [words.take(pa.array(column - 1)) for column in columns]
    return pc.binary_join_element_wise(*parts, " ")


def _prefix_counts(texts: DataFrame, depth: int, divided: np.ndarray) -> DataFrame:
    """``(lang, phrase, count)`` of prefixes with ``depth`` words whose shorter prefixes are all divided.

    At the first level a row without a phrase gives the number of words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _texts_by_language(batches):
            found = suffixes_of(text)
            columns = found.columns[:depth, found.columns[depth - 1] > 0]
            if depth > 1:
                names = prefix_names(language, found.words, columns[:-1])
                columns = columns[:, divided_levels(names, divided) == depth - 1]
            columns, counts = distinct(columns)
            phrases = _joined(found.words, columns)
            if depth == 1:
                phrases = pa.concat_arrays([phrases, pa.nulls(1, pa.string())])
                counts = np.append(counts, counts.sum())
            languages = pa.array([language]).take(pa.array(np.zeros(len(phrases), np.int64)))
            yield pa.RecordBatch.from_arrays([languages, phrases, pa.array(counts)], names=["lang", "phrase", "count"])

    counted = texts.mapInArrow(count, "lang string, phrase string, count long")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _subtree(language: str, parts: list[tuple[pa.Array, np.ndarray]], least: int) -> tuple[pa.Array, np.ndarray]:
    """Phrases of two and more words that occur ``least`` times below the leaves of one group."""
    words = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    number = np.empty(len(order) + 1, np.int32)
    number[order + 1] = np.arange(1, len(order) + 1)
    number[0] = 0
    places = words.indices.to_numpy() + 1
    leaves, begin = [], 0
    for own, rows in parts:
        of_part = number[np.concatenate([[0], places[begin : begin + len(own)]])]
        leaves.append(np.vstack([of_part[rows[:LONGEST]], rows[LONGEST:]]))
        begin += len(own)
    rows = np.concatenate(leaves, axis=1)
    known = rows[LONGEST + 1]
    columns, counts = distinct(np.vstack([rows[:LONGEST], known]), rows[LONGEST].astype(np.int64))
    known, columns = columns[LONGEST], columns[:LONGEST]
    new = np.zeros(columns.shape[1], bool)
    new[:1] = True
    new[1:] = columns[0, 1:] != columns[0, :-1]
    phrases, totals = [], []
    dictionary = words.dictionary.take(pa.array(order))
    for depth in range(2, LONGEST + 1):
        new[1:] |= columns[depth - 1, 1:] != columns[depth - 1, :-1]
        nodes = np.flatnonzero(new)
        below = np.add.reduceat(counts, nodes)
        kept = (below >= least) & (columns[depth - 1, nodes] > 0) & (known[nodes] < depth)
        phrases.append(_joined(dictionary, columns[:depth, nodes[kept]]))
        totals.append(below[kept])
    return pa.concat_arrays(phrases), np.concatenate(totals)


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, count)`` of all phrases that occur at least ``least`` times.

    Phrases have up to ``LONGEST`` words with one space between them. The row
    of a language without a phrase gives the number of its words.
    """
    language = F.coalesce(F.col(f"`{lang_col}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.select(language, F.col(f"`{text_col}`").alias("text"))
    words = materialize(_prefix_counts(texts, 1, np.zeros(0, np.uint64)).where(f"phrase is null or count >= {least}"))
    total = words.where("phrase is null").agg(F.sum("count")).first()[0] or 0
    groups = 1 + 2 * total // GROUP_SUFFIXES

    divided, counted, level = np.zeros(0, np.uint64), words, words.where("phrase is not null")
    for depth in range(1, LONGEST):
        if depth > 1:
            level = materialize(_prefix_counts(texts, depth, divided).where(f"count > {GROUP_SUFFIXES}"))
            counted = counted.unionByName(level)
        names = [
            prefix_names(row["lang"], pa.array(row["phrase"].split(" ")), np.arange(1, depth + 1).reshape(-1, 1))[-1, 0]
            for row in level.where(f"count > {GROUP_SUFFIXES}").toLocalIterator()
        ]
        if not names:
            break
        divided = np.concatenate([divided, np.array(names, np.uint64)])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for language, text in _texts_by_language(batches):
            found = suffixes_of(text)
            columns, counts = distinct(found.columns)
            names = prefix_names(language, found.words, columns)
            known = divided_levels(names, divided)
            goes_on = np.vstack([columns, np.zeros_like(known)])[known, np.arange(len(known))] > 0
            group = names[known, np.arange(len(known))] % np.uint64(groups)
            rows = np.vstack([columns, counts.astype(np.int32), known])[:, goes_on]
            group = group[goes_on]
            order = np.argsort(group, kind="stable")
            bounds = np.flatnonzero(np.diff(group[order], prepend=np.uint64(groups), append=np.uint64(groups)))
            out = {name: [] for name in ("group", "lang", "n_words", "words", "suffixes", "size")}
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                own = rows[:, order[begin:end]]
                used, numbers = np.unique(own[:LONGEST], return_inverse=True)
                own[:LONGEST] = numbers.reshape(LONGEST, -1) + (used[0] > 0)
                words = found.words.take(pa.array(used[used > 0] - 1))
                spelled = "\n".join(words.to_pylist()).encode()
                out["group"].append(int(group[order[begin]]))
                out["lang"].append(language)
                out["n_words"].append(len(spelled))
                out["words"].append(codec.compress(spelled, asbytes=True))
                out["suffixes"].append(codec.compress(own.tobytes(), asbytes=True))
                out["size"].append(own.nbytes)
            types = pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], names=list(out)
            )

    def grow(table: pa.Table) -> pa.Table:
        codec, by_language = pa.Codec("zstd"), {}
        for row in table.to_pylist():
            words = codec.decompress(row["words"], row["n_words"], asbytes=True).decode().split("\n")
            suffixes = np.frombuffer(codec.decompress(row["suffixes"], row["size"], asbytes=True), np.int32)
            by_language.setdefault(row["lang"], []).append((pa.array(words), suffixes.reshape(LONGEST + 2, -1)))
        tables = []
        for language, parts in by_language.items():
            phrases, totals = _subtree(language, parts, least)
            languages = pa.array([language]).take(pa.array(np.zeros(len(phrases), np.int64)))
            tables.append(pa.table([languages, phrases, pa.array(totals)], ["lang", "phrase", "count"]))
        return pa.concat_tables(tables)

    dealt = texts.mapInArrow(deal, "group long, lang string, n_words long, words binary, suffixes binary, size long")
    longer = dealt.groupBy("group").applyInArrow(grow, "lang string, phrase string, count long")
    return materialize(counted.unionByName(longer))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, reported: int = REPORTED
) -> DataFrame:
    """The first phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur
    ``l`` and ``r`` times, speak least for it; the score is ``2a / (l + r)`` in
    millionths. Phrases that mostly occur within one longer phrase are left out.
    """
    counts = phrase_counts(docs, text_col, lang_col, least)
    sizes = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    parts = counts.where("phrase is not null")
    phrases = parts.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")).where(
        F.size("words") > 1
    )

    def spelled(begin, length) -> F.Column:
        return F.concat_ws(" ", F.slice("words", begin, length))

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", spelled(1, F.col("cut")).alias("first"), spelled(F.col("cut") + 1, size).alias("rest")
    )
    firsts = parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    score = F.expr(f"cast(a as decimal(20,0)) * {SCORE_SCALE} div (cast(l as decimal(20,0)) + r)").alias("score")
    scored = (
        cuts.join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("least"))
    )

    longer = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("begin")
    ).select("lang", "a", spelled(F.col("begin"), F.col("length")).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"within is null or 100 * within < {COVERED_PERCENT} * a"
    )

    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    ranked = kept.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(16))).orderBy(*order)
    first = ranked.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= reported)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    first = first.where(F.col("rank") <= reported)
    return first.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
