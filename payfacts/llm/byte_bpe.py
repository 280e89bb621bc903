"""Byte-level BPE encoding and decoding with vectorised splitting.

Texts are split as the pattern ``SPLIT_PATTERN`` splits them, without running a
regular expression. Each character becomes a symbol (letter, digit, space,
other white space, apostrophe of a contraction, other). A small automaton over
these symbols knows after each character what kind of piece it stands in. Its
transition functions compose associatively, so a prefix scan over whole arrays
gives the state everywhere at once. State, symbol and the next symbol then tell
where pieces begin. Pieces go through pair merging behind a cache.

Encoded rows keep each token's byte offset; decoding places token bytes by it.

Defined results for odd input: a null or empty text has no tokens and decodes
to no bytes. Rows are encoded one by one, so repeated rows and null ids stay as
they are, and other columns are ignored. Very long texts are split in blocks.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 20  # characters split at once
CACHED_PIECES = 300_000  # pieces cached in one Python worker
ROWS_OUT = 500  # rows in one Arrow batch that is passed on

# Symbols; the last two are apostrophes followed by a one- or two-letter ending.
OTHER, LETTER, NUMBER, SPACE, WHITE, ENDING_1, ENDING_2 = range(7)
# States 0 to 4 name the symbol just read; the rest are within or after an ending.
TWO_LEFT, ONE_LEFT, ENDED = 5, 6, 7
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    table[WHITE_SPACE] = WHITE
    table[32] = SPACE
    return table


def _next_state(state: int, symbol: int) -> int:
    if state in (TWO_LEFT, ONE_LEFT):
        return state + 1
    if symbol in (ENDING_1, ENDING_2):
        if state in (OTHER, SPACE):  # the apostrophe continues a piece that has begun
            return OTHER
        return ONE_LEFT if symbol == ENDING_1 else TWO_LEFT
    return symbol


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions on states that symbols and their compositions give.

    Returns ``values[f, state]``, ``compose[f, g]`` (first f, then g) and
    whether each function is constant. Functions 0 to 6 belong to the symbols;
    the eighth always gives WHITE, the state before a text.
    """
    known = [tuple(_next_state(s, symbol) for s in range(8)) for symbol in range(7)] + [(WHITE,) * 8]
    for f in known:  # grows while it is read
        for g in known[:7]:
            if (both := tuple(g[s] for s in f)) not in known:
                known.append(both)
    index = {f: i for i, f in enumerate(known)}
    compose = np.array([[index[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return np.array(known, np.uint8), compose, np.array([len(set(f)) == 1 for f in known])


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """For an array of code points, where pieces begin, as booleans."""
    symbols = symbol_table()[codes]
    n = len(symbols)
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    quotes = np.flatnonzero(codes == ord("'"))
    after, second = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = ENDING_1
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(after == ord(a)) & (second == ord(b))]] = ENDING_2

    values, compose, constant = transition_functions()
    scanned = np.concatenate([np.array([7], np.uint16), symbols[:-1]])  # functions of what stands before each character
    step = 1
    while not constant[scanned].all():
        scanned[step:] = compose[scanned[:-step], scanned[step:]]
        step *= 2
    before = values[scanned, 0]

    white = (symbols == SPACE) | (symbols == WHITE)
    kind = np.where(symbols >= ENDING_1, OTHER, symbols)
    starts = (before != kind) & (before != SPACE) & (before != TWO_LEFT) & (before != ONE_LEFT)
    next_is_black = np.append(~white[1:], False)
    before_white = np.append(False, white[:-1])
    starts = np.where(white, ~before_white | next_is_black, starts)
    starts[:1] = True
    return starts if n else np.zeros(0, bool)


def split_pieces(text: str) -> Iterator[list[str]]:
    """The pieces of ``text``, in lists for blocks of bounded size."""
    begin, length = 0, BLOCK_CHARS
    while begin < len(text):
        block = text[begin : begin + length]
        starts = np.flatnonzero(piece_starts(np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)))
        if begin + len(block) < len(text):
            # What follows can still change the last characters, so the next block begins at the last sure start.
            starts = starts[starts < len(block) - 4]
            if len(starts) < 2:
                length *= 2
                continue
            bounds = starts.tolist()
        else:
            bounds = [*starts.tolist(), len(block)]
        yield [block[a:b] for a, b in itertools.pairwise(bounds)]
        begin, length = begin + bounds[-1], BLOCK_CHARS


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring parts, the pair of lowest rank first (leftmost on ties), until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    none = len(ranks) + 256
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges by a heap over linked parts, in n log n steps."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # a part is piece[i:end[i]]; end[i] is the next part
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    alive = bytearray(b"\1") * n
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not alive[i] or middle >= n or end[middle] != stop:
            continue
        alive[middle] = 0
        end[i] = stop
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    return [ranks[piece[i : end[i]]] for i in range(n) if alive[i]]


class PieceCache(dict):
    """From a piece to its ids as little-endian 32-bit integers; pieces are merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(merge_pairs(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= 100:
            self[piece] = ids
        return ids


class Vocabulary:
    """Bytes of all tokens in one array, to look up lengths and copy bytes for many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of each token in the text that the ids encode."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of the tokens, each placed at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.begins[ids] - offsets, lengths)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


def encode(docs: DataFrame, rank_lines: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids, offsets)`` for each row.

    ``rank_lines`` is the content of a rank file. ``ids`` holds little-endian
    unsigned 32-bit integers, ``offsets`` little-endian 64-bit byte offsets.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("offsets", T.BinaryType()),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        cache, vocabulary = PieceCache(ranks), Vocabulary(ranks)
        for whole in batches:
            for at in range(0, len(whole), ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                ids = [
                    b"".join(b"".join(map(cache.__getitem__, pieces)) for pieces in split_pieces(text or ""))
                    for text in batch.column(1).to_pylist()
                ]
                offsets = [vocabulary.offsets(np.frombuffer(x, "<u4")).astype("<i8").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(offsets, pa.binary()),
                    ],
                    names=schema.names,
                )

    return docs.select(id_col, text_col).mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, rank_lines: bytes) -> DataFrame:
    """Replaces ``ids`` and ``offsets`` by ``decoded``, the bytes of the text; other columns stay."""
    kept = [f for f in tokens.schema if f.name not in ("ids", "offsets")]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])
    shared = tokens.sparkSession.sparkContext.broadcast(rank_lines)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(read_ranks(shared.value))
        for whole in batches:
            for at in range(0, len(whole), ROWS_OUT):
                batch = whole.slice(at, ROWS_OUT)
                decoded = [
                    vocabulary.decode(np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<i8"))
                    for ids, offsets in zip(
                        batch.column("ids").to_pylist(), batch.column("offsets").to_pylist(), strict=True
                    )
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), pa.array(decoded, pa.binary())], names=schema.names
                )

    return tokens.mapInArrow(decode_batches, schema)


def round_trip_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, for each document."""
    tokens = encode(docs, rank_lines).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(tokens, rank_lines).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
