"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits: each is the majority of that bit over the
hashes of its word shingles. Documents are linked when their fingerprints
differ in ``RADIUS`` bits at most, and linked documents form a group.

Candidates come from covering masks. Each bit position has a non-zero vector of
``RADIUS + 1`` bits, and each non-zero vector gives a table whose mask holds the
positions with an odd product. For any ``RADIUS`` positions some vector has an
even product with all of them, so two fingerprints that differ there agree on
that table's mask: no pair within the radius is missed.

Candidates are checked without forming pairs. Two values are at most two bits
apart exactly if some value is at most one bit from both. Each candidate names
its 65 such values, and candidates that name the same one are linked; no more
than 65 fingerprints can name a value, however many documents are alike. This
holds for a radius of 2 only, so any other is refused.

Defined results for odd input: a document without words has fingerprint zero and
is linked like any other; so is a null text. A null id takes part, but a group is
named after its smallest id that is not null. Rows equal in id and text count as
one document and stay or go together. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from payfacts.llm.expressions import record
from payfacts.operators.components import component_labels
from payfacts.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; A to Z count as lower case."""
    words = text.encode().lower().split()  # bytes: only ASCII letters and ASCII white space
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are outside one of them."""
    vectors = range(1, 2 ** (radius + 1))
    at = [vectors[i % len(vectors)] for i in range(64)]
    masks = [sum(1 << i for i in range(64) if (at[i] & v).bit_count() % 2) for v in vectors]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` for each row."""
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("fingerprint", T.LongType()),
        ]
    )

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], names=schema.names
            )

    return docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(hash_batches, schema)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` at most ``radius`` bits apart."""
    if radius != 2:
        raise ValueError(f"links are found for a radius of 2 bits only, not {radius}")
    value = F.col("fingerprint")
    masks = enumerate(covering_masks(radius))
    tables = F.array(*[F.struct(F.lit(i).alias("no"), value.bitwiseAND(F.lit(m)).alias("rest")) for i, m in masks])
    entries = prints.select("fingerprint", F.explode(tables).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = entries.join(shared, "bucket", "left_semi").select("fingerprint").distinct()

    bits = [1 << i for i in range(63)] + [-(2**63)]
    near = F.array(value, *[value.bitwiseXOR(F.lit(b)) for b in bits])
    return (
        candidates.select("fingerprint", F.explode(near).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_list("fingerprint").alias("ends"))  # 65 at most
        .where("size(ends) > 1")
        .select(F.array_min("ends").alias("a"), F.explode("ends").alias("b"))
        .where("a != b")
        .distinct()
    )


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fingerprint, root)``: rows of a group share ``root``, one of its fingerprints."""
    prints = materialize(fingerprints(docs, id_col, text_col))
    labels = component_labels(fingerprint_links(prints.select("fingerprint").distinct()))
    labels = labels.select(F.col("vertex").alias("fingerprint"), "component")
    return prints.join(labels, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", F.coalesce("component", "fingerprint").alias("root")
    )


def near_duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of each document; a group is named after its smallest id."""
    grouped = near_groups(docs, id_col, text_col)
    names = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of each group the document with the smallest id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    stays = near_groups(docs, id_col, text_col).groupBy("root").agg(first)
    text_hash = F.xxhash64(F.col(f"record.{text_col}"))
    same = F.col(f"record.{id_col}").eqNullSafe(F.col("first.doc_id")) & (text_hash == F.col("first.text_hash"))
    return docs.select(record(docs)).join(stays.select("first"), same, "left_semi").select("record.*")
